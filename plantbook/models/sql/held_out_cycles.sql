-- uses: finished_cycles
SELECT task_id, done_at, days_late > 0 AS was_late FROM finished_cycles WHERE started_at >= TIMESTAMP '2025-06-01'
