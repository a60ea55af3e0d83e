-- uses: planned_tasks
WITH RECURSIVE walk(task_id, forward, occurrence, planned_at) AS (
    SELECT task_id, [step FOR step IN steps IF step > INTERVAL 0 DAY], 0, coalesce(last_done_at, created_at)
    FROM planned_tasks
    UNION ALL
    SELECT task_id, forward, occurrence + 1, greatest(reached, TIMESTAMP '2025-12-01 08:00')
    FROM (SELECT *, list_min([planned_at + step FOR step IN forward]) AS reached FROM walk)
    WHERE reached < TIMESTAMP '2026-12-01'
)
SELECT task_id, occurrence, planned_at FROM walk WHERE occurrence > 0
