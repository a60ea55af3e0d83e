-- uses: due_times
SELECT area, count(*) AS task_count,
       count(*) FILTER (late > 0 AND late <= 7) AS overdue_to_7,
       count(*) FILTER (late > 7 AND late <= 30) AS overdue_to_30,
       count(*) FILTER (late > 30) AS overdue_longer,
       count(*) FILTER (late <= 0 AND next_due_at <= TIMESTAMP '2025-12-08') AS due_soon,
       coalesce(sum(estimated_minutes) FILTER (late > 0), 0)::BIGINT AS overdue_minutes
FROM (SELECT *, epoch(TIMESTAMP '2025-12-01 08:00' - next_due_at) / 86400 AS late FROM due_times)
WHERE next_due_at IS NOT NULL GROUP BY area
