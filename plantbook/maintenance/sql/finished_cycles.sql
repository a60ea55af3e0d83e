-- uses: planned_tasks
WITH spans AS (
    SELECT *, coalesce(lag(done_at) OVER (PARTITION BY task_id ORDER BY done_at), created_at) AS started_at
    FROM (SELECT DISTINCT task_id, done_at FROM maintenance_events WHERE done_at <= TIMESTAMP '2025-12-01 08:00')
    JOIN planned_tasks USING (task_id)
), deadlines AS (
    SELECT *, list_min([started_at + step FOR step IN steps IF year(started_at + step) BETWEEN 1 AND 9999]) AS deadline
    FROM spans
)
SELECT task_id, department_id, started_at, done_at, done_at::DATE - deadline::DATE AS days_late
FROM deadlines WHERE deadline IS NOT NULL
