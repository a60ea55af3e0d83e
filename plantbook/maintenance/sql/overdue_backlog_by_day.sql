-- uses: planned_tasks
WITH runs(moment) AS (FROM generate_series(TIMESTAMP '2025-01-01 08:00', TIMESTAMP '2025-12-01 08:00', INTERVAL 1 DAY)),
anchored AS (
    SELECT moment, estimated_minutes, steps, coalesce(done_at, created_at) AS anchor
    FROM (FROM runs JOIN planned_tasks ON created_at <= moment) task
    ASOF LEFT JOIN maintenance_events done ON done.task_id = task.task_id AND done_at <= moment
), judged AS (
    SELECT *, list_min([anchor + step FOR step IN steps IF year(anchor + step) BETWEEN 1 AND 9999]) AS due FROM anchored
)
SELECT moment::DATE AS run_date, count(due) AS planned_tasks, count(*) FILTER (due < moment) AS overdue_tasks,
       coalesce(sum(estimated_minutes) FILTER (due < moment), 0)::BIGINT AS overdue_minutes
FROM runs LEFT JOIN judged USING (moment) GROUP BY moment
