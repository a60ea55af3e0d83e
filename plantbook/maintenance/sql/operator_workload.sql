-- uses: schedule_projection
SELECT responsible_operator_id AS operator_id, date_trunc('week', planned_at)::DATE AS week_start,
       count(*) AS job_count, count(DISTINCT task_id) AS task_count,
       coalesce(sum(estimated_minutes), 0)::BIGINT AS planned_minutes,
       count(*) - count(estimated_minutes) AS unestimated_jobs
FROM schedule_projection JOIN maintenance_tasks ON id = task_id
WHERE planned_at < TIMESTAMP '2026-03-02' GROUP BY ALL
