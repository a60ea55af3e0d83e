SELECT done_at::DATE - back::INT AS period_start, department_id, count(*) AS completion_count,
       coalesce(sum(estimated_minutes), 0)::BIGINT AS total_minutes
FROM (SELECT DISTINCT task_id, done_at, unnest(range(7)) AS back FROM maintenance_events)
JOIN maintenance_tasks ON id = task_id GROUP BY ALL
