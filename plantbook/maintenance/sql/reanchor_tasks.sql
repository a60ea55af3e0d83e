SELECT task.id AS task_id,
       count(*) FILTER (strftime(done_at, '%Y-%m') = '2026-01') AS deleted_events,
       (count(*) FILTER (done_at::DATE = DATE '2026-06-01') = 0)::BIGINT AS added_events,
       count(done_at) - deleted_events + added_events AS events_after,
       greatest(max(done_at), if(added_events = 1, TIMESTAMP '2026-06-01 08:00', NULL)) AS last_done_at
FROM maintenance_tasks task LEFT JOIN maintenance_events done ON done.task_id = task.id
WHERE task.id IN (SELECT task_id FROM maintenance_rules WHERE active = 1 AND kind = 'YEARLY')
GROUP BY task.id
