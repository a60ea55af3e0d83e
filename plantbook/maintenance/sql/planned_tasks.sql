-- uses: rule_steps
SELECT task.* RENAME (id AS task_id),
       (SELECT list(step) FROM rule_steps WHERE rule_steps.task_id = task.id AND active = 1) AS steps,
       (SELECT max(done_at) FROM maintenance_events WHERE maintenance_events.task_id = task.id) AS last_done_at
FROM maintenance_tasks task
WHERE active = 1 AND id IN (SELECT task_id FROM rule_steps WHERE active = 1)
