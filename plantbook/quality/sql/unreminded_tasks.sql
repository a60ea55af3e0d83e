-- uses: rule_steps, task_recipients
SELECT id AS task_id, title,
       CASE WHEN id NOT IN (SELECT task_id FROM rule_steps WHERE active = 1) THEN 'no_active_rule'
            WHEN id NOT IN (SELECT task_id FROM rule_steps WHERE active = 1 AND own IS NOT NULL) THEN 'no_interval'
            WHEN responsible_operator_id IS NULL THEN 'no_owner'
            WHEN responsible_operator_id NOT IN (SELECT id FROM operators) THEN 'unknown_owner'
            ELSE 'no_address' END AS problem
FROM maintenance_tasks
WHERE active = 1
  AND id NOT IN (SELECT task_id FROM rule_steps WHERE active = 1 AND own IS NOT NULL
                 INTERSECT SELECT task_id FROM task_recipients)
