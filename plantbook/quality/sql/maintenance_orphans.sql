WITH links(child_table, child_column, row_id, missing_id, parent) AS (
    SELECT 'maintenance_rules', 'task_id', id, task_id, 'task' FROM maintenance_rules
    UNION ALL SELECT 'maintenance_events', 'task_id', id, task_id, 'task' FROM maintenance_events
    UNION ALL SELECT 'maintenance_notification_log', 'task_id', id, task_id, 'task' FROM maintenance_notification_log
    UNION ALL SELECT 'maintenance_events', 'done_by_operator_id', id, done_by_operator_id, 'operator'
              FROM maintenance_events
    UNION ALL SELECT 'maintenance_tasks', 'responsible_operator_id', id, responsible_operator_id, 'operator'
              FROM maintenance_tasks
    UNION ALL SELECT 'maintenance_tasks', 'department_id', id, department_id, 'department' FROM maintenance_tasks
), parents(parent, missing_id) AS (
    SELECT 'task', id FROM maintenance_tasks
    UNION ALL SELECT 'operator', id FROM operators
    UNION ALL SELECT 'department', department_id FROM code_tables WHERE source_table = 'departments'
)
SELECT * EXCLUDE (parent) FROM links ANTI JOIN parents USING (parent, missing_id) WHERE missing_id IS NOT NULL
