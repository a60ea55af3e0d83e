WITH doomed AS (SELECT id FROM maintenance_tasks WHERE active != 1),
counts(table_name, rows_before, rows_deleted) AS (
    SELECT 'maintenance_tasks', count(*), count(*) FILTER (id IN (FROM doomed)) FROM maintenance_tasks
    UNION ALL SELECT 'maintenance_rules', count(*), count(*) FILTER (task_id IN (FROM doomed)) FROM maintenance_rules
    UNION ALL SELECT 'maintenance_events', count(*), count(*) FILTER (task_id IN (FROM doomed)) FROM maintenance_events
    UNION ALL SELECT 'maintenance_notification_log', count(*), count(*) FILTER (task_id IN (FROM doomed))
              FROM maintenance_notification_log
)
SELECT *, rows_before - rows_deleted AS rows_after FROM counts
