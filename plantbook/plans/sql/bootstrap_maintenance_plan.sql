-- uses: rule_steps
WITH titles AS (SELECT DISTINCT ON (fold(title)) title, area_label FROM maintenance_tasks ORDER BY id),
loaded AS (
    SELECT DISTINCT fold(title) AS title_key, kind, own, step
    FROM maintenance_tasks task JOIN rule_steps ON task_id = task.id WHERE rule_steps.active = 1 AND own IS NOT NULL
), reached AS (
    SELECT *, step + if(bool_or(kind = 'YEARLY') OVER (PARTITION BY title_key),
                        TIMESTAMP '2026-06-01 08:00', TIMESTAMP '2026-01-01 08:00') AS due
    FROM loaded
)
SELECT title,
       (SELECT min(department_id) FROM code_tables
        WHERE source_table = 'departments' AND upper(department_name) = upper(area_label)) AS department_id,
       count(kind) AS rule_count, 1::BIGINT AS event_count,
       min(due) FILTER (year(due) BETWEEN 1 AND 9999) AS next_due_at
FROM titles LEFT JOIN reached ON title_key = fold(title) GROUP BY title, area_label
