SELECT done.id, task_id, done_at, done_by_operator_id, first_name, last_name, notes,
       row_number() OVER (PARTITION BY task_id ORDER BY done_at DESC, done.id DESC) AS position
FROM maintenance_events done LEFT JOIN operators ON operators.id = done_by_operator_id
