-- uses: due_times
SELECT task_id, title, next_due_at, department_name, area_label, area,
       row_number() OVER (ORDER BY next_due_at, lower(title), task_id) AS position
FROM due_times WHERE next_due_at <= TIMESTAMP '2025-12-08'
