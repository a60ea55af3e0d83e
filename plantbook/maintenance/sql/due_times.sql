-- uses: planned_tasks
SELECT *, coalesce(last_done_at, created_at) AS anchor,
       list_min([coalesce(last_done_at, created_at) + step FOR step IN steps
                 IF year(coalesce(last_done_at, created_at) + step) BETWEEN 1 AND 9999]) AS next_due_at,
       coalesce(nullif(department_name, ''), area_label, '') AS area
FROM planned_tasks
LEFT JOIN (SELECT department_id, min(department_name) AS department_name
           FROM code_tables WHERE source_table = 'departments' GROUP BY ALL) USING (department_id)
