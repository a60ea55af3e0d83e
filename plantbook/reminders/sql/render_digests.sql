-- uses: owner_reminders
WITH table_rows AS (
    SELECT *, [replace(replace(replace(replace(replace(cell,
                   '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#39;')
               FOR cell IN [task_id::VARCHAR, title, strftime(next_due_at, '%Y-%m-%d %H:%M:%S'), area]] AS cells
    FROM owner_reminders
)
SELECT recipient_email, 'Scadenze entro 7 giorni (2025-12-01)' AS subject,
       string_agg('<tr><td>' || array_to_string(cells, '</td><td>') || '</td></tr>', '' ORDER BY place) AS rows_html
FROM table_rows GROUP BY recipient_email
