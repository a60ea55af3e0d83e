SELECT task.id AS task_id, operators.id AS operator_id,
       regexp_replace(email, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS recipient_email
FROM maintenance_tasks task JOIN operators ON operators.id = responsible_operator_id
WHERE recipient_email != ''
