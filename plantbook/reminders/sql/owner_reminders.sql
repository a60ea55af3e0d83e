-- uses: due_list, throttle_flags
SELECT recipient_email, task_id, title, next_due_at, area,
       (row_number() OVER (PARTITION BY recipient_email ORDER BY position))::INT AS place,
       lower(recipient_email) NOT LIKE '%.invalid' AS delivered
FROM due_list JOIN throttle_flags USING (task_id) WHERE recent = 0
