-- uses: owner_reminders
SELECT task_id, recipient_email, place AS position, delivered,
       if(delivered, TIMESTAMP '2025-12-01 08:00', NULL) AS sent_at, if(delivered, 'due_time', NULL) AS reason
FROM owner_reminders
