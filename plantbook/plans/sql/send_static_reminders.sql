-- uses: due_list
SELECT task_id, address AS recipient_email, TIMESTAMP '2025-12-01 08:00' AS sent_at,
       'Scadenze entro 7 giorni (2025-12-01)' AS subject, 'due_time' AS reason
FROM (SELECT task_id, unnest(['Officina@example.com', 'turni@example.com']) AS address FROM due_list) pair
WHERE NOT EXISTS (FROM maintenance_notification_log sent
                  WHERE sent.task_id = pair.task_id AND lower(rtrim(sent.recipient_email, ' ')) = lower(address)
                    AND sent.sent_at >= TIMESTAMP '2025-11-24 08:00')
