-- uses: message_statuses
SELECT DISTINCT message_id, task_id, recipient_email, delivered_at AS sent_at, subject, 'due_time' AS reason
FROM message_statuses JOIN mail_message_tasks listed USING (message_id)
WHERE status = 'delivered' AND task_id IN (SELECT id FROM maintenance_tasks)
  AND NOT EXISTS (FROM maintenance_notification_log logged
                  WHERE logged.task_id = listed.task_id AND lower(rtrim(logged.recipient_email, ' ')) = mailbox
                    AND logged.sent_at::DATE = delivered_at::DATE)
