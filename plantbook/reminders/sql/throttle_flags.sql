-- uses: task_recipients
SELECT pair.task_id, pair.recipient_email, count(sent.id) AS recent_count, least(recent_count, 1)::INT AS recent
FROM task_recipients pair
LEFT JOIN (FROM maintenance_notification_log WHERE sent_at >= TIMESTAMP '2025-11-24 08:00') sent
       ON sent.task_id = pair.task_id AND lower(rtrim(sent.recipient_email, ' ')) = lower(pair.recipient_email)
GROUP BY pair.task_id, pair.recipient_email
