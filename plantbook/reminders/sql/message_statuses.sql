SELECT message.*, lower(rtrim(recipient_email, ' ')) AS mailbox, delivered_at, confirmed_at,
       CASE WHEN delivered_at IS NOT NULL THEN 'delivered' WHEN refusals > 0 THEN 'failed' ELSE 'pending' END AS status,
       row_number() OVER (ORDER BY queued_at, message_id) AS turn
FROM mail_messages message
LEFT JOIN (SELECT message_id, min(reported_at) FILTER (delivered) AS delivered_at,
                  max(reported_at) FILTER (delivered) AS confirmed_at, count(*) FILTER (NOT delivered) AS refusals
           FROM mail_outcomes GROUP BY message_id) USING (message_id)
