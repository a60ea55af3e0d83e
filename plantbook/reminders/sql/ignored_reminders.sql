-- uses: due_times
SELECT task_id, next_due_at, count(DISTINCT sent_at::DATE) AS reminder_days,
       count(DISTINCT lower(rtrim(recipient_email, ' '))) AS recipient_count,
       min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM due_times JOIN maintenance_notification_log USING (task_id)
WHERE next_due_at < TIMESTAMP '2025-12-01 08:00' AND sent_at > anchor AND sent_at <= TIMESTAMP '2025-12-01 08:00'
GROUP BY ALL HAVING reminder_days >= 3
