-- uses: owner_reminders
SELECT recipient_email, count(*) AS task_count,
       list(struct_pack(task_id, title, next_due_at, area) ORDER BY place) AS tasks
FROM owner_reminders GROUP BY ALL
