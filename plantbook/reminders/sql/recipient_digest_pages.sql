-- uses: owner_reminders
SELECT recipient_email, page, max(page) OVER (PARTITION BY recipient_email) AS page_count,
       list(struct_pack(task_id, title, next_due_at, area) ORDER BY place) AS tasks
FROM (SELECT *, (place - 1) // 1000 + 1 AS page FROM owner_reminders) GROUP BY recipient_email, page
