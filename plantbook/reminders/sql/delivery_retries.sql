-- uses: message_statuses, owner_reminders
WITH listed AS (SELECT DISTINCT * FROM message_statuses JOIN mail_message_tasks USING (message_id)),
still_open AS (
    FROM listed own
    WHERE EXISTS (FROM owner_reminders due WHERE due.task_id = own.task_id AND lower(due.recipient_email) = own.mailbox)
      AND NOT EXISTS (FROM listed other WHERE other.task_id = own.task_id AND other.mailbox = own.mailbox
                      AND (other.turn > own.turn OR other.confirmed_at >= TIMESTAMP '2025-11-24 08:00'))
),
streaks AS (
    SELECT mailbox, count(*) FILTER (status = 'failed' AND turn > last_good) AS failure_streak
    FROM (SELECT *, max(if(status = 'delivered', turn, 0)) OVER (PARTITION BY mailbox) AS last_good
          FROM message_statuses)
    GROUP BY mailbox
)
SELECT *, failure_streak >= 3 AS keeps_failing,
       CASE WHEN open_tasks = 0 THEN 'obsolete' WHEN status = 'pending' THEN 'wait'
            WHEN keeps_failing THEN 'fix_address' ELSE 'retry' END AS verdict
FROM (SELECT message_id, recipient_email, status, failure_streak,
             (SELECT count(*) FROM still_open WHERE still_open.message_id = message.message_id) AS open_tasks
      FROM message_statuses message JOIN streaks USING (mailbox) WHERE status != 'delivered')
