WITH RECURSIVE sends AS MATERIALIZED (
    SELECT id, task_id, lower(rtrim(recipient_email, ' ')) AS mailbox, sent_at,
           row_number() OVER (PARTITION BY task_id, mailbox ORDER BY sent_at, id) AS turn
    FROM maintenance_notification_log
), walk AS (
    SELECT id, task_id, mailbox, turn, id AS allowed_id, sent_at AS allowed_at FROM sends WHERE turn = 1
    UNION ALL
    SELECT sends.id, sends.task_id, sends.mailbox, sends.turn,
           if(sent_at > allowed_at + INTERVAL 7 DAY, sends.id, allowed_id),
           if(sent_at > allowed_at + INTERVAL 7 DAY, sent_at, allowed_at)
    FROM walk JOIN sends ON sends.task_id = walk.task_id AND sends.mailbox = walk.mailbox AND sends.turn = walk.turn + 1
)
SELECT id AS log_id, task_id, id = allowed_id AS allowed, nullif(allowed_id, id) AS blocked_by FROM walk
