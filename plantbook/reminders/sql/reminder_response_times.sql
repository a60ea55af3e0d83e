SELECT sent.id AS log_id, sent.task_id, sent_at, done_at,
       (epoch_us(done_at) - epoch_us(sent_at)) // 1000000 AS wait_seconds
FROM maintenance_notification_log sent
ASOF LEFT JOIN (FROM maintenance_events WHERE done_at <= TIMESTAMP '2025-12-01 08:00') done
            ON done.task_id = sent.task_id AND done_at >= sent_at
