WITH anchors AS (
    SELECT id AS task_id,
           if(id IN (SELECT task_id FROM maintenance_rules WHERE active = 1 AND kind = 'YEARLY'),
              DATE '2026-06-01', DATE '2026-01-01') AS day
    FROM maintenance_tasks WHERE active = 1
    EXCEPT SELECT task_id, done_at::DATE FROM maintenance_events
)
SELECT task_id, day + INTERVAL 8 HOUR AS done_at, NULL::BIGINT AS done_by_operator_id,
       'AUTO_SEED baseline ' || day AS notes
FROM anchors
