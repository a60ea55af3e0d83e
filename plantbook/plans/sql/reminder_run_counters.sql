-- uses: due_list, owner_reminders
WITH totals AS (
    SELECT (SELECT count(*) FROM due_list) AS rows_found, count(DISTINCT recipient_email) AS owners,
           count(DISTINCT recipient_email) FILTER (NOT delivered) AS dead
    FROM owner_reminders
), scenarios AS (
    SELECT rows_found, least(rows_found, 1) AS any_due,
           unnest(map_entries(MAP {'owner': [owners, owners - dead, dead], 'owner_dry_run': [owners, 0, owners],
                                   'owner_second_run': [dead, 0, dead], 'static': [1, 1, 0],
                                   'static_dry_run': [1, 0, 1], 'static_failed': [1, 0, 1],
                                   'static_no_addresses': [0, 0, 1]})) AS run
    FROM totals
)
SELECT run.key AS scenario, rows_found, any_due * run.value[1] AS distinct_recipients,
       any_due * run.value[2] AS sent, any_due * run.value[3] AS skipped
FROM scenarios
