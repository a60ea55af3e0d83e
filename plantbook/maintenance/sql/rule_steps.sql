-- Each rule's own interval, and its step unless that is too long for any date to take.
SELECT *,
       list_position(['INTERVAL_DAYS', 'WEEKLY', 'MONTHLY', 'YEARLY'], kind) AS place,
       place IS NOT NULL AS is_known,
       [interval_days, interval_weeks, interval_months, interval_years][place] AS own,
       if(abs(own::BIGINT) * [1, 7, 28, 365][place] < 4000000, own, NULL)
           * [INTERVAL 1 DAY, INTERVAL 7 DAY, INTERVAL 1 MONTH, INTERVAL 1 YEAR][place] AS step
FROM maintenance_rules
