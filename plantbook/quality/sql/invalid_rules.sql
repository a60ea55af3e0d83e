-- uses: rule_steps
SELECT * FROM (
    SELECT id AS rule_id, task_id,
           unnest([if(NOT is_known, 'bad_kind', NULL),
                   if(active NOT IN (0, 1), 'bad_active', NULL),
                   if(is_known AND own IS NULL, 'missing_interval', NULL),
                   if(own <= 0, 'non_positive_interval', NULL),
                   if(is_known AND list_count([interval_days, interval_weeks, interval_months, interval_years])
                                   > list_count([own]), 'stray_interval', NULL),
                   if(active = 1 AND EXISTS (FROM rule_steps earlier
                                             WHERE earlier.id < this.id AND earlier.active = 1
                                               AND earlier.task_id = this.task_id AND earlier.kind = this.kind
                                               AND earlier.own = this.own), 'repeated', NULL)]) AS problem
    FROM rule_steps this
) WHERE problem IS NOT NULL
