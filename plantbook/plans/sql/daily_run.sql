-- uses: reminder_run_counters, document_lines
SELECT 'reminders' AS job, metric, metric_value
FROM (FROM reminder_run_counters WHERE scenario = 'owner')
UNPIVOT (metric_value FOR metric IN (rows_found, distinct_recipients, sent, skipped))
UNION ALL SELECT 'warehouse', 'fact_docrig', count(*) FROM document_lines
UNION ALL SELECT 'warehouse', 'fact_magmov', count(*) FROM magmov
UNION ALL SELECT 'run', 'failed_jobs', 0
