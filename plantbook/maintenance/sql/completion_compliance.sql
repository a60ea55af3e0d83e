-- uses: finished_cycles
SELECT strftime(done_at, '%Y-%m') AS year_month, department_id, count(*) AS cycle_count,
       count(*) FILTER (days_late > 0) AS late_count, avg(days_late) FILTER (days_late > 0) AS mean_days_late
FROM finished_cycles GROUP BY ALL
