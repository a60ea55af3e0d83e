WITH leads AS (
    SELECT strftime(datadoc, '%Y-%m') AS doc_year_month, fold(tipodoc) AS order_type,
           len([day FOR day IN generate_series(datadoc + 1, dataconseg, INTERVAL 1 DAY) IF isodow(day) <= 5]) AS days
    FROM doctes
    WHERE order_type IN ('OC', 'OF', 'OR', 'OX')
      AND datadoc >= DATE '2015-01-01' AND dataconseg BETWEEN datadoc AND DATE '2035-12-31'
)
SELECT doc_year_month, order_type, count(*) AS order_count, avg(days) AS mean_days,
       list(days ORDER BY days)[(count(*) + 1) // 2]::INT AS median_days,
       list(days ORDER BY days)[(9 * count(*) + 9) // 10]::INT AS p90_days
FROM leads GROUP BY ALL
