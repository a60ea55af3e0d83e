-- uses: invoice_lines
SELECT strftime(moment, '%Y%m%d')::INT AS date_key, moment::DATE AS full_date, year(moment)::SMALLINT AS year_num,
       month(moment)::TINYINT AS month_num, day(moment)::TINYINT AS day_num, strftime(moment, '%Y-%m') AS year_month,
       quarter(moment)::TINYINT AS quarter_num, (isodow(moment) % 7 + 1)::TINYINT AS day_of_week,
       dayname(moment) AS day_name, monthname(moment) AS month_name, (isodow(moment) > 5)::TINYINT AS is_weekend,
       count(DISTINCT document) AS invoice_count, count(document) AS line_count, coalesce(sum(euro), 0) AS amount_eur
FROM range(DATE '2015-01-01', DATE '2036-01-01', INTERVAL 1 DAY) days(moment)
LEFT JOIN invoice_lines ON issued = moment GROUP BY moment
