-- uses: invoice_lines
SELECT year_num, provincia,
       (row_number() OVER (PARTITION BY year_num, provincia ORDER BY amount_eur DESC, customer_code))::INT AS position,
       customer_code, customer_name, amount_eur
FROM (SELECT year(issued)::SMALLINT AS year_num, buyer.provincia, customer_code, buyer.descrizion AS customer_name,
             coalesce(sum(euro), 0) AS amount_eur
      FROM invoice_lines WHERE issued IS NOT NULL AND customer_code IS NOT NULL GROUP BY ALL)
QUALIFY position <= 10
