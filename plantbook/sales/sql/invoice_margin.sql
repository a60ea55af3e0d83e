-- uses: invoice_lines, described_movements
WITH costs AS (SELECT article_code, booked, max(ultcosto) AS cost FROM described_movements
               WHERE ultcosto > 0 AND booked IS NOT NULL GROUP BY ALL),
costed AS (
    SELECT issued, sold.article_code, euro, if(euro IS NULL, NULL, quantita::DECIMAL(20, 8) * cost) AS outlay
    FROM invoice_lines sold ASOF LEFT JOIN costs ON costs.article_code = sold.article_code AND booked <= issued
)
SELECT strftime(issued, '%Y-%m') AS doc_year_month, article_code, count(*) AS line_count, count(outlay) AS costed_lines,
       sum(euro) FILTER (outlay IS NOT NULL) AS revenue_eur, sum(outlay) AS cost_eur,
       revenue_eur - cost_eur AS margin_eur
FROM costed WHERE issued IS NOT NULL AND article_code IS NOT NULL GROUP BY doc_year_month, article_code
