-- uses: invoice_lines
WITH months AS (
    SELECT customer_code, date_trunc('month', issued) AS start, coalesce(sum(euro), 0) AS amount
    FROM invoice_lines WHERE issued IS NOT NULL AND customer_code IS NOT NULL GROUP BY ALL
)
SELECT customer_code, strftime(this.start, '%Y-%m') AS doc_year_month, this.amount AS amount_eur,
       sum(past.amount) FILTER (year(past.start) = year(this.start)) AS ytd_eur,
       sum(past.amount) FILTER (past.start > this.start - INTERVAL 1 YEAR) AS trailing_12m_eur,
       sum(past.amount) FILTER (past.start = this.start - INTERVAL 1 YEAR) AS prior_year_eur
FROM months this JOIN months past USING (customer_code) WHERE past.start <= this.start GROUP BY ALL
