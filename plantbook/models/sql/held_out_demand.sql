-- uses: invoice_lines
WITH targets AS (
    SELECT article_code, count(*) AS learning_lines, unnest(['09', '10', '11']) AS of_year
    FROM invoice_lines WHERE issued < DATE '2025-09-01' AND article_code IS NOT NULL GROUP BY article_code
)
SELECT article_code, '2025-' || of_year AS doc_year_month,
       coalesce(sum(quantita) FILTER (strftime(issued, '%Y-%m') = '2025-' || of_year), 0) AS actual_qty,
       coalesce(sum(quantita) FILTER (strftime(issued, '%Y-%m') = '2024-' || of_year), 0) AS year_before,
       learning_lines
FROM targets JOIN invoice_lines USING (article_code) GROUP BY ALL
