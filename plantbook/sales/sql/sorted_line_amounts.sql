-- uses: invoice_lines
SELECT strftime(issued, '%Y-%m') AS doc_year_month, list(euro ORDER BY euro) AS amounts
FROM invoice_lines WHERE issued IS NOT NULL AND euro IS NOT NULL GROUP BY ALL
