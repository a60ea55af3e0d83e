-- uses: invoice_lines
SELECT article_code, year(issued)::SMALLINT AS year_num, count(*) AS line_count,
       count(DISTINCT nullif(fold(codicecf), '')) AS customers
FROM invoice_lines WHERE issued IS NOT NULL AND article_code IS NOT NULL GROUP BY article_code, ROLLUP (year_num)
