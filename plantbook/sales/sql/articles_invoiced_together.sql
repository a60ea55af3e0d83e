-- uses: invoice_lines
WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY article_code) AS invoices
    FROM (SELECT DISTINCT document, article_code FROM invoice_lines WHERE article_code IS NOT NULL)
)
SELECT a.article_code AS article_a, b.article_code AS article_b, count(*) AS pair_invoices,
       a.invoices AS invoices_a, b.invoices AS invoices_b,
       count(*) * (SELECT count(DISTINCT document) FROM contents) / (a.invoices * b.invoices) AS lift
FROM contents a JOIN contents b USING (document) WHERE a.article_code < b.article_code
GROUP BY a.article_code, b.article_code, a.invoices, b.invoices HAVING count(*) >= 3
