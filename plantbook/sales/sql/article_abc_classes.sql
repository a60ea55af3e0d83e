-- uses: invoice_lines
WITH amounts AS (
    SELECT known.codicearti AS article_code, coalesce(sum(euro), 0) AS amount_eur, classeabc AS stored_class
    FROM dim_article known
    LEFT JOIN (FROM invoice_lines WHERE datadoc BETWEEN DATE '2024-12-01' AND DATE '2025-11-30') sold
           ON sold.article_code = known.codicearti
    GROUP BY ALL
), ranked AS (
    SELECT *, sum(amount_eur) OVER (ORDER BY amount_eur DESC, article_code) - amount_eur AS ahead,
           sum(amount_eur) FILTER (amount_eur > 0) OVER () AS total
    FROM amounts
)
SELECT article_code, amount_eur,
       CASE WHEN amount_eur <= 0 THEN 'C' WHEN 5 * ahead < 4 * total THEN 'A' WHEN 20 * ahead < 19 * total THEN 'B'
            ELSE 'C' END AS abc_class,
       stored_class
FROM ranked
