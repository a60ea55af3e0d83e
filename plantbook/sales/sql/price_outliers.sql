-- uses: invoice_lines
WITH priced AS (
    SELECT tipodoc, esanno, numerodoc, numeroriga, article_code, prezzoun::DECIMAL(19, 8) * rate AS price_eur
    FROM invoice_lines WHERE price_eur > 0
), medians AS (
    SELECT article_code, list(price_eur ORDER BY price_eur)[(count(*) + 1) // 2] AS median_eur
    FROM priced GROUP BY ALL HAVING count(*) >= 5
)
SELECT *, if(price_eur > median_eur, 'high', 'low') AS side
FROM priced JOIN medians USING (article_code) WHERE price_eur > 5 * median_eur OR 5 * price_eur < median_eur
