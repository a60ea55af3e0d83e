-- uses: dim_article, dim_art_group
SELECT codicearti AS article_code, codice AS actual_group
FROM dim_article LEFT JOIN dim_art_group ON fold(codice) = fold(gruppo)
WHERE codice IS NULL OR timestamp_src >= TIMESTAMP '2025-01-01'
