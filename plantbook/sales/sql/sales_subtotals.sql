-- uses: invoice_lines
SELECT total_level, if(depth >= 1, year(issued), NULL)::SMALLINT AS year_num,
       if(depth >= 2, art_group.codice, NULL) AS art_group_code,
       if(depth >= 3, art_class.codice, NULL) AS art_class_code, count(*) AS rows_count, sum(euro) AS amount_eur
FROM (SELECT *, unnest(['all', 'year', 'group', 'class']) AS total_level, unnest(range(4)) AS depth FROM invoice_lines)
WHERE issued IS NOT NULL GROUP BY ALL
