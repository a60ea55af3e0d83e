-- uses: described_lines
SELECT year(issued)::SMALLINT AS year_num, month(issued)::TINYINT AS month_num,
       strftime(issued, '%Y-%m') AS doc_year_month,
       art_group.codice AS art_group_code, art_group.descrizion AS art_group_descr,
       art_class.codice AS art_class_code, art_class.descrizion AS art_class_descr,
       count(*) AS rows_count, sum(quantita) AS qty_total, sum(euro) AS amount_eur
FROM described_lines WHERE issued IS NOT NULL GROUP BY ALL
