-- uses: described_lines
SELECT year(issued)::SMALLINT AS year_num, month(issued)::TINYINT AS month_num,
       strftime(issued, '%Y-%m') AS doc_year_month,
       buyer.codice AS customer_code, buyer.descrizion AS customer_name,
       buyer.partita_iva, buyer.codice_fiscale, buyer.localita, buyer.provincia,
       count(*) AS rows_count, sum(quantita) AS qty_total, sum(euro) AS amount_eur
FROM described_lines WHERE issued IS NOT NULL GROUP BY ALL
