-- uses: described_movements
SELECT strftime(booked, '%Y-%m') AS year_month, warehouse_code, warehouse_descr, reason_code, reason_descr,
       count(*) AS rows_count, sum(quantita) AS qty_total, sum(valore) AS value_total
FROM described_movements WHERE booked IS NOT NULL GROUP BY ALL
