-- uses: described_movements
SELECT id AS mov_id, strftime(booked, '%Y%m%d')::INT AS mov_date_key, customer_code, article_code, warehouse_code,
       reason_code, quantita, valore
FROM described_movements
