-- uses: described_movements
-- Surrogate keys are arbitrary, so the codes they stand for take their place.
SELECT * EXCLUDE (datamov, booked, signed_qty, warehouse_descr, reason_descr, reason)
         RENAME (id AS mov_id, customer_code AS customer_key, article_code AS article_key,
                 warehouse_code AS warehouse_key, reason_code AS causale_key),
       strftime(booked, '%Y%m%d')::INT AS mov_date_key
FROM described_movements
