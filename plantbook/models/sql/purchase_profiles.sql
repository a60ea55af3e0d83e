-- uses: invoice_lines
SELECT customer_code, (DATE '2025-12-01' - max(issued))::INT AS recency_days,
       count(DISTINCT document) AS invoice_count, coalesce(sum(euro), 0) AS amount_eur
FROM invoice_lines WHERE issued <= DATE '2025-11-30' AND customer_code IS NOT NULL GROUP BY ALL
