-- uses: described_lines
SELECT doc_type AS order_type, buyer.codice AS customer_code, count(*) AS open_lines, sum(quantitare) AS open_qty,
       sum(quantitare::DOUBLE * coalesce(prezzoun, 0) * rate) AS open_eur,
       coalesce(sum(quantitare) FILTER (promised <= DATE '2025-11-30'), 0) AS overdue_qty,
       min(promised) FILTER (promised <= DATE '2025-11-30') AS oldest_overdue
FROM described_lines WHERE kind.is_order = 1 AND quantitare > 0 GROUP BY ALL
