-- uses: placed_movements
-- Everything that ever left is taken from the oldest receipts.
WITH layers AS (
    SELECT article_code, warehouse_code, datamov, DATE '2025-12-01' - datamov AS age,
           least(signed_qty,
                 sum(greatest(signed_qty, 0)) OVER (place ORDER BY datamov ROWS UNBOUNDED PRECEDING)
                 + sum(least(signed_qty, 0)) OVER place) AS remaining
    FROM placed_movements WINDOW place AS (PARTITION BY article_code, warehouse_code)
)
SELECT article_code, warehouse_code, sum(remaining) AS balance,
       coalesce(sum(remaining) FILTER (age <= 90), 0) AS qty_to_90,
       coalesce(sum(remaining) FILTER (age BETWEEN 91 AND 365), 0) AS qty_to_365,
       coalesce(sum(remaining) FILTER (age > 365), 0) AS qty_older, min(datamov) AS oldest_receipt
FROM layers WHERE remaining > 0 GROUP BY ALL
