-- uses: described_movements
SELECT article_code, warehouse_code, count(*) AS movement_count, sum(signed_qty) AS balance
FROM (SELECT DISTINCT * FROM described_movements) WHERE article_code IS NOT NULL AND warehouse_code IS NOT NULL
GROUP BY ALL
