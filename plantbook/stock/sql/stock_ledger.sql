-- uses: placed_movements
WITH days AS (
    SELECT article_code, warehouse_code, datamov, sum(signed_qty) AS net_qty,
           sum(net_qty) OVER (PARTITION BY article_code, warehouse_code ORDER BY datamov) AS balance
    FROM placed_movements GROUP BY article_code, warehouse_code, datamov
), spells AS (
    SELECT *, count(*) FILTER (balance >= 0) OVER (PARTITION BY article_code, warehouse_code ORDER BY datamov) AS spell
    FROM days
)
SELECT * EXCLUDE (spell),
       if(balance < 0, min(datamov) OVER (PARTITION BY article_code, warehouse_code, spell, balance < 0), NULL)
           AS negative_since
FROM spells
