-- uses: placed_movements
WITH costs AS (
    SELECT DISTINCT ON (article_code) article_code, ultcosto AS last_cost
    FROM placed_movements WHERE ultcosto > 0 ORDER BY datamov DESC, ultcosto DESC
)
SELECT article_code, warehouse_code, sum(signed_qty) AS balance, last_cost, round(balance * last_cost, 2) AS stock_value
FROM placed_movements LEFT JOIN costs USING (article_code)
GROUP BY article_code, warehouse_code, last_cost HAVING balance != 0
