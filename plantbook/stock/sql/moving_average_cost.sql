-- uses: booked_movements
WITH RECURSIVE days AS (
    SELECT article_code, datamov, sum(signed_qty) AS net,
           sum(net) OVER (PARTITION BY article_code ORDER BY datamov) - net AS held,
           sum(net) OVER (PARTITION BY article_code) AS balance,
           sum(signed_qty::DOUBLE) FILTER (signed_qty > 0 AND ultcosto > 0) AS received,
           sum(signed_qty::DOUBLE * ultcosto) FILTER (signed_qty > 0 AND ultcosto > 0) AS paid
    FROM booked_movements WHERE article_code IS NOT NULL GROUP BY article_code, datamov
), receipts AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY article_code ORDER BY datamov) AS turn FROM days WHERE received > 0
), walk(article_code, balance, receipt_days, average_cost) AS (
    SELECT article_code, balance, turn, paid / received FROM receipts WHERE turn = 1
    UNION ALL
    SELECT walk.article_code, walk.balance, turn,
           (greatest(held, 0) * average_cost + paid) / (greatest(held, 0) + received)
    FROM walk JOIN receipts ON receipts.article_code = walk.article_code AND turn = receipt_days + 1
)
SELECT DISTINCT ON (article_code) * FROM walk ORDER BY receipt_days DESC
