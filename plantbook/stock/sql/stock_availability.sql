-- uses: placed_movements
WITH days AS (
    SELECT article_code, warehouse_code, datamov, sum(signed_qty) AS net,
           sum(quantita::DECIMAL(24, 6) * coalesce(ordin,
               MAP {'+': 1, '-': -1}[trim(if(reason.magaflag = 1, reason.apordin, reason.ppordin))])) AS orders,
           sum(quantita::DECIMAL(24, 6) * coalesce(impegn,
               MAP {'+': 1, '-': -1}[trim(if(reason.magaflag = 1, reason.apimpegn, reason.ppimpegn))])) AS promises
    FROM placed_movements GROUP BY ALL
), positions AS (
    SELECT article_code, warehouse_code, sum(net) AS on_hand,
           list_reduce(list(coalesce(orders, 0) ORDER BY datamov),
                       lambda held, change: greatest(held + change, 0), 0::DECIMAL(38, 6)) AS ordered,
           list_reduce(list(coalesce(promises, 0) ORDER BY datamov),
                       lambda held, change: greatest(held + change, 0), 0::DECIMAL(38, 6)) AS reserved
    FROM days GROUP BY article_code, warehouse_code
)
SELECT *, on_hand - reserved AS available, available + ordered AS projected FROM positions
