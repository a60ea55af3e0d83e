-- uses: dim_lotto, booked_movements
SELECT lot.codicearti AS article_code, lot.codice AS lot_code, datascad,
       (datascad - DATE '2025-12-01')::INT AS days_left, sum(signed_qty) AS balance, max(datamov) AS last_movement
FROM dim_lotto lot
JOIN booked_movements moved ON fold(moved.codicearti) = fold(lot.codicearti) AND fold(moved.lotto) = fold(lot.codice)
WHERE datascad BETWEEN DATE '2015-01-01' AND DATE '2025-12-31' GROUP BY ALL HAVING balance > 0
