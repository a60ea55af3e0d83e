-- uses: dim_customer, dim_article, dim_warehouse, dim_causale_mag
SELECT movement.*,
       buyer.codice AS customer_code, article.codicearti AS article_code,
       warehouse.codice AS warehouse_code, warehouse.descrizion AS warehouse_descr,
       reason.codice AS reason_code, reason.descrizion AS reason_descr, reason,
       if(year(datamov) BETWEEN 2015 AND 2035, datamov, NULL) AS booked,
       coalesce(quantita, 0)::DECIMAL(24, 6) * (coalesce(qtacar, 0)::INT - coalesce(qtascar, 0)) AS signed_qty
FROM magmov movement
LEFT JOIN dim_customer buyer ON fold(buyer.codice) = fold(movement.codicecf)
LEFT JOIN dim_article article ON fold(article.codicearti) = fold(movement.codicearti)
LEFT JOIN dim_warehouse warehouse ON fold(warehouse.codice) = fold(movement.magazzino)
LEFT JOIN dim_causale_mag reason ON fold(reason.codice) = fold(movement.codcausale)
