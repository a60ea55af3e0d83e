-- uses: described_lines
SELECT tipodoc, esanno, numerodoc, numeroriga,
       issued AS doc_date, year(issued)::SMALLINT AS doc_year, month(issued)::TINYINT AS doc_month,
       strftime(issued, '%Y-%m') AS doc_year_month,
       promised AS deliv_date, strftime(promised, '%Y-%m') AS deliv_year_month,
       buyer.codice AS customer_code, buyer.descrizion AS customer_name, buyer.partita_iva AS customer_piva,
       buyer.localita AS customer_city, buyer.provincia AS customer_prov,
       article.codicearti AS article_code, article.descrizion AS article_descr, article.unmisura AS article_um,
       article.gruppo AS article_group_code, article.classe AS article_class_code,
       art_group.descrizion AS article_group_descr, art_class.descrizion AS article_class_descr,
       warehouse.codice AS warehouse_code, warehouse.descrizion AS warehouse_descr,
       kind.tipodoc AS tipodoc_code, kind.tipo_fiscale AS tipodoc_tipo_fiscale, kind.direction AS tipodoc_direction,
       quantita, quantitare, prezzoun, prezzotot, scontiv, aliiva, valuta, cambio, eurocambio, euro AS amount_eur
FROM described_lines
