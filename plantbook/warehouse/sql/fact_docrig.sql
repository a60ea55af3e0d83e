-- uses: described_lines
-- Surrogate keys are arbitrary, so the codes they stand for take their place.
SELECT * EXCLUDE (datadoc, dataconseg, doc_type, document, issued, promised, rate, euro,
                  buyer, article, art_group, art_class, warehouse, kind),
       strftime(issued, '%Y%m%d')::INT AS doc_date_key, strftime(promised, '%Y%m%d')::INT AS deliv_date_key,
       buyer.codice AS customer_key, article.codicearti AS article_key,
       warehouse.codice AS warehouse_key, kind.tipodoc AS tipodoc_key
FROM described_lines
