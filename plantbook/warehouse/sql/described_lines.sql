-- uses: document_lines, dim_customer, dim_article, dim_art_group, dim_art_class, dim_warehouse, dim_tipodoc
-- Each line with the whole row of each of its dimensions as a struct.
SELECT line.*, buyer, article, art_group, art_class, warehouse, kind
FROM document_lines line
LEFT JOIN dim_customer buyer ON fold(buyer.codice) = fold(line.codicecf)
LEFT JOIN dim_article article ON fold(article.codicearti) = fold(line.codicearti)
LEFT JOIN dim_art_group art_group ON fold(art_group.codice) = fold(article.gruppo)
LEFT JOIN dim_art_class art_class ON fold(art_class.codice) = fold(article.classe)
LEFT JOIN dim_warehouse warehouse ON fold(warehouse.codice) = fold(line.magpartenz)
LEFT JOIN dim_tipodoc kind ON fold(kind.tipodoc) = line.doc_type
