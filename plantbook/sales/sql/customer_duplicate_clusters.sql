-- uses: dim_customer
WITH RECURSIVE numbers AS (
    SELECT codice, 'vat ' || fold(partita_iva) AS number FROM dim_customer WHERE trim(partita_iva, '0 ') != ''
    UNION ALL SELECT codice, 'tax ' || fold(codice_fiscale) FROM dim_customer WHERE trim(codice_fiscale, '0 ') != ''
), reach(customer_code, reached) AS (
    SELECT codice, codice FROM dim_customer
    UNION
    SELECT customer_code, other.codice
    FROM reach JOIN numbers own ON own.codice = reached JOIN numbers other USING (number)
)
SELECT customer_code, min(reached) AS cluster_code, count(*) AS cluster_size FROM reach GROUP BY ALL
