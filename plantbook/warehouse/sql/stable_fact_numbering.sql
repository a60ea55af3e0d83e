SELECT row_number() OVER (ORDER BY datamov NULLS LAST, id NULLS LAST, codicearti NULLS LAST, magazzino NULLS LAST,
                                   quantita NULLS LAST) AS fact_id,
       datamov, id AS mov_id, codicearti, magazzino, quantita
FROM magmov
