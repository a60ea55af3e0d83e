SELECT * RENAME (partiva AS partita_iva, codfiscale AS codice_fiscale, statocf AS stato_cf, codnazione AS cod_nazione,
                 codiceiso AS cod_iso, prov AS provincia, dtultagg AS dt_ult_agg)
FROM (SELECT DISTINCT * FROM anagrafe WHERE codice IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY fold(codice)) = 1
