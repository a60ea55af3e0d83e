WITH abroad AS (
    SELECT *, upper(rtrim(valuta, ' ')) AS currency FROM doctes
    WHERE currency NOT IN ('', 'EUR') AND year(datadoc) BETWEEN 2015 AND 2035
), quotes AS (
    SELECT currency, datadoc AS rate_date, max(eurocambio) AS filled_rate FROM abroad WHERE eurocambio > 0 GROUP BY ALL
)
SELECT tipodoc, esanno, numerodoc, datadoc, abroad.currency, rate_date, filled_rate
FROM abroad ASOF LEFT JOIN quotes ON quotes.currency = abroad.currency AND rate_date <= datadoc
WHERE coalesce(eurocambio, 0) = 0
