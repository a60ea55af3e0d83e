WITH versions AS (
    SELECT min(codice) OVER (PARTITION BY fold(codice)) AS customer_code,
           coalesce(dtultagg, DATE '2015-01-01') AS valid_from, descrizion, localita, prov
    FROM anagrafe WHERE codice IS NOT NULL
), daily AS (
    SELECT DISTINCT ON (customer_code, valid_from) * FROM versions
    ORDER BY descrizion DESC NULLS LAST, localita DESC NULLS LAST, prov DESC NULLS LAST
), changes AS (
    SELECT * FROM daily
    QUALIFY [descrizion, localita, prov]
            IS DISTINCT FROM lag([descrizion, localita, prov]) OVER (PARTITION BY customer_code ORDER BY valid_from)
)
SELECT customer_code, valid_from, lead(valid_from) OVER (PARTITION BY customer_code ORDER BY valid_from) AS valid_to,
       valid_to IS NULL AS is_current, descrizion, localita, prov
FROM changes
