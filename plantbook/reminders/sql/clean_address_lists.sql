WITH pieces AS (
    SELECT list_id, codice, generate_subscripts(parts, 1) AS place,
           regexp_replace(unnest(parts), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS address
    FROM (SELECT row_number() OVER () AS list_id, codice, string_split(email, ',') AS parts FROM anagrafe)
), kept AS (SELECT DISTINCT ON (list_id, lower(address)) * FROM pieces WHERE address != '' ORDER BY place)
SELECT codice, (row_number() OVER (PARTITION BY list_id ORDER BY place))::INT AS position, address FROM kept
