-- uses: staging_keys
SELECT source_table, parts AS natural_key,
       if(list_count(parts) < len(parts), 'null_key', 'conflicting_key') AS reason, copies
FROM (SELECT *, count(*) AS copies FROM staging_keys GROUP BY ALL)
WHERE source_table NOT IN ('doctes', 'docrig', 'magmov')
QUALIFY reason = 'null_key' OR count(*) OVER (PARTITION BY source_table, [fold(piece) FOR piece IN parts]) > 1
