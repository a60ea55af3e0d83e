-- uses: staging_keys
SELECT source_table, min(parts[1]) AS key_1, min(parts[2]) AS key_2, min(parts[3]) AS key_3, min(parts[4]) AS key_4,
       count(*) AS row_count, count(DISTINCT version) AS version_count
FROM staging_keys
WHERE list_count(parts) = len(parts)
GROUP BY source_table, [fold(piece) FOR piece IN parts]
HAVING count(*) > 1
