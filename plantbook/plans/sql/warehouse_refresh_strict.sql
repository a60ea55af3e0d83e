-- uses: staging_keys, duplicate_keys, lines_without_header
WITH violations(source_table, rows_read, null_key_rows, repeated_key_rows) AS (
    SELECT master,
           (SELECT count(*) FROM staging_keys WHERE source_table = master),
           (SELECT count(*) FROM staging_keys WHERE source_table = master AND list_count(parts) < len(parts)),
           (SELECT coalesce(sum(row_count), 0)::BIGINT FROM duplicate_keys WHERE source_table = master)
    FROM unnest(['anagrafe', 'magart', 'lotti', 'magana', 'caumag', 'maggrp', 'magcls']) masters(master)
    UNION ALL
    SELECT 'docrig', count(*),
           count(*) - count(numeroriga) - (SELECT count(*) FROM lines_without_header WHERE numeroriga IS NULL), 0
    FROM docrig
)
SELECT *, sum(null_key_rows + repeated_key_rows) OVER () = 0 AS published FROM violations
