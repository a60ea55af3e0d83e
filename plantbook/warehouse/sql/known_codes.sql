SELECT * RENAME (timestamp_row AS timestamp_src, username AS username_src)
FROM (SELECT DISTINCT * FROM code_tables WHERE codice IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY source_table, fold(codice)) = 1
