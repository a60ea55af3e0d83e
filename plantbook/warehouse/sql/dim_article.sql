SELECT * RENAME (codice AS codicearti, timestamp_row AS timestamp_src, username AS username_src)
FROM (SELECT DISTINCT * FROM magart WHERE codice IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY fold(codice)) = 1
