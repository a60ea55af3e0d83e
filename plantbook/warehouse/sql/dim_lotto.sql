SELECT * RENAME (timestamp_row AS timestamp_src, username AS username_src)
FROM (SELECT DISTINCT * FROM lotti WHERE codicearti IS NOT NULL AND codice IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY fold(codicearti), fold(codice)) = 1
