-- uses: staging_keys
WITH uses(child_table, child_column, master, code) AS (
    SELECT 'doctes', 'codicecf', 'anagrafe', codicecf FROM doctes
    UNION ALL SELECT 'docrig', 'codicearti', 'magart', codicearti FROM docrig
    UNION ALL SELECT 'docrig', 'magpartenz', 'magana', magpartenz FROM docrig
    UNION ALL SELECT 'docrig', 'magarrivo', 'magana', magarrivo FROM docrig
    UNION ALL SELECT 'magmov', 'codicecf', 'anagrafe', codicecf FROM magmov
    UNION ALL SELECT 'magmov', 'codicearti', 'magart', codicearti FROM magmov
    UNION ALL SELECT 'magmov', 'magazzino', 'magana', magazzino FROM magmov
    UNION ALL SELECT 'magmov', 'codcausale', 'caumag', codcausale FROM magmov
    UNION ALL SELECT 'lotti', 'codicearti', 'magart', codicearti FROM lotti
    UNION ALL SELECT 'magart', 'gruppo', 'maggrp', gruppo FROM magart
    UNION ALL SELECT 'magart', 'classe', 'magcls', classe FROM magart
), defined AS (SELECT source_table, parts[1] AS codice FROM staging_keys)
SELECT child_table, child_column, min(code) AS orphan_code, count(*) AS row_count
FROM uses ANTI JOIN defined ON source_table = master AND fold(codice) = fold(code)
WHERE rtrim(code, ' ') != ''
GROUP BY child_table, child_column, fold(code)
