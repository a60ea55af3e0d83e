-- Every staging row as its key, a list of texts, and as one text that tells versions apart.
SELECT 'anagrafe' AS source_table, [codice] AS parts, t::VARCHAR AS version FROM anagrafe t
UNION ALL SELECT 'magart', [codice], t::VARCHAR FROM magart t
UNION ALL SELECT source_table, [codice], t::VARCHAR FROM code_tables t
          WHERE source_table IN ('magana', 'caumag', 'maggrp', 'magcls')
UNION ALL SELECT 'lotti', [codicearti, codice], t::VARCHAR FROM lotti t
UNION ALL SELECT 'doctes', [tipodoc, esanno, numerodoc], t::VARCHAR FROM doctes t
UNION ALL SELECT 'docrig', [tipodoc, esanno, numerodoc, numeroriga::VARCHAR], t::VARCHAR FROM docrig t
UNION ALL SELECT 'magmov', [id::VARCHAR], t::VARCHAR FROM magmov t
