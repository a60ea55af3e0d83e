WITH staging AS (
    SELECT 'anagrafe' AS source_table, * FROM anagrafe
    UNION ALL BY NAME SELECT 'magart' AS source_table, * FROM magart
    UNION ALL BY NAME SELECT 'lotti' AS source_table, * FROM lotti
    UNION ALL BY NAME SELECT 'doctes' AS source_table, * FROM doctes
    UNION ALL BY NAME SELECT 'docrig' AS source_table, * FROM docrig
    UNION ALL BY NAME SELECT 'magmov' AS source_table, * FROM magmov
    UNION ALL BY NAME SELECT * FROM code_tables
), cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM staging)
    UNPIVOT INCLUDE NULLS (bad_value FOR column_name IN (COLUMNS(* EXCLUDE (source_table))))
), definitions(source_table, required, widths) AS (
    -- The required columns and the declared widths of each table.
    VALUES ('anagrafe', ['codice'],
            MAP {'codice': 6, 'descrizion': 50, 'supragsoc': 40, 'partiva': 28, 'codfiscale': 16, 'statocf': 1,
                 'codnazione': 3, 'codiceiso': 2, 'localita': 40, 'prov': 2, 'cap': 5, 'indirizzo': 50,
                 'telefono': 16, 'email': 80}),
           ('magart', ['codice'],
            MAP {'codice': 20, 'descrizion': 50, 'unmisura': 2, 'gruppo': 5, 'classe': 5, 'classeabc': 1,
                 'statoart': 1, 'ubicazione': 6, 'marca': 3, 'cer': 6, 'username': 20}),
           ('lotti', ['codicearti', 'codice'], MAP {'codicearti': 20, 'codice': 20, 'descrizion': 40, 'username': 20}),
           ('magana', ['codice'], MAP {'codice': 5, 'descrizion': 50, 'cantiere': 12, 'vds': 11, 'username': 20}),
           ('caumag', ['codice'],
            MAP {'codice': 5, 'descrizion': 80, 'ppordin': 1, 'ppimpegn': 1, 'pcordin': 1, 'pcimpegn': 1,
                 'apordin': 1, 'apimpegn': 1, 'acordin': 1, 'acimpegn': 1, 'username': 40}),
           ('maggrp', ['codice'], MAP {'codice': 5, 'descrizion': 30}),
           ('magcls', ['codice'], MAP {'codice': 5, 'descrizion': 60}),
           ('doctes', ['tipodoc', 'esanno', 'numerodoc'],
            MAP {'tipodoc': 2, 'esanno': 4, 'numerodoc': 20, 'codicecf': 6, 'valuta': 3}),
           ('docrig', ['tipodoc', 'esanno', 'numerodoc', 'numeroriga'],
            MAP {'tipodoc': 2, 'esanno': 4, 'numerodoc': 20, 'codicearti': 20, 'magpartenz': 5, 'magarrivo': 5,
                 'lotto': 20, 'aliiva': 3}),
           ('magmov', [], MAP {'codicecf': 6, 'codicearti': 20, 'magazzino': 5, 'codcausale': 5, 'lotto': 20})
)
SELECT source_table, column_name, if(bad_value IS NULL, 'missing', 'too_long') AS problem, bad_value,
       count(*) AS row_count
FROM cells JOIN definitions USING (source_table)
WHERE bad_value IS NULL AND list_contains(required, column_name) OR length(rtrim(bad_value, ' ')) > widths[column_name]
GROUP BY ALL
