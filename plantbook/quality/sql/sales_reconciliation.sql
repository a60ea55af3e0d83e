-- uses: document_lines, lines_without_header
SELECT 'staging' AS stage, count(*) AS rows_count, sum(quantita) AS qty_total, NULL::DECIMAL(38, 14) AS amount_eur
FROM docrig
UNION ALL SELECT 'no_header', count(*), sum(quantita), NULL FROM lines_without_header
UNION ALL SELECT 'matched', count(*), sum(quantita), NULL FROM (FROM docrig EXCEPT ALL FROM lines_without_header)
UNION ALL SELECT 'fact', count(*), sum(quantita), sum(euro) FROM document_lines
UNION ALL SELECT 'outside_calendar', count(*), sum(quantita), sum(euro) FROM document_lines WHERE issued IS NULL
UNION ALL SELECT 'by_customer', count(*), sum(quantita), sum(euro) FROM document_lines WHERE issued IS NOT NULL
UNION ALL SELECT 'by_group_class', count(*), sum(quantita), sum(euro) FROM document_lines WHERE issued IS NOT NULL
