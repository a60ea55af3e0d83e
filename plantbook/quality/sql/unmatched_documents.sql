SELECT min(tipodoc) AS tipodoc, min(esanno) AS esanno, min(numerodoc) AS numerodoc,
       CASE WHEN count(is_header) = 0 THEN 'no_header'
            WHEN count(is_line) = 0 THEN 'no_lines'
            WHEN count(is_header) > 1 THEN 'repeated_header' END AS problem,
       count(is_header) AS header_rows, count(is_line) AS line_rows, sum(prezzotot) AS line_total
FROM (SELECT *, true AS is_header FROM doctes UNION ALL BY NAME SELECT *, true AS is_line FROM docrig) t
WHERE t.tipodoc || t.esanno || t.numerodoc IS NOT NULL
GROUP BY fold(t.tipodoc), fold(t.esanno), fold(t.numerodoc)
HAVING problem IS NOT NULL
