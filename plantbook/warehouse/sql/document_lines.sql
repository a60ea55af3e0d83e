SELECT line.*, header.* EXCLUDE (tipodoc, esanno, numerodoc),
       fold(line.tipodoc) AS doc_type,
       [fold(line.tipodoc), fold(line.esanno), fold(line.numerodoc)] AS document,
       if(year(datadoc) BETWEEN 2015 AND 2035, datadoc, NULL) AS issued,
       if(year(dataconseg) BETWEEN 2015 AND 2035, dataconseg, NULL) AS promised,
       coalesce(nullif(eurocambio, 0), 1) AS rate,
       prezzotot::DECIMAL(19, 8) * rate AS euro
FROM docrig line, doctes header
WHERE fold(line.tipodoc) = fold(header.tipodoc)
  AND fold(line.esanno) = fold(header.esanno)
  AND fold(line.numerodoc) = fold(header.numerodoc)
