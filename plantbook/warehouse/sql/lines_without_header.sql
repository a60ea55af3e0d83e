SELECT * FROM docrig line
WHERE NOT EXISTS (FROM doctes header
                  WHERE fold(line.tipodoc) = fold(header.tipodoc)
                    AND fold(line.esanno) = fold(header.esanno)
                    AND fold(line.numerodoc) = fold(header.numerodoc))
