SELECT spelling AS tipodoc, spelling AS descrizione,
       coalesce(class, 'ALTRO') AS tipo_fiscale, coalesce(way, 'OTHER') AS direction,
       (tipo_fiscale = 'ORDINE')::TINYINT AS is_order,
       (tipo_fiscale = 'FATTURA')::TINYINT AS is_invoice,
       (tipo_fiscale = 'DDT')::TINYINT AS is_ddt
FROM (SELECT fold(tipodoc) AS code, min(tipodoc) AS spelling FROM doctes GROUP BY code)
-- The type codes with their fiscal class and direction.
LEFT JOIN (VALUES (['OC', 'OF', 'OR', 'OX'], 'ORDINE', 'OUT'),
                  (['FA', 'FB', 'FI'], 'FATTURA', NULL),
                  (['DD', 'DT'], 'DDT', 'OUT'),
                  (['AI', 'AF', 'NA'], NULL, 'IN')) meanings(codes, class, way) ON list_contains(codes, code)
WHERE code != ''
