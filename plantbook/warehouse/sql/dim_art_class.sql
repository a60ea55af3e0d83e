-- uses: known_codes
SELECT codice, descrizion, livello FROM known_codes WHERE source_table = 'magcls'
