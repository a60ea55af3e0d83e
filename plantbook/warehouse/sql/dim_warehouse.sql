-- uses: known_codes
SELECT codice, descrizion, fiscale, nonfiscale, cantiere, vds, timestamp_src, username_src
FROM known_codes WHERE source_table = 'magana'
