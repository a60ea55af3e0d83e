-- uses: known_codes
SELECT codice, descrizion, magpflag, magaflag, clifor, COLUMNS('(ordin|impegn)$'), timestamp_src, username_src
FROM known_codes WHERE source_table = 'caumag'
