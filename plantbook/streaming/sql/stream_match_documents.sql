-- uses: document_lines
SELECT tipodoc, esanno, numerodoc, numeroriga, datadoc, codicecf, euro AS amount_eur FROM document_lines
