-- uses: described_lines
SELECT strftime(issued, '%Y-%m') AS doc_year_month, count(DISTINCT document) AS documents,
       coalesce(sum(euro) FILTER (kind.is_order = 1), 0) AS orders_eur,
       coalesce(sum(euro) FILTER (kind.is_ddt = 1), 0) AS delivery_notes_eur,
       coalesce(sum(euro) FILTER (kind.is_invoice = 1), 0) AS invoices_eur,
       coalesce(sum(euro) FILTER (coalesce(kind.tipo_fiscale, 'ALTRO') = 'ALTRO'), 0) AS other_eur
FROM described_lines WHERE issued IS NOT NULL GROUP BY ALL
