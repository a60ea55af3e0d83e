-- uses: described_lines, described_movements
WITH counts(fact_name, total_rows, lookups) AS (
    SELECT 'fact_docrig', count(*),
           MAP {'doc_date_key': [count(datadoc), count(issued)],
                'deliv_date_key': [count(dataconseg), count(promised)],
                'customer_key': [count(codicecf), count(buyer.codice)],
                'article_key': [count(codicearti), count(article.codicearti)],
                'warehouse_key': [count(magpartenz), count(warehouse.codice)],
                'tipodoc_key': [count(tipodoc), count(kind.tipodoc)]}
    FROM described_lines
    UNION ALL
    SELECT 'fact_magmov', count(*),
           MAP {'mov_date_key': [count(datamov), count(booked)],
                'customer_key': [count(codicecf), count(customer_code)],
                'article_key': [count(codicearti), count(article_code)],
                'warehouse_key': [count(magazzino), count(warehouse_code)],
                'causale_key': [count(codcausale), count(reason_code)]}
    FROM described_movements
)
SELECT fact_name, entry.key AS key_column, total_rows, entry.value[2] AS resolved_rows,
       total_rows - entry.value[1] AS null_source_rows, entry.value[1] - entry.value[2] AS unresolved_rows,
       0::BIGINT AS dangling_rows
FROM (SELECT *, unnest(map_entries(lookups)) AS entry FROM counts)
