-- uses: vw_sales_by_month_group_class, vw_sales_by_month_customer, dim_causale_mag, dim_lotto
-- uses: lines_without_header, staging_keys, duplicate_keys
WITH rejects AS (
    SELECT source_table, 1 AS size FROM staging_keys WHERE list_count(parts) < len(parts)
    UNION ALL SELECT source_table, row_count FROM duplicate_keys WHERE version_count > 1
    UNION ALL SELECT 'headless', 1 FROM lines_without_header
), objects(object_name, source, row_count) AS (
    SELECT 'dim_date', NULL, 7670
    UNION ALL SELECT 'dim_customer', 'anagrafe', count(*) FROM dim_customer
    UNION ALL SELECT 'dim_article', 'magart', count(*) FROM dim_article
    UNION ALL SELECT 'dim_warehouse', 'magana', count(*) FROM dim_warehouse
    UNION ALL SELECT 'dim_tipodoc', NULL, count(*) FROM dim_tipodoc
    UNION ALL SELECT 'dim_causale_mag', 'caumag', count(*) FROM dim_causale_mag
    UNION ALL SELECT 'dim_lotto', 'lotti', count(*) FROM dim_lotto
    UNION ALL SELECT 'dim_art_group', 'maggrp', count(*) FROM dim_art_group
    UNION ALL SELECT 'dim_art_class', 'magcls', count(*) FROM dim_art_class
    UNION ALL SELECT 'fact_docrig', 'headless', count(*) FROM document_lines
    UNION ALL SELECT 'fact_magmov', NULL, count(*) FROM magmov
    UNION ALL SELECT 'vw_sales_by_month_group_class', NULL, count(*) FROM vw_sales_by_month_group_class
    UNION ALL SELECT 'vw_sales_by_month_customer', NULL, count(*) FROM vw_sales_by_month_customer
    UNION ALL SELECT 'vw_fact_docrig_detail', NULL, count(*) FROM document_lines
)
SELECT object_name, row_count, coalesce(sum(size), 0)::BIGINT AS rejected_rows
FROM objects LEFT JOIN rejects ON source_table = source GROUP BY ALL
