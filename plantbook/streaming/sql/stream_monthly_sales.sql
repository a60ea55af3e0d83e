-- uses: vw_sales_by_month_customer
SELECT doc_year_month, customer_code, rows_count, qty_total, amount_eur FROM vw_sales_by_month_customer
