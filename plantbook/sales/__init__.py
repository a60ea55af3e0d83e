"""Sales reports built directly from staging tables: revenue, customers, articles, orders and currencies."""
