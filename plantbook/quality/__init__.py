"""Data-quality reports for the key, referential integrity and value constraints that Parquet cannot enforce."""
