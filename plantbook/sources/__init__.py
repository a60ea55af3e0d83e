"""Table sources and sinks: declared schemas, Parquet folders, text exports, databases and the table store."""
