"""Column expressions for shared business rules. They take column names and run in the JVM, without Python UDFs."""
