"""Models trained on the tables. Each is fitted in Spark without sampling and returns rows with their predictions."""
