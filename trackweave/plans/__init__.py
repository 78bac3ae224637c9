"""The jobs. Each takes a SparkSession and the folder holding the input
tables (``<root>/<table>.parquet``) and returns the result DataFrame."""
