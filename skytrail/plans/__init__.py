"""End-to-end jobs. Each public job takes a SparkSession and a data folder holding
the tables as ``<name>.parquet`` and returns the result as a DataFrame."""
