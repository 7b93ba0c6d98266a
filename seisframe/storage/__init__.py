"""Parquet storage for results and intermediate data, on any file system Spark supports."""
