"""Predefined queries over a directory of stored tables.

Each query takes a SparkSession and the directory and returns a DataFrame. Queries that write tables also
take ``output_dir``, which defaults to a shared scratch directory kept for the lifetime of the application.
Each module has a companion ``_sql`` module with equivalent DuckDB SQL queries, where possible.
"""
