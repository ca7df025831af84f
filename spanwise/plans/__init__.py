"""Predefined queries over the tables of a membership business.

Each query takes a SparkSession and ``sf_dir``, the source directory containing ``<table>.parquet``.
Each query module has a companion ``<module>_sql`` with equivalent DuckDB reference queries.
"""
