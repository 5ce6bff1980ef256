"""Named queries over a directory of Parquet tables.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write output
use a new scratch directory and never modify ``data_dir``. Where a query can be expressed in plain SQL,
the matching ``*_sql`` module holds the equivalent DuckDB statement for cross-checking.
"""
