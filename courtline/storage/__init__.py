"""Output storage: keyed Parquet tables, file exports, reports and relational databases."""
