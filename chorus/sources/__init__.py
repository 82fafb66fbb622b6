"""Readers and writers: Parquet tables, CSV files, JDBC databases and table commits."""
