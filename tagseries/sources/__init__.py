"""Readers: Parquet tables, export CSV folders, workbooks and JDBC sources."""
