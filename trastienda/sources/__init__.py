"""Readers and writers: Parquet datasets, API responses, HTTP, staged CSV, committed tables and JDBC."""
