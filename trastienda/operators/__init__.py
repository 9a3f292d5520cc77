"""Reusable table-level operators that take DataFrames and column names and handle skewed keys."""
