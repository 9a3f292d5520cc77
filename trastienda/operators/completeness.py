"""Detect and fill missing values. Only nulls count as missing; empty and blank strings do not."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def any_missing(columns: Sequence[str]) -> Column:
    """Return a boolean column that is true if any of the columns is null."""
    return F.expr(" OR ".join(f"{name} IS NULL" for name in columns))


def missing_names(columns: Sequence[str]) -> Column:
    """Return the comma-separated names of the columns that are null in each row."""
    return F.concat_ws(
        ",", *(F.expr(f"IF({name} IS NULL, '{name}', NULL)") for name in columns)
    )


def null_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count nulls in a single pass, returning one ``(columna, n_null, n_rows)`` row per column."""
    counts = df.selectExpr(
        "count(*) AS n_rows",
        *(f"count_if({name} IS NULL) AS {name}" for name in columns),
    )
    return counts.unpivot("n_rows", None, "columna", "n_null").select(
        "columna", "n_null", "n_rows"
    )


def fill_missing(df: DataFrame, fallbacks: Mapping[str, str]) -> DataFrame:
    """Fill nulls with each column's fallback SQL expression, cast to its type. Non-null values are unchanged."""
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            name: F.expr(f"coalesce({name}, CAST({fallback} AS {dtypes[name]}))")
            for name, fallback in fallbacks.items()
        }
    )
