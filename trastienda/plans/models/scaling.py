"""Feature standardisation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_standard_scores(df: DataFrame, measures: Mapping[str, str]) -> DataFrame:
    """Add a z-score column for each named SQL expression, computed over all rows. Constant expressions score 0."""
    stats_exprs = (
        f"struct(min({x}) < max({x}), avg({x}), stddev_pop({x}))"
        for x in measures.values()
    )
    z_scores = {}
    for (name, expression), (has_variance, mean, stddev) in zip(
        measures.items(), df.selectExpr(*stats_exprs).first()
    ):
        z_scores[name] = (
            (F.expr(expression) - mean) / stddev if has_variance else F.lit(0.0)
        )
    return df.withColumns(z_scores)
