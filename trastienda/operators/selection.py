"""Select, union and count rows. Order-dependent operations require an explicit sort order."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Order = Sequence[Column | str]


def limit_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int, rank: str = "posicion"
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in column ``rank``.

    Spark applies row number limits of up to 1,000 both before and after the shuffle, so a hot key shuffles at most
    ``n`` rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank, row_number).filter(f"{rank} <= {n}")


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in sort order."""
    return limit_per_key(df, keys, order_by, 1, rank="_rank").drop("_rank")


def page_rows(df: DataFrame, order_by: Order, limit: int, offset: int = 0) -> DataFrame:
    """Return up to ``limit`` rows in sort order, skipping the first ``offset``."""
    return df.orderBy(*order_by).offset(offset).limit(limit)


def top_n_rows(
    df: DataFrame, order_by: Order, n: int, rank: str = "posicion"
) -> DataFrame:
    """Return the global top ``n`` rows, numbered from 1 in column ``rank``. Only those rows are ranked in one task."""
    return page_rows(df, order_by, n).withColumn(
        rank, F.row_number().over(Window.orderBy(*order_by))
    )


def sample_rows(
    df: DataFrame, key: str, n: int, seed: str, rank: str = "posicion"
) -> DataFrame:
    """Sample exactly ``n`` rows by the MD5 hash of seed and key, so the result is independent of file layout."""
    return top_n_rows(
        df, [F.md5(F.concat(F.lit(seed), F.col(key).cast("string"))), key], n, rank
    )


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union the batches by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), batches
    )


def stage_counts(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Return a ``(stage, n)`` row count for each named DataFrame, including empty ones."""
    return union_batches(
        df.select(F.lit(name).alias("stage"), F.expr("count(*) AS n"))
        for name, df in stages.items()
    )
