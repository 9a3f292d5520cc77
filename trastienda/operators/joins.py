"""Joins between child and parent tables. Null join keys never match unless stated otherwise."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.runtime import Save

MAX_BROADCAST_KEYS = 2_000_000

_MAX_PARTITIONS = 1 << 30
_MAX_RANGES = 32
_SPARSITY_FACTOR = 16


def skew_join(
    rows: DataFrame, table: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``table`` that was just aggregated by the join key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle. A table
    that is already partitioned by the key would not be shuffled again, leaving the hot key in a single task.
    ``coalesce`` to more partitions than exist moves no data, but discards the known output partitioning.
    """
    return rows.join(
        table.coalesce(_MAX_PARTITIONS),
        keys if isinstance(keys, str) else list(keys),
        how,
    )


def join_group_aggregates(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each row to its group's aggregates in ``table``. The join is null-safe, matching ``groupBy`` semantics."""
    group_key = F.struct(*keys)
    aggregates = table.withColumn("_group", group_key).drop(*keys)
    return skew_join(rows.withColumn("_group", group_key), aggregates, "_group").drop(
        "_group"
    )


def filter_by_parents(
    children: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return child rows with a match in every parent. ``parents`` maps each key column to its parent DataFrame."""
    columns = children.columns
    for key, parent in parents.items():
        children = skew_join(children, parent.select(key).distinct(), key, "left_semi")
    return children.selectExpr(*columns)


def find_broadcastable_missing_keys(
    children: DataFrame, parents: DataFrame, key: str, save: Save
) -> DataFrame | None:
    """Return the distinct orphan keys, materialized with ``save``, or None if there are too many to broadcast."""
    # An anti join would be pushed down below the deduplication and shuffle a hot key once per child row.
    all_keys = children.selectExpr(key, "true AS is_child").union(
        parents.selectExpr(key, "false")
    )
    missing = save(
        all_keys.groupBy(key)
        .agg(F.expr("bool_and(is_child) AS orphaned"))
        .filter("orphaned")
        .select(key)
    )
    return missing if missing.count() <= MAX_BROADCAST_KEYS else None


def count_orphans(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return one row counting children (``n_rows``), orphans (``n_orphans``) and their distinct ``missing_keys``.

    Both sides are aggregated to one row per key in a single shuffle, so duplicate keys on either side are cheap.
    """
    all_keys = children.selectExpr(key, "true AS is_child").union(
        parents.selectExpr(key, "false")
    )
    key_stats = all_keys.groupBy(key).agg(
        F.expr("count_if(is_child) AS n"),
        F.expr(f"{key} IS NULL OR bool_and(is_child) AS orphaned"),
    )
    return key_stats.selectExpr(
        "coalesce(sum(n), 0) AS n_rows",
        "coalesce(sum(n) FILTER (WHERE orphaned), 0) AS n_orphans",
        f"count({key}) FILTER (WHERE orphaned) AS missing_keys",
    )


class BatchKeyFilter:
    """Filter a large table to the rows whose integer key appears in a much smaller batch."""

    def __init__(self, batch: DataFrame, key: str) -> None:
        self._key = key
        self._values = batch.select(key).filter(f"{key} IS NOT NULL")
        self._at_most, min_key, max_key = self._values.selectExpr(
            "count(*)", f"min({key})", f"max({key})"
        ).first()
        self.ranges = [(min_key, max_key)] if self._at_most else []
        if self._at_most and max_key - min_key > _SPARSITY_FACTOR * self._at_most:
            self.ranges = self._occupied_ranges(min_key, max_key)

    def select_from(self, table: DataFrame) -> DataFrame:
        """Return the rows of ``table`` whose key appears in the batch.

        Predicate pushdown skips files and pages outside the key ``ranges``. If the key count is small enough, the
        keys are broadcast to avoid shuffling ``table``; otherwise this is a regular semi join.
        """
        if not self._at_most:
            return table.limit(0)
        in_range = table.filter(
            " OR ".join(
                f"{self._key} BETWEEN {low} AND {high}" for low, high in self.ranges
            )
        )
        batch_keys = (
            F.broadcast(self._values)
            if self._at_most <= MAX_BROADCAST_KEYS
            else self._values.distinct()
        )
        return skew_join(in_range, batch_keys, self._key, "left_semi").selectExpr(
            *table.columns
        )

    def _occupied_ranges(self, min_key: int, max_key: int) -> list[tuple[int, int]]:
        """Return the min and max key per equal-width bucket, so that an outlier does not widen the other ranges."""
        bucket = F.expr(f"{self._key} DIV {(max_key - min_key) // _MAX_RANGES + 1}")
        return sorted(
            row[1:]
            for row in self._values.groupBy(bucket)
            .agg(F.min(self._key), F.max(self._key))
            .collect()
        )
