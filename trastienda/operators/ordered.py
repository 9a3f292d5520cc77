"""Running sums, totals, lag and lead over groups that are too large for a single task.

A regular window sorts each group in a single task. Here, range boundaries over ``(keys, order)`` are chosen from a
small sample. A group that contains a boundary is split into slices; window functions run per slice, and a table
with one summary row per slice propagates sums and first/last values across boundaries. Other groups are not split.
The rows are shuffled once, and the result is exact regardless of where the boundaries fall.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from trastienda.runtime import shuffle_partitions

ROWS_PER_SLICE = 2_000_000
MAX_SLICES = 20_000
SAMPLES_PER_SLICE = 20


@dataclass(frozen=True)
class ScanMeasures:
    """Columns added by a scan, as mappings from output column name to a SQL expression over the input row.

    Attributes:
        running: Cumulative sum within the group, including the current row. The expression must not be null.
        totals: Sum over the whole group. The expression must not be null.
        previous: Value from the previous row (lag), null on the group's first row.
        following: Value from the next row (lead), null on the group's last row.
    """

    running: Mapping[str, str] = field(default_factory=dict)
    totals: Mapping[str, str] = field(default_factory=dict)
    previous: Mapping[str, str] = field(default_factory=dict)
    following: Mapping[str, str] = field(default_factory=dict)


class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by ``order_by``. Without keys, all rows form one group.

    ``order_by`` must be unique within each group. Range boundaries are sampled from ``df`` and embedded in the plan
    as literals, so slice assignment is deterministic across task retries.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> None:
        self._keys = list(keys)
        self._order = ", ".join(order_by)
        sort_key = f"struct({', '.join([*keys, *order_by])})"
        group_hash = f"xxhash64({', '.join(keys) or 0})"
        bounds, split_hashes = _sample_range_bounds(
            df.selectExpr(f"{sort_key} AS point", f"{group_hash} AS group_hash")
        )
        self._is_cut = F.expr(
            f"{group_hash} IN ({', '.join(map(str, set(split_hashes)))})"
            if split_hashes
            else "false"
        )
        self._slice = F.when(
            self._is_cut, _bisect_right(F.expr(sort_key), bounds, len(split_hashes))
        ).otherwise(0)

    def scan(self, df: DataFrame, measures: ScanMeasures) -> DataFrame:
        """Add ``measures`` to every row, along with the helper column ``_slice``.

        Scanning a result that still contains ``_slice`` does not require another shuffle.
        """
        sliced = df if "_slice" in df.columns else df.withColumn("_slice", self._slice)
        slice_window = (
            f"PARTITION BY {', '.join([*self._keys, '_slice'])} ORDER BY {self._order}"
        )
        group_window = (
            f"PARTITION BY {', '.join(self._keys)} " if self._keys else ""
        ) + "ORDER BY _slice"
        full_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

        # Three expressions per measure: per-slice aggregate, carry-over from other slices, and per-row result.
        measure_exprs = {}
        for name, expr in measures.running.items():
            measure_exprs[name] = (
                f"sum({expr})",
                f"sum(_{name}) OVER ({group_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
                f"sum({expr}) OVER ({slice_window} ROWS UNBOUNDED PRECEDING) + coalesce(_{name}, 0)",
            )
        for name, expr in measures.totals.items():
            measure_exprs[name] = (
                f"sum({expr})",
                f"sum(_{name}) OVER ({group_window} {full_frame})",
                f"coalesce(_{name}, sum({expr}) OVER ({slice_window} {full_frame}))",
            )
        for offset_fn, agg_fn, exprs in (
            ("lag", "max_by", measures.previous),
            ("lead", "min_by", measures.following),
        ):
            for name, expr in exprs.items():
                measure_exprs[name] = (
                    f"{agg_fn}({expr}, struct({self._order}))",
                    f"{offset_fn}(_{name}) OVER ({group_window})",
                    f"{offset_fn}({expr}, 1, _{name}) OVER ({slice_window})",
                )

        slice_id = f"struct({', '.join([*self._keys, '_slice'])}) AS _slice_id"
        carry_over = (
            sliced.filter(self._is_cut)
            .groupBy(*self._keys, "_slice")
            .agg(
                *(
                    F.expr(f"{summary} AS _{name}")
                    for name, (summary, _, _) in measure_exprs.items()
                )
            )
            .selectExpr(
                slice_id,
                *(
                    f"{carry} AS _{name}"
                    for name, (_, carry, _) in measure_exprs.items()
                ),
            )
        )
        # Safe to broadcast: each boundary adds at most two summary rows, and there are at most 2 * MAX_SLICES of them.
        return (
            sliced.selectExpr("*", slice_id)
            .join(F.broadcast(carry_over), "_slice_id", "left")
            .selectExpr(
                *sliced.columns,
                *(
                    f"{result} AS {name}"
                    for name, (_, _, result) in measure_exprs.items()
                ),
            )
        )


def scan_in_order(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], measures: ScanMeasures
) -> DataFrame:
    """Add ``measures`` to every row of ``df``. The input is read several times, so it should be materialized."""
    return OrderedGroups(df, keys, order_by).scan(df, measures).drop("_slice")


def _sample_range_bounds(sort_keys: DataFrame) -> tuple[Column, list[int]]:
    """Return approximate quantiles of ``point`` as a sorted array literal, and the ``group_hash`` of each."""
    n_rows = max(sort_keys.count(), 1)
    # Slices are hash-partitioned, so each partition needs several of them to balance the load.
    n_slices = min(
        max(
            4 * shuffle_partitions(sort_keys.sparkSession),
            math.ceil(n_rows / ROWS_PER_SLICE),
        ),
        MAX_SLICES,
    )
    sample_size = n_slices * SAMPLES_PER_SLICE
    boundary_filter = f"(_, i) -> i % {SAMPLES_PER_SLICE} = {SAMPLES_PER_SLICE - 1}"
    bounds_json, group_hashes = (
        sort_keys.sample(min(1.0, sample_size / n_rows), seed=0)
        .limit(2 * sample_size)
        .selectExpr(
            f"filter(sort_array(collect_list(struct(*))), {boundary_filter}) AS cuts"
        )
        .selectExpr("to_json(cuts.point)", "cuts.group_hash")
        .first()
    )
    return (
        F.from_json(F.lit(bounds_json), ArrayType(sort_keys.schema["point"].dataType)),
        group_hashes,
    )


def _bisect_right(value: Column, sorted_values: Column, length: int) -> Column:
    """Count the sorted values that are less than or equal to ``value``, using binary search."""

    def advance(count: Column, stride: Column) -> Column:
        return F.when(
            F.try_element_at(sorted_values, count + stride) <= value, count + stride
        ).otherwise(count)

    strides = ", ".join(str(1 << bit) for bit in range(length.bit_length(), -1, -1))
    return F.aggregate(F.expr(f"array({strides})"), F.lit(0), advance)
