"""Insert-ignore under unique key constraints: keep the first valid row and skip later conflicting rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.operators.components import group_by_shared_values
from trastienda.operators.ordered import ScanMeasures, scan_in_order
from trastienda.operators.selection import union_batches, first_per_key
from trastienda.runtime import Save, IntermediateTables, materialize

CANDIDATES_PER_TASK = 250_000

_REPARTITION_THRESHOLD = 100


def insert_ignore(
    batch: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    order_col: str = "seq",
    claims_per_task: int = CANDIDATES_PER_TASK,
    save: Save = materialize,
) -> DataFrame:
    """Return the rows that a row-by-row insert of ``batch`` would add to ``stored``.

    A row is skipped if it matches a stored or previously inserted row on any of ``keys``. Skipped rows do not cause
    conflicts: given ``(1, a), (2, a), (2, b)``, the first and third rows are inserted. Deduplicating on each key in
    turn does not reproduce this in general. Keys must not be null, and ``order_col`` must be unique. With multiple
    keys, the result reads from tables written with ``save``.
    """
    if len(keys) == 1:
        return _drop_conflicting_rows(
            first_per_key(batch, keys, [order_col]), stored, keys
        ).selectExpr(*batch.columns)
    # Among rows that match on every key, only the first can be inserted.
    candidates = batch.groupBy(*keys).agg(F.expr(f"min({order_col}) AS node"))
    accepted = _resolve_key_conflicts(
        _drop_conflicting_rows(candidates, stored, keys),
        list(keys),
        claims_per_task,
        save,
    )
    return batch.join(
        accepted.selectExpr(f"node AS {order_col}"), order_col, "left_semi"
    ).selectExpr(*batch.columns)


def _resolve_key_conflicts(
    candidates: DataFrame, keys: list[str], claims_per_task: int, save: Save
) -> DataFrame:
    """Return the ``node`` of each accepted candidate. A candidate holds a row's keys and its insert order as ``node``.

    A candidate that is the earliest on all of its keys is always accepted and eliminates those it conflicts with
    (Blelloch, Fineman and Shun, "Greedy sequential maximal independent set and matching are parallel on average",
    SPAA 2012). This resolves most conflicts, including hot keys, and repeats while it halves the pending rows. Each
    pass shortens a conflict chain by only two links, so the remainder is resolved sequentially in bounded chunks.
    """
    accepted_dfs = [candidates.limit(0)]
    with IntermediateTables() as intermediates:
        pending, pending_count = intermediates.save_counted(candidates)
        should_iterate = pending_count > min(_REPARTITION_THRESHOLD, claims_per_task)
        while should_iterate:
            accepted_dfs.append(save(_earliest_on_all_keys(pending, keys)))
            previous, previous_count = pending, pending_count
            pending, pending_count = intermediates.save_counted(
                _drop_conflicting_rows(pending, accepted_dfs[-1], keys)
            )
            intermediates.release(previous)
            should_iterate = claims_per_task < pending_count <= previous_count // 2
        if pending_count > claims_per_task:
            accepted_dfs.append(
                save(
                    _resolve_conflict_components(
                        pending, keys, claims_per_task, intermediates
                    )
                )
            )
        elif pending_count:
            accepted_dfs.append(
                save(
                    _resolve_sequentially(
                        pending.selectExpr("*", "true AS label").coalesce(1), keys
                    )
                )
            )
    return union_batches(df.select("node") for df in accepted_dfs)


def _drop_conflicting_rows(
    df: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    for key in keys:
        df = df.join(existing.select(key), key, "left_anti")
    return df


def _earliest_on_all_keys(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    earliest = candidates
    for key in keys:
        earliest = earliest.join(
            candidates.groupBy(key).agg(F.expr("min(node) AS node")),
            "node",
            "left_semi",
        )
    return earliest


def _resolve_conflict_components(
    candidates: DataFrame,
    keys: list[str],
    chunk_size: int,
    intermediates: IntermediateTables,
) -> DataFrame:
    """Resolve the conflict graph's connected components in parallel, each in chunks of ``chunk_size`` candidates."""
    key_hashes = ", ".join(f"xxhash64('{key}', {key})" for key in keys)
    labels = group_by_shared_values(
        candidates.selectExpr("node", f"explode(array({key_hashes})) AS value"),
        chunk_size,
    )
    components = intermediates.save(
        candidates.join(labels, "node", "left").withColumn(
            "label", F.coalesce("label", "node")
        )
    )
    ranked = scan_in_order(
        components, ["label"], ["node"], ScanMeasures(running={"place": "1"})
    )
    chunks = intermediates.save(
        ranked.withColumn("piece", F.expr(f"(place - 1) DIV {chunk_size}")),
        partition_by=["piece"],
    )

    accepted_dfs = [candidates.limit(0)]
    for chunk_id in range(chunks.selectExpr("max(piece)").first()[0] + 1):
        eligible = _drop_conflicting_rows(
            chunks.filter(f"piece = {chunk_id}"), union_batches(accepted_dfs), keys
        )
        accepted_dfs.append(
            intermediates.save(
                _resolve_sequentially(eligible.repartition("label"), keys)
            )
        )
    return union_batches(accepted_dfs)


def _resolve_sequentially(candidates: DataFrame, keys: list[str]) -> DataFrame:
    """Resolve conflicts row by row within each ``label``. Rows with the same label must be in the same partition."""

    def filter_conflicts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_label, used_keys = None, set()
        for batch in batches:
            keep_mask = []
            for label, *values in zip(
                *(batch[name].to_pylist() for name in ("label", *keys))
            ):
                if label != current_label:
                    current_label, used_keys = label, set()
                keep_mask.append(used_keys.isdisjoint(enumerate(values)))
                if keep_mask[-1]:
                    used_keys.update(enumerate(values))
            yield batch.filter(pa.array(keep_mask, pa.bool_()))

    sorted_candidates = candidates.select("label", "node", *keys).sortWithinPartitions(
        "label", "node"
    )
    return sorted_candidates.mapInArrow(
        filter_conflicts, sorted_candidates.schema
    ).drop("label")
