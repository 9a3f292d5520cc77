"""Two Bloom filters over a column of 64-bit hashes, tracking those seen at least once and at least twice.

The filters are split into fixed-size shards, and the shard count scales with the number of hashes. The high bits of
a hash select a shard; the low 32 bits select one 64-bit word in that shard and three bits in that word. A bit is set
in the second filter when it is already set in the first. Neither filter has false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from math import exp

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from trastienda.llm.arrays import to_list_array

BITS_PER_HASH = 16
SHARD_WORDS = 1 << 14
SHARD_BYTES = 8 * SHARD_WORDS
MAX_BROADCAST_BYTES = 64 << 20

_BIT_SHIFTS = (0, 6, 12)
_WORD_SHIFT = 18
_BATCHES_PER_PARTIAL_FILTER = 100


def required_shards(n_hashes: int) -> int:
    """Return the number of shards needed for a false positive rate of about 1%."""
    return n_hashes * BITS_PER_HASH // (8 * SHARD_BYTES) + 1


def false_positive_rate(n_hashes: int, n_shards: int) -> float:
    """Estimate the false positive rate of a filter containing ``n_hashes``. Return 1.0 if there are no shards."""
    if not n_shards:
        return 1.0
    n_bits = len(_BIT_SHIFTS)
    return (1 - exp(-n_bits * n_hashes / (8 * SHARD_BYTES * n_shards))) ** n_bits


def build_filters(hashes: DataFrame, n_shards: int) -> DataFrame:
    """Build both filters from a ``hash`` column and return their words as ``(shard, once, twice)`` rows.

    A task's part of a large filter is sparse, so it is shuffled as a list of cells (the low 32 bits of each hash).
    A task emits a hash at most twice per million rows, regardless of its frequency.
    """

    def build_partial_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hash_arrays = (batch["hash"].to_numpy() for batch in batches)
        while chunk := list(islice(hash_arrays, _BATCHES_PER_PARTIAL_FILTER)):
            values = np.sort(np.concatenate(chunk).view(np.uint64))
            values = np.concatenate([values[:2], values[2:][values[2:] != values[:-2]]])
            shards, counts = np.unique(
                _shard_indices(values, n_shards), return_counts=True
            )
            yield pa.record_batch(
                {
                    "shard": shards,
                    "cells": to_list_array(values.astype(np.int32), counts),
                }
            )

    def merge_partial_filters(partials: pa.Table) -> pa.Table:
        cells = partials["cells"].combine_chunks().flatten().to_numpy()
        bit_indices = np.concatenate(
            [64 * _word_indices(cells) + (cells >> shift & 63) for shift in _BIT_SHIFTS]
        )
        bit_counts = np.bincount(bit_indices, minlength=64 * SHARD_WORDS)
        once, twice = (
            np.packbits(bit_counts >= min_count, bitorder="little").view("<i8")
            for min_count in (1, 2)
        )
        return pa.table(
            {"shard": partials["shard"][:1], "once": [once], "twice": [twice]}
        )

    partial_filters = hashes.select("hash").mapInArrow(
        build_partial_filters, "shard bigint, cells array<int>"
    )
    return partial_filters.groupBy("shard").applyInArrow(
        merge_partial_filters, "shard bigint, once array<bigint>, twice array<bigint>"
    )


def broadcast_filter(filters: DataFrame, filter_col: str, n_shards: int) -> Broadcast:
    """Broadcast the ``once`` or ``twice`` filter (``n_shards * SHARD_BYTES`` bytes) for :func:`might_contain`."""
    words = np.zeros((n_shards, SHARD_WORDS), np.int64)
    for batch in filters.select("shard", filter_col).toArrow().to_batches():
        words[batch["shard"].to_numpy()] = (
            batch[filter_col].flatten().to_numpy().reshape(-1, SHARD_WORDS)
        )
    return filters.sparkSession.sparkContext.broadcast(words)


def might_contain(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    cells = hashes.view(np.int64)
    word = words.ravel()[
        _shard_indices(hashes.view(np.uint64), len(words)) * SHARD_WORDS
        + _word_indices(cells)
    ]
    return np.logical_and.reduce(
        [word >> (cells >> shift & 63) & 1 for shift in _BIT_SHIFTS]
    )


def probe_by_join(
    df: DataFrame, filters: DataFrame, filter_col: str, n_shards: int
) -> DataFrame:
    """Return the rows whose ``hash`` might be in the filter, using a join for filters too large to broadcast."""
    words = filters.selectExpr(
        "shard", f"posexplode({filter_col}) AS (place, word)"
    ).filter("word <> 0")
    probes = df.selectExpr(
        "*",
        f"shiftright(shiftrightunsigned(hash, 33) * {n_shards}, 31) AS shard",
        f"int(shiftright(hash, {_WORD_SHIFT}) & {SHARD_WORDS - 1}) AS place",
    )
    all_bits_set = " AND ".join(
        f"bit_get(word, int(shiftright(hash, {shift}) & 63)) = 1"
        for shift in _BIT_SHIFTS
    )
    return (
        probes.join(words, ["shard", "place"]).filter(all_bits_set).select(*df.columns)
    )


def _shard_indices(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    return (hashes >> np.uint64(33)).view(np.int64) * n_shards >> 31


def _word_indices(cells: np.ndarray) -> np.ndarray:
    return cells >> _WORD_SHIFT & (SHARD_WORDS - 1)
