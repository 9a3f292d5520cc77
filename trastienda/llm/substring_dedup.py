"""Exact substring deduplication across documents, using fixed-size blocks as anchors.

Each document is split into non-overlapping blocks of half the minimum passage length, so a duplicate passage always
contains a full block of every document it appears in. The blocks are indexed, and every rolling window of the same
size probes the index. Each hit is then extended to the full duplicate span:

- block by block, as long as the next block matches the next block of the same earlier document;
- word by word at the ends of that chain. Thousands of documents may share the last block and then diverge, so
  extensions are joined on a fingerprint rather than compared pairwise. This keeps the work linear in the hit count.

Words are compared by hash, and every duplicate is confirmed by two 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trastienda.llm import bloom
from trastienda.llm.arrays import (
    WordSpans,
    to_struct_array,
    span_coverage_mask,
    record_chunks,
    rolling_hashes,
    utf8_bytes,
)
from trastienda.llm.bloom import might_contain
from trastienda.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    job,
    select_keyed_texts,
    merge_spans,
    or_empty,
    hint_shuffle_join,
    total_length,
    with_struct_fields,
    join_findings,
)
from trastienda.operators.joins import skew_join
from trastienda.runtime import materialize

# A Bloom filter with a higher false positive rate is not worth building.
_MAX_FALSE_POSITIVE_RATE = 2 / 3
# Approximate cap on the fraction of all windows shuffled per pass. A window is several times larger than a word.
_FRACTION_PER_PASS = 1 / 4

_WindowPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    max_broadcast_bytes: int = bloom.MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Remove from ``text`` all passages of at least ``min_words`` words that also occur in a document with a lower id.

    Adds ``n_words`` (before removal), ``n_removed`` and ``removed_spans``, the maximal half-open ranges of removed
    word indices. Words are delimited by ASCII whitespace and removed together with their trailing whitespace.
    Matching uses the input text, so a passage is a duplicate even if its first occurrence is partly removed. Repeats
    within a document or between rows with the same id are kept. Null, empty and shorter texts are unchanged.
    """
    spans = find_repeated_spans(docs, min_words, max_broadcast_bytes)

    def summarize_spans(findings: Column) -> Column:
        removed = or_empty(findings["spans"])
        return F.struct(
            removed.alias("removed_spans"), total_length(removed).alias("n_removed")
        )

    remove_spans_udf = F.arrow_udf(_remove_spans, "text string, n_words bigint")
    return with_struct_fields(
        join_findings(docs, spans, summarize_spans),
        remove_spans_udf(F.col("text").cast("string"), "removed_spans"),
    )


def find_repeated_spans(
    docs: DataFrame, min_words: int, max_broadcast_bytes: int
) -> DataFrame:
    """Return ``(doc, variant, spans)`` for each document that repeats a passage from an earlier one.

    A Bloom filter of at most ``max_broadcast_bytes`` drops most non-matching windows before the shuffle. As the index
    outgrows the filter, the false positive rate rises until no windows are dropped. Documents then probe the index in
    up to four passes, each of which frees its shuffle files before the next. This does not affect the result.
    """
    if min_words < 1:
        raise ValueError("A passage has at least one word.")
    block_size = (min_words + 1) // 2
    texts = select_keyed_texts(docs)
    with job(docs) as steps:
        blocks, n_blocks = steps.save_counted(
            _hash_windows(
                texts, block_size, lambda position, _: position % block_size == 0
            )
        )
        prefilter, false_positive_rate = _build_window_prefilter(
            blocks, n_blocks, max_broadcast_bytes
        )
        probe_passes = (
            _hash_windows(pass_texts, block_size, prefilter)
            for pass_texts in _split_into_passes(texts, false_positive_rate)
        )
        hits = reduce(
            DataFrame.union,
            [
                steps.save(_find_chained_hits(probes, blocks, block_size))
                for probes in probe_passes
            ],
        )
        block_spans = hits.filter("goes_on").selectExpr(
            *KEY, "position AS start", f"position + {2 * block_size} AS end"
        )

        extensions = steps.save(
            _candidate_extensions(
                texts,
                hits.filter("NOT (goes_on AND follows)"),
                blocks,
                block_size,
                min_words,
            )
        )
        first_occurrences = (
            extensions.filter("of_block")
            .groupBy("head", "tail")
            .agg(F.min("doc").alias("first_doc"))
        )
        extension_spans = (
            skew_join(
                extensions.filter("of_hit"),
                first_occurrences,
                ["head", "tail"],
                "inner",
            )
            .filter("first_doc < doc")
            .selectExpr(*KEY, "position AS start", f"position + {min_words} AS end")
        )
        return materialize(merge_spans(block_spans.union(extension_spans)))


def _hash_windows(
    texts: DataFrame, window_size: int, predicate: _WindowPredicate
) -> DataFrame:
    """Return ``(doc, variant, position, hash)`` for the rolling windows that satisfy ``predicate(position, hash)``."""

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in record_chunks(batches):
            words = WordSpans(batch["text"])
            starts = words.window_starts(window_size)
            rows = words.rows()[starts]
            positions = (starts - words.offsets[rows]).astype(np.int32)
            hashes = rolling_hashes(words.hashes(), window_size)[starts].view(np.int64)
            mask = predicate(positions, hashes)
            keys = {name: batch[name].take(rows[mask]) for name in KEY}
            yield pa.record_batch(
                {**keys, "position": positions[mask], "hash": hashes[mask]}
            )

    return texts.mapInArrow(hash_windows, f"{KEY_SCHEMA}, position int, hash bigint")


def _build_window_prefilter(
    blocks: DataFrame, n_blocks: int, max_broadcast_bytes: int
) -> tuple[_WindowPredicate, float]:
    """Return a window predicate that accepts every indexed block, along with its false positive rate."""
    n_shards = min(
        bloom.required_shards(n_blocks), max_broadcast_bytes // bloom.SHARD_BYTES
    )
    false_positive_rate = bloom.false_positive_rate(n_blocks, n_shards)
    if false_positive_rate > _MAX_FALSE_POSITIVE_RATE:
        return (lambda positions, _: np.ones(len(positions), bool)), 1.0
    bloom_filter = bloom.broadcast_filter(
        bloom.build_filters(blocks, n_shards), "once", n_shards
    )
    return (
        lambda _, hashes: might_contain(bloom_filter.value, hashes)
    ), false_positive_rate


def _split_into_passes(texts: DataFrame, false_positive_rate: float) -> list[DataFrame]:
    """Hash-partition documents into even passes. A document's rows stay together, so no chain of hits is split."""
    n_passes = max(ceil(false_positive_rate / _FRACTION_PER_PASS), 1)
    return [
        texts.filter(F.pmod(F.xxhash64(*KEY), n_passes) == pass_index)
        for pass_index in range(n_passes)
    ]


def _find_chained_hits(
    probes: DataFrame, blocks: DataFrame, block_size: int
) -> DataFrame:
    """Find windows that match a block of an earlier document, flagging whether each adjacent block also matches."""
    index = blocks.groupBy("hash").agg(
        F.min(F.struct(*KEY, "position")).alias("source")
    )
    hits = (
        skew_join(probes, index, "hash", "inner")
        .filter("source.doc < doc")
        .selectExpr(
            *KEY,
            "position",
            "hash",
            "source.doc AS source_doc",
            "source.variant AS source_variant",
            "position - source.position AS shift",
        )
        .distinct()
    )
    alignment_window = Window.partitionBy(
        *KEY, "source_doc", "source_variant", "shift"
    ).orderBy("position")
    return hits.select(
        *KEY,
        "position",
        "hash",
        F.lag("position")
        .over(alignment_window)
        .eqNullSafe(F.col("position") - block_size)
        .alias("follows"),
        F.lead("position")
        .over(alignment_window)
        .eqNullSafe(F.col("position") + block_size)
        .alias("goes_on"),
    )


def _candidate_extensions(
    texts: DataFrame,
    chain_ends: DataFrame,
    blocks: DataFrame,
    block_size: int,
    min_words: int,
) -> DataFrame:
    """Generate all ``min_words``-word extensions of each chain end and of the indexed blocks it matches.

    An extension is fingerprinted by the hashes of its first and last block, which together cover it.
    """
    matched_blocks = skew_join(
        blocks, chain_ends.select("hash").distinct(), "hash", "left_semi"
    )
    anchors = (
        chain_ends.selectExpr(*KEY, "position AS hit")
        .unionByName(
            matched_blocks.selectExpr(*KEY, "position AS block"),
            allowMissingColumns=True,
        )
        .groupBy(*KEY)
        .agg(F.collect_set("hit").alias("hits"), F.collect_set("block").alias("blocks"))
    )
    tail_offset = min_words - block_size

    def extend_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in record_chunks(batches):
            words = WordSpans(batch["text"])
            extends_hit, extends_block = (
                _proximity_mask(words, batch[name], tail_offset)
                for name in ("hits", "blocks")
            )
            starts = words.window_starts(min_words)
            starts = starts[(extends_hit | extends_block)[starts]]
            rows = words.rows()[starts]
            hashes = rolling_hashes(words.hashes(), block_size).view(np.int64)
            yield pa.record_batch(
                {
                    **{name: batch[name].take(rows) for name in KEY},
                    "position": (starts - words.offsets[rows]).astype(np.int32),
                    "head": hashes[starts],
                    "tail": hashes[starts + tail_offset],
                    "of_hit": extends_hit[starts],
                    "of_block": extends_block[starts],
                }
            )

    schema = f"{KEY_SCHEMA}, position int, head bigint, tail bigint, of_hit boolean, of_block boolean"
    return (
        texts.join(hint_shuffle_join(anchors), KEY)
        .dropDuplicates(KEY)
        .mapInArrow(extend_anchors, schema)
    )


def _proximity_mask(
    words: WordSpans, positions: pa.ListArray, max_distance: int
) -> np.ndarray:
    """Return a mask of the words at most ``max_distance`` words before one of their text's ``positions``."""
    anchors = (
        words.offsets[pc.list_parent_indices(positions).to_numpy()]
        + positions.flatten().to_numpy()
    )
    return span_coverage_mask(
        np.maximum(anchors - max_distance, 0), anchors + 1, len(words)
    )


def _remove_spans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for batch in record_chunks(
        pa.record_batch(list(columns), ["text", "spans"]) for columns in batches
    ):
        words = WordSpans(batch["text"])
        data, byte_offsets = utf8_bytes(batch["text"])
        texts = batch["text"].to_pylist()
        for row, spans in enumerate(batch["spans"].to_pylist()):
            if spans:
                word_starts = np.append(
                    words.starts[words.offsets[row] : words.offsets[row + 1]],
                    byte_offsets[row + 1],
                )
                span_bounds = word_starts[
                    [span[field] for span in spans for field in ("start", "end")]
                ]
                retained_ranges = zip(
                    [byte_offsets[row], *span_bounds[1::2]],
                    [*span_bounds[::2], byte_offsets[row + 1]],
                )
                texts[row] = b"".join(
                    data[start:end] for start, end in retained_ranges
                ).decode()
        yield to_struct_array(text=pa.array(texts, pa.string()), n_words=words.counts)
