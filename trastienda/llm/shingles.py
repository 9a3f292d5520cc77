"""Word shingling: bottom-k sketches, full shingle sets and exact Jaccard verification of text pairs.

A text's shingle set holds its distinct n-grams of ``width`` words, after ASCII lowercasing. A shorter text has a
single shingle containing all its words, and a text with no words has an empty set.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from trastienda.llm.arrays import (
    WordSpans,
    byte_lengths,
    chunk_slices,
    lengths_to_offsets,
    record_chunks,
    rolling_hashes,
    rolling_numbers,
    sorted_distinct,
)
from trastienda.llm.corpus import KEY, KEY_SCHEMA

PARITY_WORDS = 8

_INT64_LIST_TYPE = pa.list_(pa.int64())


def sketch_texts(texts: DataFrame, width: int, sketch_size: int) -> DataFrame:
    """Return the ``size``, 128-bit ``digest`` and sorted bottom-k hashes (``values``) of each row's shingle set."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in record_chunks(batches):
            shingle_sets = _hashed_shingle_sets(batch["text"], width)
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in KEY},
                    "size": [len(hashes) for hashes in shingle_sets],
                    "digest": [
                        blake2b(hashes, digest_size=16).digest()
                        for hashes in shingle_sets
                    ],
                    "values": pa.array(
                        [hashes[:sketch_size] for hashes in shingle_sets],
                        _INT64_LIST_TYPE,
                    ),
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        f"{KEY_SCHEMA}, size bigint, digest binary, values array<bigint>",
    )


def build_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return all shingle hashes (``values``) per ``node``, with a ``parity`` bitmap of their counts in 512 buckets.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference (Sandes,
    Teodoro and Melo, "Bitmap Filter", 2017).
    """

    def compute_parity(hashes: np.ndarray) -> np.ndarray:
        n_buckets = 64 * PARITY_WORDS
        return np.packbits(
            np.bincount(hashes % n_buckets, minlength=n_buckets) % 2
        ).view(np.int64)

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in record_chunks(batches):
            shingle_sets = _hashed_shingle_sets(batch["text"], width)
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "size": [len(hashes) for hashes in shingle_sets],
                    "values": pa.array(shingle_sets, _INT64_LIST_TYPE),
                    "parity": pa.array(
                        [compute_parity(hashes) for hashes in shingle_sets],
                        _INT64_LIST_TYPE,
                    ),
                }
            )

    return texts.mapInArrow(
        shingle_batches,
        "node bigint, size bigint, values array<bigint>, parity array<bigint>",
    )


def verify_similar_pairs(
    pairs: DataFrame, texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return the ``(node, partner)`` pairs with Jaccard similarity of at least ``threshold``, as ``(low, high)``.

    The comparison uses the actual words rather than their hashes. The ``partner`` key may be skewed, so it is joined
    last, when the pairs already include one text and Spark can use their size to decide how to split partitions.
    """

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in chunk_slices(
                byte_lengths(batch["text"]) + byte_lengths(batch["other"])
            ):
                chunk = batch[row_slice]
                dict_encoded = pa.concat_arrays(
                    [chunk["text"], chunk["other"]]
                ).dictionary_encode()
                words = WordSpans(pc.ascii_lower(dict_encoded.dictionary))
                sets = _shingle_sets(words, words.numbers() + 1, width, rolling_numbers)
                index_pairs = dict_encoded.indices.to_numpy().reshape(2, -1).T
                yield chunk.select(["low", "high"]).filter(
                    [
                        _meets_jaccard_threshold(sets[a], sets[b], threshold)
                        for a, b in index_pairs
                    ]
                )

    return (
        pairs.join(texts, "node")
        .join(texts.selectExpr("node AS partner", "text AS other"), "partner")
        .selectExpr(
            "least(node, partner) AS low",
            "greatest(node, partner) AS high",
            "text",
            "other",
        )
        .mapInArrow(verify_batches, "low bigint, high bigint")
    )


def _meets_jaccard_threshold(
    left: np.ndarray, right: np.ndarray, threshold: Fraction
) -> bool:
    intersection_size = len(np.intersect1d(left, right, assume_unique=True))
    return intersection_size >= threshold * (len(left) + len(right) - intersection_size)


def _hashed_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    words = WordSpans(pc.ascii_lower(texts))
    return _shingle_sets(
        words,
        words.hashes(),
        width,
        lambda hashes, n: rolling_hashes(hashes, n).view(np.int64),
    )


def _shingle_sets(
    words: WordSpans,
    codes: np.ndarray,
    width: int,
    rolling_fn: Callable[..., np.ndarray],
) -> list[np.ndarray]:
    """Build each text's sorted shingle set from non-zero word codes. Short texts are zero-padded to one shingle."""
    padding = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    shingles = rolling_fn(
        np.insert(codes, np.repeat(words.offsets[1:], padding), 0), width
    )
    lengths = words.counts + padding
    counts = np.maximum(lengths - width + 1, 0)
    return [
        sorted_distinct(shingles[start : start + n])
        for start, n in zip(lengths_to_offsets(lengths), counts)
    ]
