"""Language identification with a string kernel and kernel ridge regression.

The kernel counts the character n-grams shared by two texts, up to a maximum length, normalised by the sizes of their
n-gram sets: the blended-spectrum presence kernel of Ionescu, Popescu and Cahill (EMNLP 2014). The Nyström
approximation compares texts against a small set of landmark texts, and a one-vs-rest ridge regression is fitted per
language. N-grams are hashed to 22 bits, which also bounds the model size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trastienda.llm.arrays import (
    to_list_array,
    to_struct_array,
    code_points,
    record_chunks,
    sorted_distinct,
    text_chunks,
)
from trastienda.llm.corpus import (
    balanced_sample,
    job,
    text_or_empty,
    with_struct_fields,
)

UNDETERMINED = "und"

_GRAM_BITS = 22
_BATCH_BYTES, _BATCH_ROWS = 1 << 17, 64
_CHUNK_CODE_POINTS = 1 << 18
_TRAINING_TASKS = 16
# 2**32 divided by the golden ratio, as in multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class LanguageModel(NamedTuple):
    """Fitted language classifier. ``weights`` has one row per n-gram in ``grams`` and one column per language.

    The weights are the product of the landmark presence matrix and the dual coefficients. Precomputing this product
    gives the same scores as evaluating the kernel against every landmark, with a much smaller matrix.
    """

    languages: list[str]
    longest_gram: int
    grams: np.ndarray
    weights: np.ndarray


def train_language_model(
    docs: DataFrame,
    max_training_docs: int = 8_000,
    n_landmarks: int = 256,
    max_ngram_len: int = 4,
    ridge: float = 0.1,
) -> LanguageModel:
    """Train on ``text`` and ``lang``, using a class-balanced sample of up to roughly ``max_training_docs`` documents.

    Rows with no language or no letters are excluded, and duplicate rows count once. Supports up to ``n_landmarks``
    languages. If there is no usable training data, the model predicts ``und`` for every text.
    """
    labelled = docs.select(text_or_empty().alias("text"), F.col("lang").cast("string"))
    with job(docs) as tables:
        sample = balanced_sample(
            labelled, "lang", max_training_docs, max_labels=n_landmarks
        )
        sample = tables.save(
            sample.filter(F.col("text").rlike(r"\p{L}")).repartition(_TRAINING_TASKS)
        )
        languages, landmarks = _select_landmarks(sample, n_landmarks, max_ngram_len)
        if not landmarks:
            return LanguageModel(
                [UNDETERMINED], max_ngram_len, np.zeros(0, np.int32), np.zeros((0, 1))
            )

        vocab = sorted_distinct(np.concatenate(landmarks))
        vocab_rows = [np.searchsorted(vocab, landmark) for landmark in landmarks]
        norms = np.sqrt([len(landmark) for landmark in landmarks])
        bitmap = np.zeros((len(vocab), (len(landmarks) + 7) // 8), np.uint8)
        for j, rows in enumerate(vocab_rows):
            bitmap[rows, j // 8] |= 0x80 >> j % 8
        moments = _kernel_moments(
            sample, vocab, bitmap, norms, languages, max_ngram_len
        )

    n = len(landmarks)
    landmark_kernel = np.array(
        [_unpack(bitmap[rows], n).sum(axis=0) for rows in vocab_rows]
    ) / np.outer(norms, norms)
    dual_coef = np.linalg.lstsq(
        moments[:, :n] + ridge * landmark_kernel, moments[:, n:], rcond=None
    )[0]
    weights = np.zeros((len(vocab), len(languages)))
    for rows, coefficients in zip(vocab_rows, dual_coef / norms[:, None]):
        weights[rows] += coefficients
    return LanguageModel(languages, max_ngram_len, vocab, weights)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score``, the highest regression output clipped to [0, 1].

    Each prediction uses the row's full text and no other columns. Texts that are null or contain no letters get
    ``und`` with score 0. Ties are broken by language sort order.
    """

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        column_lookup = _build_column_lookup(model.grams)
        languages = pa.array(model.languages)
        for texts in text_chunks(batches, _BATCH_BYTES, _BATCH_ROWS):
            presence, vocab_indices, norms = _presence_matrix(
                texts, column_lookup, model.longest_gram
            )
            scores = presence @ model.weights[vocab_indices] / norms
            has_letter = pc.match_substring_regex(texts, r"\pL")
            yield to_struct_array(
                lang_pred=pc.if_else(
                    has_letter, languages.take(scores.argmax(axis=1)), UNDETERMINED
                ),
                score=pc.if_else(
                    has_letter, scores.max(axis=1).clip(0, 1).round(6), 0.0
                ),
            )

    return with_struct_fields(
        docs, F.arrow_udf(predict, "lang_pred string, score double")(text_or_empty())
    )


def ngram_sets(texts: pa.Array, max_n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (row index, n-gram hash) pairs of the lowercased texts. Limited to 1,024 texts."""
    chars, offsets = code_points(pc.utf8_lower(texts))
    row_bits = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _GRAM_BITS, np.diff(offsets)
    )
    distinct = np.zeros(0, np.uint32)
    # Deduplicate in overlapping chunks to avoid holding all the duplicate n-grams of a very long text in memory.
    for start in range(0, len(chars), _CHUNK_CODE_POINTS):
        chunk = slice(start, start + _CHUNK_CODE_POINTS + max_n - 1)
        distinct = sorted_distinct(
            np.concatenate(
                [distinct, *_hash_ngrams(chars[chunk], row_bits[chunk], max_n)]
            )
        )
    return (distinct >> _GRAM_BITS).view(np.int32), (
        distinct & (1 << _GRAM_BITS) - 1
    ).view(np.int32)


def _hash_ngrams(
    chars: np.ndarray, row_bits: np.ndarray, max_n: int
) -> Iterator[np.ndarray]:
    """Yield hashes for each n-gram length, with the row index in the high bits. Skip n-grams that span texts."""
    hashes = np.ones(len(chars), np.uint32)
    for shift in range(max_n):
        last_chars = chars[shift:]
        hashes = hashes[: len(last_chars)]
        start_row_bits = row_bits[: len(last_chars)]
        hashes = ((hashes ^ hashes >> 15) + last_chars) * _HASH_MULTIPLIER
        yield (start_row_bits | hashes >> 32 - _GRAM_BITS)[
            start_row_bits == row_bits[shift:]
        ]


def _select_landmarks(
    sample: DataFrame, n_landmarks: int, max_n: int
) -> tuple[list[str], list[np.ndarray]]:
    """Select landmarks round-robin across languages; return the sorted languages and the landmark n-gram sets."""

    def extract_ngrams(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_chunks(batches, _BATCH_BYTES, _BATCH_ROWS):
            rows, ngrams = ngram_sets(texts, max_n)
            yield to_list_array(ngrams, np.bincount(rows, minlength=len(texts)))

    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    ranked = sample.select("draw", rank.alias("turn")).filter(
        F.col("turn") <= n_landmarks
    )
    landmark_keys = [
        row.draw for row in ranked.orderBy("turn", "draw").limit(n_landmarks).collect()
    ]
    landmarks = sample.filter(F.col("draw").isin(landmark_keys))
    features = landmarks.select(
        "draw", "lang", F.arrow_udf(extract_ngrams, "array<int>")("text").alias("grams")
    )
    features = features.toArrow().sort_by("draw")
    return sorted(set(features["lang"].to_pylist())), [
        ngrams.values.to_numpy() for ngrams in features["grams"]
    ]


def _kernel_moments(
    sample: DataFrame,
    vocab: np.ndarray,
    bitmap: np.ndarray,
    norms: np.ndarray,
    languages: list[str],
    max_n: int,
) -> np.ndarray:
    """Compute ``K' [K Y]``, where ``K`` is the sample-by-landmark kernel and ``Y`` the one-hot language labels."""
    shape = (len(norms), len(norms) + len(languages))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        column_lookup = _build_column_lookup(vocab)
        total = np.zeros(shape)
        for batch in record_chunks(batches, _BATCH_BYTES, _BATCH_ROWS):
            presence, vocab_indices, text_norms = _presence_matrix(
                batch["text"], column_lookup, max_n
            )
            kernel = (
                presence
                @ _unpack(bitmap[vocab_indices], len(norms))
                / text_norms
                / norms
            )
            total += kernel.T @ np.hstack(
                [kernel, np.equal.outer(batch["lang"].to_pylist(), languages)]
            )
        yield pa.record_batch({"total": [total.tobytes()]})

    partial_sums = (
        sample.coalesce(_TRAINING_TASKS)
        .mapInArrow(aggregate_partition, "total binary")
        .collect()
    )
    return sum(np.frombuffer(row.total).reshape(shape) for row in partial_sums)


def _build_column_lookup(vocab: np.ndarray) -> np.ndarray:
    """Build a lookup table from every possible hash to its index in ``vocab``, or -1 if absent."""
    column_lookup = np.full(1 << _GRAM_BITS, -1, np.int32)
    column_lookup[vocab] = np.arange(len(vocab))
    return column_lookup


def _presence_matrix(
    texts: pa.Array, column_lookup: np.ndarray, max_n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the presence matrix of the batch's in-vocabulary n-grams, their vocabulary indices and the text norms."""
    rows, ngrams = ngram_sets(texts, max_n)
    norms = np.sqrt(np.maximum(np.bincount(rows, minlength=len(texts)), 1))[:, None]
    columns = column_lookup[ngrams]
    in_vocab = columns >= 0
    rows, columns = rows[in_vocab], columns[in_vocab]
    in_batch = np.bincount(columns) > 0
    presence = np.zeros((len(texts), np.count_nonzero(in_batch)), np.float32)
    presence[rows, (np.cumsum(in_batch) - 1)[columns]] = 1
    return presence, np.flatnonzero(in_batch), norms


def _unpack(bitmap: np.ndarray, n_landmarks: int) -> np.ndarray:
    return np.unpackbits(bitmap, axis=1, count=n_landmarks).astype(np.float32)
