"""Benchmark contamination detection using winnowing, implemented with built-in Spark functions only.

The minimum k-gram hash in each sliding window is selected as its fingerprint (Schleimer, Wilkerson and Aiken,
"Winnowing", SIGMOD 2003). Selection depends only on the words in the window, so two texts that share a full window
also share its fingerprint. Documents are joined to benchmark items on fingerprints, each hit is expanded to the item
windows that selected it, and the resulting candidates are verified by exact word comparison.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.llm.arrays import doubling_shifts
from trastienda.llm.corpus import (
    KEY,
    ascii_lower,
    job,
    select_keyed_texts,
    let,
    merge_spans,
    or_empty,
    hint_shuffle_join,
    total_length,
    text_or_empty,
    join_findings,
)
from trastienda.operators.joins import MAX_BROADCAST_KEYS, skew_join
from trastienda.runtime import materialize

# Matches runs of ASCII alphanumeric and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# A fingerprint packs the hash into the high bits and the k-gram position into the low bits, so one min returns both.
_POSITION_MASK = 2**30 - 1


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    gram_words: int = 7,
    max_broadcast_rows: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Flag the spans of each document that match ``window_words`` consecutive words of a benchmark item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Items shorter than the window must match in full, and
    items with no words never match. ASCII case, punctuation and whitespace are ignored. Adds ``n_words``, ``n_hit``,
    ``hit_spans`` (maximal half-open ranges of word indices), ``item_ids`` (sorted, distinct) and ``contaminated``.
    Items with a null id still produce hits but are omitted from ``item_ids``. Null and empty texts are never flagged,
    and duplicate rows get the same result.

    ``gram_words`` only affects performance, trading fingerprint count against false-positive candidates. Benchmark
    fingerprints are broadcast if there are at most ``max_broadcast_rows``; otherwise a shuffle join is used.
    """
    if min(window_words, gram_words) < 1:
        raise ValueError("Windows and k-grams have at least one word.")
    texts = select_keyed_texts(docs)
    with job(docs) as tables:
        items = tables.save(
            benchmark.select("item_id", _words().alias("words"))
            .withColumn("width", F.least(F.size("words"), F.lit(window_words)))
            .filter("width > 0")
            # Each distinct winnowing width costs a pass over the words, so round short items down to a power of two.
            .withColumn(
                "winnowed",
                F.expr(
                    f"IF(width = {window_words}, width, shiftleft(1, length(bin(width)) - 1))"
                ),
            )
        )
        widths = sorted(
            row.winnowed for row in items.select("winnowed").distinct().collect()
        ) or [window_words]
        windows = tables.save(
            reduce(
                DataFrame.union,
                (_item_windows(items, width, gram_words) for width in widths),
            )
        )
        anchors, n_anchors = tables.save_counted(
            windows.select("hash", "offset", "width").distinct()
        )
        candidates = _candidate_passages(
            texts, anchors, widths, gram_words, n_anchors <= max_broadcast_rows
        )
        item_passages = windows.select("width", "passage", "item_id").distinct()
        matches = tables.save(
            skew_join(candidates, item_passages, ["width", "passage"], "inner").drop(
                "passage"
            )
        )
        spans = merge_spans(
            matches.selectExpr(*KEY, "start", "start + width AS end").distinct()
        )
        item_ids = matches.groupBy(*KEY).agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids")
        )
        findings = materialize(spans.join(item_ids, KEY))

    def build_result(finding: Column) -> Column:
        return F.struct(
            total_length(or_empty(finding["spans"])).alias("n_hit"),
            or_empty(finding["spans"]).alias("hit_spans"),
            or_empty(finding["item_ids"]).alias("item_ids"),
            finding.isNotNull().alias("contaminated"),
        )

    with_counts = docs.withColumn(
        "n_words", F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")
    )
    return join_findings(with_counts, findings, build_result)


def _words() -> Column:
    return F.regexp_extract_all(ascii_lower(text_or_empty()), F.lit(WORD_PATTERN), 0)


def _sliding_reduce(
    values: Column, width: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Reduce each sliding window of ``width`` values, using O(log width) passes over the array."""

    def combine_shifted(array: Column, shift: int) -> Column:
        length = F.greatest(F.size(array) - shift, F.lit(0))
        return F.zip_with(
            F.slice(array, 1, length), F.slice(array, shift + 1, length), combine
        )

    for shift in doubling_shifts(width):
        values = let(values, lambda array: combine_shifted(array, shift))
    return values


def window_fingerprints(words: Column, width: int, gram_words: int) -> Column:
    """Return the fingerprint of each window of ``width`` words: its minimum k-gram hash, leftmost on ties."""
    k = min(gram_words, width)
    kgrams = _sliding_reduce(words, k, lambda left, right: F.xxhash64(left, right))
    packed_hashes = F.transform(
        kgrams,
        lambda kgram, i: F.xxhash64(kgram).bitwiseAND(~_POSITION_MASK).bitwiseOR(i),
    )
    return _sliding_reduce(
        packed_hashes, width - k + 1, lambda left, right: F.least(left, right)
    )


def _hash_and_position() -> list[Column]:
    fingerprint = F.col("fingerprint")
    return [
        fingerprint.bitwiseAND(~_POSITION_MASK).alias("hash"),
        fingerprint.bitwiseAND(_POSITION_MASK).cast("int").alias("position"),
    ]


def _passage() -> Column:
    return F.concat_ws(" ", F.slice("words", F.col("start") + 1, F.col("width"))).alias(
        "passage"
    )


def _item_windows(items: DataFrame, winnow_width: int, gram_words: int) -> DataFrame:
    """Return each item window's ``passage``, with the ``hash`` and ``offset`` of its prefix's fingerprint."""
    return (
        items.filter(F.col("winnowed") == winnow_width)
        .withColumn(
            "chosen", window_fingerprints(F.col("words"), winnow_width, gram_words)
        )
        .select("*", F.posexplode("chosen").alias("start", "fingerprint"))
        .filter("start + width <= size(words)")
        .select("item_id", "width", "start", _passage(), *_hash_and_position())
        .selectExpr("item_id", "width", "passage", "hash", "position - start AS offset")
    )


def _candidate_passages(
    texts: DataFrame,
    anchors: DataFrame,
    widths: list[int],
    gram_words: int,
    use_broadcast: bool,
) -> DataFrame:
    """Return ``(doc, variant, start, width, passage)`` for each candidate window implied by a fingerprint hit.

    When the anchors are broadcast, hits are expanded map-side and no text is shuffled. Otherwise the fingerprints are
    shuffled without their text, and the hits are then joined back to the texts.
    """
    selected = F.array_distinct(
        F.concat(
            *(
                window_fingerprints(F.col("words"), width, gram_words)
                for width in widths
            )
        )
    )
    # Exploding a precomputed column lets codegen pass the words through without copying them. explode_outer prevents
    # Spark from inferring a filter that would evaluate the column twice.
    hits = (
        texts.select(*KEY, _words().alias("words"))
        .withColumn("chosen", selected)
        .select(*KEY, "words", F.explode_outer("chosen").alias("fingerprint"))
        .select(*KEY, "words", *_hash_and_position())
        .join(F.broadcast(anchors) if use_broadcast else anchors, "hash")
        .selectExpr(*KEY, "words", "position - offset AS start", "width")
        .filter("start >= 0")
    )
    if not use_broadcast:
        spans = hits.groupBy(*KEY).agg(
            F.collect_set(F.struct("start", "width")).alias("places")
        )
        hits = (
            texts.join(hint_shuffle_join(spans), KEY)
            .withColumn("words", _words())
            .select("*", F.inline("places"))
        )
    return hits.select(*KEY, "start", "width", _passage())
