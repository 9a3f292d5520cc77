"""Line-level deduplication of boilerplate shared across documents, such as menus, footers and licence notices.

Most lines in a corpus are unique. Two Bloom filters, tracking hashes seen once and twice, identify candidate
duplicates so that only those lines are shuffled with their text. Candidates are then counted exactly, so a false
positive adds some shuffle volume but never causes a line to be dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.llm import bloom
from trastienda.llm.bloom import might_contain
from trastienda.llm.corpus import (
    KEY,
    WHITE_SPACE,
    ascii_lower,
    job,
    select_keyed_texts,
    let,
    or_empty,
    text_or_empty,
    join_findings,
)
from trastienda.operators.joins import skew_join
from trastienda.runtime import IntermediateTables, materialize


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 10,
    keep_first: bool = False,
    max_broadcast_bytes: int = bloom.MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Remove lines found in at least ``min_documents`` documents from ``text``; add ``n_lines`` and ``n_dropped``.

    Lines are split on ``\\n`` and compared ignoring ASCII case and surrounding ASCII whitespace. Blank lines are always
    kept, and an empty or null text counts as one blank line. With ``keep_first``, a repeated line's first occurrence
    in the document with the lowest id is kept. Duplicate rows count as one document, and every copy is rewritten.
    A Bloom filter larger than ``max_broadcast_bytes`` is probed with a join instead of being broadcast, with the same
    result.
    """
    if min_documents < 2:
        raise ValueError("A repeated line is in at least two documents.")
    with job(docs) as tables:
        candidates = _candidate_duplicate_lines(
            select_keyed_texts(docs), tables, max_broadcast_bytes
        )
        occurrences = tables.save(
            candidates.groupBy(*KEY, ascii_lower(F.col("line")).alias("line")).agg(
                F.sort_array(F.collect_set("number")).alias("numbers")
            )
        )
        repeated_lines = (
            occurrences.groupBy("line")
            .agg(F.count("*").alias("n_documents"), F.min("doc").alias("first_doc"))
            .filter(F.col("n_documents") >= min_documents)
        )
        lines_to_drop = skew_join(occurrences, repeated_lines, "line", "inner").select(
            *KEY, "first_doc", F.posexplode("numbers").alias("n_before", "number")
        )
        if keep_first:
            lines_to_drop = lines_to_drop.filter("doc > first_doc OR n_before > 0")
        findings = materialize(
            lines_to_drop.groupBy(*KEY).agg(F.collect_list("number").alias("numbers"))
        )
    return join_findings(
        docs, findings, lambda finding: _remove_lines(or_empty(finding["numbers"]))
    )


def _lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _strip_whitespace(line: Column) -> Column:
    return F.btrim(line, F.lit(WHITE_SPACE))


def _candidate_duplicate_lines(
    texts: DataFrame, tables: IntermediateTables, max_broadcast_bytes: int
) -> DataFrame:
    """Return ``(doc, variant, number, line)`` for every duplicated non-blank line, plus a few false positives."""
    lines = (
        texts.select(
            *KEY,
            F.posexplode(F.transform(_lines(), _strip_whitespace)).alias(
                "number", "line"
            ),
        ).filter("line <> ''")
        # Unicode lowercasing is cheaper than ASCII-only lowercasing, and can only add candidates.
        .withColumn("hash", F.xxhash64(F.lower("line")))
    )
    hashes, n_lines = tables.save_counted(lines.drop("line"))
    n_shards = bloom.required_shards(n_lines)
    filters = bloom.build_filters(hashes, n_shards)

    if n_shards * bloom.SHARD_BYTES <= max_broadcast_bytes:
        seen_twice = bloom.broadcast_filter(filters, "twice", n_shards)

        def probe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                pa.array(might_contain(seen_twice.value, batch.to_numpy()))
                for batch in batches
            )

        return lines.filter(F.arrow_udf(probe, "boolean")("hash")).drop("hash")

    candidates = bloom.probe_by_join(hashes, filters, "twice", n_shards)
    line_numbers = candidates.groupBy(*KEY).agg(
        F.collect_set("number").alias("numbers")
    )

    def select_candidates(all_lines: Column) -> Column:
        return F.transform(
            "numbers",
            lambda n: F.struct(
                n.alias("number"), _strip_whitespace(all_lines[n]).alias("line")
            ),
        )

    return skew_join(texts, line_numbers, KEY, "inner").select(
        *KEY, F.inline(let(_lines(), select_candidates))
    )


def _remove_lines(line_numbers: Column) -> Column:
    def build_result(lines: Column) -> Column:
        retained = F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), line_numbers),
            lambda n: lines[n],
        )
        return F.struct(
            F.when(F.size(line_numbers) > 0, F.array_join(retained, "\n"))
            .otherwise(F.col("text"))
            .alias("text"),
            F.size(lines).cast("bigint").alias("n_lines"),
            F.size(line_numbers).cast("bigint").alias("n_dropped"),
        )

    return let(_lines(), build_result)
