"""Unsupervised discovery of call reasons from all customer lines in the transcripts.

A *phrase* is a bigram of content words within a sentence. Phrases about the same reason co-occur far more often than
by chance, so they form a connected component, a *topic*. Each call is assigned its highest-weighted topic. Farewells
and personal details form topics too, but are filtered out as small talk because they mostly appear in calls that
another topic dominates. Neither the vocabulary size nor the number of reasons is capped.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.functions.call_rules import CUSTOMER_PREFIX
from trastienda.functions.dates import month_bucket, utc_date
from trastienda.operators.components import connected_components
from trastienda.operators.joins import skew_join
from trastienda.operators.ordered import ScanMeasures, scan_in_order
from trastienda.operators.selection import first_per_key, limit_per_key
from trastienda.operators.transcripts import rule_number, speaker_lines
from trastienda.runtime import IntermediateTables, materialize, ensure_parallelism

MAX_KEYWORDS = 6

_CALL_KEY = ["usuario_id", "seq"]
_SENTENCE_END = r"(?U)[.!?;]+(?:\s|$)"
# Three or more letters that are not part of an address, a number or a code.
_WORD = r"(?U)(?<![\w@.-])\p{L}{3,}+(?![\w@]|[.-]\w)"

# Weight of a sentence from which the profile rules extract a personal detail.
_DETAIL_WEIGHT = 0.25
# Phrases co-occur if they are at most this many positions apart in the same line.
_COOCCURRENCE_WINDOW = 6
# An edge between two phrases requires this lift, and co-occurrence for at least this share of each phrase's callers.
_MIN_LIFT = 1.5
_MIN_SHARE = 0.1


def reasons_by_month(calls: DataFrame) -> DataFrame:
    """Count calls per discovered reason and UTC month."""
    return (
        call_reasons(calls)
        .groupBy(
            "reason_id",
            "keywords",
            month_bucket(utc_date("fecha_llamada")).alias("mes"),
        )
        .agg(F.expr("count(*) AS n_calls"))
    )


def call_reasons(calls: DataFrame, min_callers: int = 3) -> DataFrame:
    """Label each distinct call with a ``reason_id`` (0 is the most frequent) and that reason's top ``keywords``.

    Support is measured in distinct callers rather than calls, so one repeat caller cannot create a reason. Both
    columns are null for calls containing only small talk and phrases used by fewer than ``min_callers`` callers.
    """
    with IntermediateTables() as temp:
        lines = temp.save(_phrases_per_line(ensure_parallelism(calls)))
        occurrences = lines.selectExpr(*_CALL_KEY, "inline(phrases)")
        n_callers = max(lines.select("usuario_id").distinct().count(), 1)
        vocab = (
            occurrences.groupBy("phrase")
            .agg(F.count_distinct("usuario_id").alias("n"))
            .filter(f"n >= {min_callers}")
        )
        vocab = temp.save(vocab)

        edges = temp.save(_cooccurrence_edges(lines, vocab, n_callers, min_callers))
        components = connected_components(edges).toDF("phrase", "label")
        topics = temp.save(
            vocab.join(components, "phrase", "left").withColumn(
                "topic", F.coalesce("label", "phrase")
            )
        )
        weights = temp.save(
            occurrences.distinct()
            .join(topics, "phrase")
            .groupBy(*_CALL_KEY, "topic")
            .agg(F.expr(f"round(sum(weight * ln(1 + {n_callers} / n)), 6) AS weight"))
        )
        assignments = temp.save(
            _top_topic_per_call(
                skew_join(
                    weights,
                    _dominant_topics(weights, min_callers),
                    "topic",
                    "left_semi",
                )
            )
        )

        topic_sizes = assignments.groupBy("topic").agg(
            F.expr("-count(*) AS largest_first")
        )
        ranked = scan_in_order(
            topic_sizes,
            [],
            ["largest_first", "topic"],
            ScanMeasures(running={"rank": "1"}),
        )
        reasons = ranked.join(_top_keywords(topics), "topic").selectExpr(
            "topic", "int(rank - 1) AS reason_id", "keywords"
        )
        labeled_df = skew_join(assignments, reasons, "topic").select(
            *_CALL_KEY, "reason_id", "keywords"
        )
        return materialize(
            calls.select(*_CALL_KEY, "fecha_llamada")
            .distinct()
            .join(labeled_df, _CALL_KEY, "left")
        )


def _phrases_per_line(calls: DataFrame) -> DataFrame:
    """Extract ordered ``(phrase, weight)`` pairs per customer line. A sentence's only content word is a unigram."""
    stop_words = ", ".join(map(repr, StopWordsRemover.loadDefaultStopWords("spanish")))
    words_expr = f"filter(regexp_extract_all(lower(sentence), r'{_WORD}', 0), word -> word NOT IN ({stop_words}))"
    phrases_expr = """transform(
        slice(words, 1, greatest(size(words) - 1, 1)),
        (word, i) -> struct(concat_ws(' ', word, get(words, i + 1)) AS phrase, weight AS weight))"""

    def get_sentence_weight(sentence: Column) -> Column:
        return F.when(rule_number(sentence).isNull(), 1.0).otherwise(_DETAIL_WEIGHT)

    return (
        calls.select(
            *_CALL_KEY, F.explode(speaker_lines("transcripcion")).alias("line")
        )
        .select(
            *_CALL_KEY,
            F.split(
                F.substr("line", F.lit(len(CUSTOMER_PREFIX) + 1)), _SENTENCE_END
            ).alias("sentences"),
        )
        .withColumn("weights", F.transform("sentences", get_sentence_weight))
        .selectExpr(
            *_CALL_KEY,
            "weights",
            f"transform(sentences, sentence -> {words_expr}) AS contents",
        )
        .selectExpr(
            *_CALL_KEY,
            f"flatten(zip_with(contents, weights, (words, weight) -> {phrases_expr})) AS phrases",
        )
    )


def _cooccurrence_edges(
    lines: DataFrame, vocab: DataFrame, n_callers: int, min_callers: int
) -> DataFrame:
    following = ", ".join(
        f"get(said, i + {offset})" for offset in range(1, _COOCCURRENCE_WINDOW + 1)
    )
    return (
        lines.selectExpr("usuario_id", "phrases.phrase AS said")
        .selectExpr(
            "usuario_id",
            f"inline(transform(said, (one, i) -> struct(one AS one, array({following}) AS near)))",
        )
        .selectExpr("usuario_id", "one", "explode(near) AS other")
        .filter("one <> other")
        .groupBy(
            F.expr("least(one, other) AS low"), F.expr("greatest(one, other) AS high")
        )
        .agg(F.count_distinct("usuario_id").alias("n_both"))
        .filter(f"n_both >= {min_callers}")
        .join(vocab.toDF("low", "n_low"), "low")
        .join(vocab.toDF("high", "n_high"), "high")
        .filter(f"n_both >= {_MIN_LIFT}D * n_low * n_high / {n_callers}")
        .filter(f"n_both >= {_MIN_SHARE}D * greatest(n_low, n_high)")
        .select("low", "high")
    )


def _top_topic_per_call(weights: DataFrame) -> DataFrame:
    return first_per_key(weights, _CALL_KEY, [F.desc("weight"), "topic"])


def _dominant_topics(weights: DataFrame, min_callers: int) -> DataFrame:
    """Return the topics that rank first in a call for a clear majority of the callers who mention them."""
    mention_counts, top_topic_counts = (
        df.groupBy("topic").agg(F.count_distinct("usuario_id").alias(name))
        for df, name in (
            (weights, "n_brought_up"),
            (_top_topic_per_call(weights), "n_prevailed"),
        )
    )
    return mention_counts.join(top_topic_counts, "topic").filter(
        f"2 * n_prevailed >= n_brought_up + {min_callers}"
    )


def _top_keywords(topics: DataFrame) -> DataFrame:
    words = (
        topics.selectExpr("topic", "n", "explode(split(phrase, ' ')) AS word")
        .groupBy("topic", "word")
        .sum("n")
    )
    return (
        limit_per_key(words, ["topic"], [F.desc("sum(n)"), "word"], MAX_KEYWORDS)
        .groupBy("topic")
        .agg(
            F.expr(
                "array_join(sort_array(collect_list(struct(posicion, word))).word, ', ') AS keywords"
            )
        )
    )
