"""Heuristic quality rules, run as a cascade that stops at a document's first failed rule.

What each measure costs and which rules reject which documents is observed on a sample. The rules are then ordered
greedily by rejections per second, counting only documents that earlier rules let through and only measures that
earlier rules have not paid for. The order decides how much is computed, never which documents are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.llm import measures as m
from trastienda.llm.arrays import to_struct_array, text_chunks
from trastienda.llm.corpus import text_or_empty, with_struct_fields
from trastienda.llm.measures import Measure


class Rule(NamedTuple):
    """``rejects`` gets one array per measure and marks the documents that fail."""

    name: str
    measures: tuple[Measure, ...]
    rejects: Callable[..., np.ndarray]


def exceeds_percent(
    percent: int, at_least: int = 0
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """The test that a part is more than ``percent`` of a whole, and is ``at_least`` so many."""
    return lambda part, whole: (100 * part > percent * whole) & (part >= at_least)


TOO_SHORT = Rule("too_short", (m.n_words,), lambda words: words < 50)
REPETITIVE = Rule("repetitive", (m.n_repeat_words, m.n_words), exceeds_percent(50))

# Loosely after Rae et al., "Scaling Language Models" (2021), appendix A, without the rules that assume English.
RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule("symbols", (m.n_symbols, m.n_words), exceeds_percent(10)),
    Rule(
        "word_length",
        (m.word_chars, m.n_words),
        lambda chars, words: (chars < 3 * words) | (chars > 15 * words),
    ),
    Rule(
        "few_letters",
        (m.n_letters, m.word_chars),
        lambda letters, chars: 100 * letters < 60 * chars,
    ),
    Rule("shouting", (m.n_capitals, m.n_letters), exceeds_percent(50)),
    Rule(
        "duplicate_lines", (m.n_dup_lines, m.n_lines), exceeds_percent(30, at_least=3)
    ),
    Rule("bullet_list", (m.n_bullet_lines, m.n_lines), exceeds_percent(90, at_least=3)),
    Rule("teasers", (m.n_cut_off_lines, m.n_lines), exceeds_percent(30, at_least=3)),
)


class Profile(NamedTuple):
    """What a sample showed: ``seconds`` per measure, and how many documents fail each set of named rules."""

    seconds: Mapping[Measure, float]
    failures: Mapping[frozenset[str], int]


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[Measure] = (),
    sample_size: int = 2_000,
) -> DataFrame:
    """Add ``kept``, and ``rejected_by`` with the name of the rule that stopped the document.

    About ``sample_size`` documents decide the order of the rules. The measures in ``report`` are taken of every
    document and added under their names. Rows are judged one by one, so repeats and ids do not matter; an empty or
    null text is too short. Of several rules that a document fails, the one named depends on measured times: use
    :func:`run_cascade` for a fixed order.
    """
    return run_cascade(
        docs,
        order_rules(rules, profile_rules(docs, rules, sample_size), paid=report),
        report,
    )


def profile_rules(docs: DataFrame, rules: Sequence[Rule], sample_size: int) -> Profile:
    """Run every rule on a sample, timing each measure where it will run."""
    measures = list(
        dict.fromkeys(measure for rule in rules for measure in rule.measures)
    )

    def observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_chunks(batch["text"] for batch in batches):
            values, seconds = {}, []
            for measure in measures:
                began = time.process_time()
                values[measure] = measure(texts)
                seconds.append((time.process_time() - began) / len(texts))
            fails = [
                rule.rejects(*(values[measure] for measure in rule.measures))
                for rule in rules
            ]
            failed = [
                [rule.name for rule, rows in zip(rules, fails) if rows[row]]
                for row in range(len(texts))
            ]
            yield pa.record_batch(
                {
                    "failed": pa.array(failed, pa.list_(pa.string())),
                    "seconds": pa.array([seconds] * len(texts), pa.list_(pa.float64())),
                }
            )

    sample = docs.select(text_or_empty().alias("text")).sample(
        min(1.0, sample_size / max(docs.count(), 1)), seed=0
    )
    outcomes = (
        sample.mapInArrow(observe, "failed array<string>, seconds array<double>")
        .groupBy("failed")
        .agg(
            F.count("*").alias("n"),
            F.array(*(F.sum(F.col("seconds")[i]) for i in range(len(measures)))).alias(
                "s"
            ),
        )
        .collect()
    )
    return Profile(
        {
            measure: sum(outcome.s[i] for outcome in outcomes)
            for i, measure in enumerate(measures)
        },
        {frozenset(outcome.failed): outcome.n for outcome in outcomes},
    )


def order_rules(
    rules: Sequence[Rule], profile: Profile, paid: Sequence[Measure] = ()
) -> list[Rule]:
    """The rules by falling rejections per cost, and cheapest first where that ties. ``paid`` measures are free."""
    waiting, taken, survivors, ordered = (
        list(rules),
        set(paid),
        dict(profile.failures),
        [],
    )

    def merit(rule: Rule) -> tuple[float, float]:
        cost = (
            sum(profile.seconds[measure] for measure in set(rule.measures) - taken)
            + 1e-9
        )
        return (
            sum(n for failed, n in survivors.items() if rule.name in failed) / cost,
            -cost,
        )

    while waiting:
        best = max(waiting, key=merit)
        waiting.remove(best)
        ordered.append(best)
        taken.update(best.measures)
        survivors = {
            failed: n for failed, n in survivors.items() if best.name not in failed
        }
    return ordered


def run_cascade(
    docs: DataFrame, rules: Sequence[Rule], report: Sequence[Measure] = ()
) -> DataFrame:
    """Apply the rules in the given order, each to the documents that are still left, without a shuffle."""

    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_chunks(batches):
            values = {measure: measure(texts) for measure in report}
            reported = {measure.__name__: values[measure] for measure in report}
            rejected_by = np.full(len(texts), None)
            left = np.arange(len(texts))
            for rule in rules:
                if not len(left):
                    break
                values |= {
                    measure: measure(texts)
                    for measure in rule.measures
                    if measure not in values
                }
                fails = rule.rejects(*(values[measure] for measure in rule.measures))
                if fails.any():
                    rejected_by[left[fails]] = rule.name
                    left, texts = left[~fails], texts.filter(~fails)
                    values = {
                        measure: counts[~fails] for measure, counts in values.items()
                    }
            names = pa.array(rejected_by, pa.string())
            yield to_struct_array(**reported, rejected_by=names, kept=names.is_null())

    fields = [
        *(f"{measure.__name__} bigint" for measure in report),
        "rejected_by string",
        "kept boolean",
    ]
    return with_struct_fields(
        docs, F.arrow_udf(judge, ", ".join(fields))(text_or_empty())
    )
