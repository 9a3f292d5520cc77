"""Extract personal details from call transcripts."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trastienda.functions.call_rules import (
    AGENT_PREFIX,
    CUSTOMER_PREFIX,
    SPANISH_RULES,
    ExtractionRule,
)
from trastienda.functions.text import strip

CALL_FIELD_SUFFIX = "_llamada"


def transcript_lines(transcript: Column | str) -> Column:
    """Trim a transcript and split it into lines. Only line feeds are treated as separators."""
    return F.split(strip(transcript), "\n")


def speaker_lines(
    transcript: Column | str, speaker_prefix: str = CUSTOMER_PREFIX
) -> Column:
    """Return the lines that start with the exact speaker prefix."""
    return F.filter(
        transcript_lines(transcript), lambda line: line.startswith(speaker_prefix)
    )


def rule_number(
    line: Column, rules: Sequence[ExtractionRule] = SPANISH_RULES
) -> Column:
    """Return the 1-based index of the first rule that matches the line, or null. Later rules are not evaluated."""
    return F.coalesce(
        *(F.when(rule.applies(line), rule_no) for rule_no, rule in enumerate(rules, 1))
    )


def extract_profiles(
    calls: DataFrame,
    text_col: str = "transcripcion",
    rules: Sequence[ExtractionRule] = SPANISH_RULES,
) -> DataFrame:
    """Replace the transcript column with the extracted customer fields, suffixed with ``CALL_FIELD_SUFFIX``.

    Each customer line is tagged with its first matching rule. Each field is taken from the last line whose rule sets
    it, so corrections override earlier values, even when they clear the field. No shuffle is required.
    """
    values_by_field = defaultdict(dict)
    for rule_no, rule in enumerate(rules, 1):
        for field, value in rule.values(F.expr(f"_last_{rule_no}.line")).items():
            values_by_field[field][rule_no] = value

    tagged_lines = F.transform(
        speaker_lines(text_col),
        lambda line, index: F.struct(
            rule_number(line, rules).alias("rule"),
            index.alias("place"),
            line.alias("line"),
        ),
    )
    last_match_exprs = (
        f"try_element_at(filter(_tagged, hit -> hit.rule = {rule_no}), -1) AS _last_{rule_no}"
        for rule_no in range(1, len(rules) + 1)
    )
    return (
        calls.withColumn("_tagged", tagged_lines)
        .selectExpr("*", *last_match_exprs)
        .select(
            *(name for name in calls.columns if name != text_col),
            *(
                _latest_value(values).alias(field + CALL_FIELD_SUFFIX)
                for field, values in values_by_field.items()
            ),
        )
    )


def _latest_value(values: dict[int, Column]) -> Column:
    """Given a field's values keyed by rule number, return the one that occurs last in the transcript."""
    if len(values) == 1:
        return next(iter(values.values()))
    candidates = (
        F.struct(F.expr(f"_last_{rule_no}.place"), value.alias("value"))
        for rule_no, value in values.items()
    )
    return F.greatest(*candidates)["value"]


def classify_lines(
    calls: DataFrame,
    keys: Sequence[str],
    text_col: str = "transcripcion",
    rules: Sequence[ExtractionRule] = SPANISH_RULES,
) -> DataFrame:
    """Return one row per customer line: ``line_no``, ``line_text``, the agent's latest ``question`` and ``rule_no``.

    ``keys`` must uniquely identify a call, so that each window partition contains a single transcript.
    """
    line = F.col("line_text")
    window = (
        Window.partitionBy(*keys)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        calls.select(
            *keys, F.posexplode(transcript_lines(text_col)).alias("place", "line_text")
        )
        .withColumn(
            "question",
            F.last(F.when(line.startswith(AGENT_PREFIX), line), ignorenulls=True).over(
                window
            ),
        )
        .filter(line.startswith(CUSTOMER_PREFIX))
        .select(
            *keys,
            F.expr("place + 1 AS line_no"),
            line,
            "question",
            rule_number(line, rules).alias("rule_no"),
        )
    )
