"""Secret detection and masking, using a broad regex and a random forest that filters out false positives.

The regex matches every long token and assigned value as a candidate. The forest is trained with Spark ML on labelled
findings. Its features include the candidate's length, character class transitions, dictionary coverage, document
path and surrounding words. The trees are compiled to SQL expressions, so a scan is a single pass of built-in
functions with no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.llm.corpus import (
    balanced_sample,
    unique_column_name,
    job,
    let,
    text_or_empty,
    with_struct_fields,
)

MASK = "[SECRET]"

_ASSIGNED_VALUE_PATTERN = (
    r"""(?<=[=:][ \t]?["']?)[^\s"'=:,;/@][^\s"'=:,;@]{5,}+={0,2}"""
)
_LONG_TOKEN_PATTERN = (
    r"(?<![\w+/-])[\w+/-]{16,}+(?:\.[\w-]{8,}+){0,2}(?:={1,2}(?![^\s\"',;]|[\"']\w))?"
)
CANDIDATE_PATTERN = f"{_ASSIGNED_VALUE_PATTERN}|{_LONG_TOKEN_PATTERN}"

# Corpus-independent words that commonly appear in placeholders and identifiers.
PLACEHOLDER_WORDS = (
    "access api change changeme client config default dummy env example false goes here insert key name none null "
    "password placeholder private redacted replace sample secret string test the this todo token true user value your"
).split()

# Keyword patterns for the features derived from a candidate's surrounding words and its document path.
CONTEXT_PATTERNS = {
    "credential": "secret|token|passw|pwd|key|auth|bearer|credential|clave|contrase",
    "digest": r"sha\d|md5|hash|commit|checksum|digest|etag|revision|uuid|(?<![a-z])id\b",
    "example": "example|sample|dummy|fake|placeholder|replace",
}
PATH_PATTERNS = {
    "test": "test|spec|fixture|mock|example|sample",
    "settings": "env|conf|settings|secret|credential|deploy",
    "generated": r"lock|vendor|dist/|[.]sum$|[.]min[.]",
}

_CONTEXT_CHARS = 80
_TRAINING_TASKS = 4


class SecretForest(NamedTuple):
    """SQL expressions for the feature array of a finding ``f`` and for each tree's vote on a feature array ``x``."""

    features: str
    trees: list[str]


def common_words(docs: DataFrame, size: int = 5_000) -> list[str]:
    """Return the top ``size`` words (runs of 3 to 30 lowercase ASCII letters) by document frequency."""
    words = F.array_distinct(
        F.regexp_extract_all(text_or_empty(), F.lit("[a-z]{3,}"), 0)
    )
    doc_freqs = (
        docs.select(F.explode(words).alias("word"))
        .filter("length(word) <= 30")
        .groupBy("word")
        .count()
    )
    return [
        row.word
        for row in doc_freqs.orderBy(F.desc("count"), "word").limit(size).collect()
    ]


def train_secret_forest(
    findings: DataFrame,
    dictionary: Iterable[str] = (),
    max_training_rows: int = 20_000,
    n_trees: int = 25,
    max_depth: int = 10,
) -> SecretForest:
    """Train a random forest on up to roughly ``max_training_rows`` labelled findings, allowing half per class.

    ``findings`` holds the ``candidate``, the text ``before`` and ``after`` it, its ``path``, and ``is_secret``. Null
    strings are treated as empty, and unlabelled and duplicate rows are dropped. With no training rows, the forest
    classifies every candidate as a secret. ``dictionary`` extends the placeholder words.
    """
    features_expr = f"array({', '.join(f'double({sql})' for sql in feature_sql(dictionary).values())})"
    columns = (
        F.col(name).cast("string") for name in ("path", "before", "candidate", "after")
    )
    labelled = findings.select(
        _finding_struct(*columns).alias("f"),
        F.col("is_secret").cast("int").alias("label"),
    )
    with job(findings) as steps:
        sample = balanced_sample(labelled, "label", max_training_rows, max_labels=2)
        train_df, n_rows = steps.save_counted(
            sample.select("draw", "label", F.expr(features_expr).alias("x"))
        )
        if not n_rows:
            return SecretForest(features_expr, ["1"])
        train_df = train_df.repartition(_TRAINING_TASKS, "draw").sortWithinPartitions(
            "draw"
        )
        classifier = RandomForestClassifier(
            numTrees=n_trees, maxDepth=max_depth, featureSubsetStrategy="0.4", seed=0
        )
        model = classifier.fit(
            train_df.select("label", array_to_vector(F.col("x")).alias("features"))
        )
    return SecretForest(
        features_expr,
        [_tree_sql(iter(tree.toDebugString.splitlines()[1:])) for tree in model.trees],
    )


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Mask secrets in ``text`` and add ``n_candidates`` and ``secrets``, an array of ``(start, length, score)``.

    ``start`` is a zero-based code point offset into the input. ``score`` is the fraction of trees that classify the
    candidate as a secret, and must be at least ``threshold``. Rows are scanned independently. Null or empty text has
    no candidates and is left unchanged. The path defaults to an empty string if ``path_col`` is null or missing.
    """
    scan_col = unique_column_name(docs, "scan")
    scan = F.col(scan_col)
    pattern = F.lit(CANDIDATE_PATTERN)
    doc_path = (F.col(path_col) if path_col in docs.columns else F.lit(None)).cast(
        "string"
    )

    def extract_findings(candidates: Column) -> Column:
        def with_context(gaps: Column) -> Column:
            def build_finding(candidate: Column, i: Column) -> Column:
                before = F.concat_ws("", F.get(candidates, i - 1), gaps[i])
                return _finding_struct(doc_path, before, candidate, gaps[i + 1])

            return F.struct(
                gaps.alias("gaps"),
                F.transform(candidates, build_finding).alias("findings"),
            )

        gaps = F.when(
            F.size(candidates) > 0, F.split(text_or_empty(), pattern)
        ).otherwise(F.array())
        return let(gaps, with_context)

    def mask_secrets(scores: Column) -> Column:
        gaps = scan["gaps"]
        candidates = scan["findings"]["candidate"]
        masked = F.zip_with(
            candidates,
            scores,
            lambda text, score: F.when(score >= threshold, MASK).otherwise(text),
        )
        masked_text = F.array_join(
            F.zip_with(gaps, masked, lambda gap, text: F.concat_ws("", gap, text)), ""
        )
        ends = _prefix_sums(
            F.transform(candidates, lambda text, i: F.length(gaps[i]) + F.length(text))
        )
        spans = F.zip_with(
            candidates,
            ends,
            lambda text, end: _span_struct(end - F.length(text), F.length(text)),
        )
        scored_spans = F.zip_with(
            spans, scores, lambda span, score: span.withField("score", score)
        )
        return F.struct(
            F.when(F.size(scores) > 0, masked_text)
            .otherwise(F.col("text"))
            .alias("text"),
            F.size(scores).cast("bigint").alias("n_candidates"),
            F.filter(scored_spans, lambda span: span["score"] >= threshold).alias(
                "secrets"
            ),
        )

    score_expr = f"aggregate(array({', '.join(forest.trees)}), 0, (total, vote) -> total + vote) / {len(forest.trees)}"
    scores = F.expr(
        f"transform(transform({scan_col}.findings, f -> {forest.features}), x -> {score_expr})"
    )
    scanned = docs.withColumn(
        scan_col,
        F.explode(
            F.array(
                let(F.regexp_extract_all(text_or_empty(), pattern, 0), extract_findings)
            )
        ),
    )
    return with_struct_fields(scanned, let(scores, mask_secrets)).drop(scan_col)


def feature_sql(dictionary: Iterable[str] = ()) -> dict[str, str]:
    """Return SQL for each feature, over a struct ``f`` with ``path``, ``before``, ``candidate`` and ``after``."""
    words = sorted(
        {
            word.lower()
            for word in (*PLACEHOLDER_WORDS, *dictionary)
            if re.fullmatch("[A-Za-z]+", word)
        }
    )
    subwords = "regexp_extract_all(f.candidate, '[A-Z]?[a-z]+|[A-Z]+(?![a-z])', 0)"
    known_subwords = (
        f"filter({subwords}, part -> lower(part) IN ({', '.join(map(repr, words))}))"
    )
    context_exprs = {
        "last_word": r"regexp_extract(f.before, r'([\w-]+)\W*$', 1)",
        "words_before": "substring_index(f.before, ' ', -5)",
        "words_after": "substring_index(f.after, ' ', 5)",
    }

    def per_char(count_expr: str) -> str:
        return f"({count_expr}) / greatest(length(f.candidate), 1)"

    return {
        "length": "length(f.candidate)",
        "class_changes": per_char(
            "regexp_count(f.candidate, '[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+') - 1"
        ),
        "letter_digit_changes": per_char(
            "regexp_count(f.candidate, '[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])')"
        ),
        "repeated_characters": per_char(r"regexp_count(f.candidate, r'(.)(?=\1)')"),
        "digits": per_char("regexp_count(f.candidate, '[0-9]')"),
        "signs": per_char("regexp_count(f.candidate, '[^A-Za-z0-9]')"),
        "dictionary_coverage": per_char(f"length(array_join({known_subwords}, ''))"),
        "assigned": r"f.before RLIKE r'[=:]\s*[\x22\x27]?$'",
        **{
            f"{category}_path": f"lower(f.path) RLIKE r'{pattern}'"
            for category, pattern in PATH_PATTERNS.items()
        },
        **{
            f"{category}_in_{context}": f"lower({expr}) RLIKE r'{pattern}'"
            for context, expr in context_exprs.items()
            for category, pattern in CONTEXT_PATTERNS.items()
        },
    }


def _finding_struct(
    path: Column, before: Column, candidate: Column, after: Column
) -> Column:
    before = F.substring(before, -_CONTEXT_CHARS, _CONTEXT_CHARS)
    after = F.substring(after, 1, _CONTEXT_CHARS)
    fields = {"path": path, "before": before, "candidate": candidate, "after": after}
    return F.struct(
        *(F.coalesce(column, F.lit("")).alias(name) for name, column in fields.items())
    )


def _span_struct(start: Column, length: Column) -> Column:
    return F.struct(start.alias("start"), length.alias("length"))


def _prefix_sums(values: Column) -> Column:
    """Compute the prefix sums of an array with a Hillis-Steele scan, doubling the stride on each pass."""

    def scan_step(sums: Column, power: Column) -> Column:
        return F.transform(
            sums,
            lambda n, i: n
            + F.coalesce(F.get(sums, i - F.pow(2, power).cast("int")), F.lit(0)),
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.floor(F.log2(F.size(values) + 1))), values, scan_step
    )


def _tree_sql(lines: Iterator[str]) -> str:
    """Compile the next subtree in Spark ML's ``toDebugString`` output to a SQL expression that returns 0 or 1."""
    line = next(lines).strip()
    if leaf := re.fullmatch(r"Predict: (\d)\.0", line):
        return leaf[1]
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_expr = _tree_sql(lines)
    next(lines)
    return f"if(x[{feature}] <= {threshold}D, {left_expr}, {_tree_sql(lines)})"
