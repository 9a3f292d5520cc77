"""Toxicity scoring with weak supervision (Ratner et al., "Data Programming", NeurIPS 2016).

1. Lexicons and patterns act as labelling functions (voters) on every document. If labelled documents are available,
   additional word and stem lexicons are learned from them, regardless of language.
2. A generative label model estimates the voters' accuracies and correlations from the vote patterns of the whole
   corpus, and maps each pattern to the probability that the document is toxic.
3. A logistic regression is trained on these soft labels. Its features are the hit counts per source and the terms
   associated with likely toxic documents, so it also learns words that no voter covers.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trastienda.llm.arrays import (
    to_list_array,
    to_struct_array,
    record_chunks,
    text_chunks,
)
from trastienda.llm.corpus import is_sampled, job, text_or_empty, with_struct_fields
from trastienda.llm.label_model import LabelModel, fit_label_model
from trastienda.llm.voters import (
    LEXICONS,
    LIFTS,
    PATTERNS,
    TermCounts,
    Terms,
    LexiconVoters,
    meets_lift_threshold,
)
from trastienda.operators.selection import first_per_key

# Exceeds the number of distinct vote patterns the built-in voters can produce, regardless of corpus size.
_MAX_VOTE_PATTERNS = 500_000
_MAX_TARGET_PROBABILITY = 0.999
_FEATURES_PER_SOURCE = 3
_TRAINING_TASKS = 8


class ToxicityModel(NamedTuple):
    """The voters, their fitted label model, and the classifier's vocabulary (``terms``) and coefficients."""

    voters: LexiconVoters
    label_model: LabelModel
    terms: np.ndarray
    weights: np.ndarray
    intercept: float


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    lexicons: Mapping[str, str] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    max_labelled_docs: int = 10_000,
    max_unlabelled_docs: int = 10_000,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Train a toxicity model on ``docs`` and optional ``labels`` with columns ``doc_id`` and ``toxic`` (0 or 1).

    Votes are aggregated over all documents. Lexicons are learned from at most ``max_labelled_docs`` ids, half per
    class. The classifier is trained on those plus about ``max_unlabelled_docs`` others. Both keep their ``max_terms``
    most predictive terms. Null labels, conflicting labels and labels without an id are ignored. The training sample
    for the lexicons and classifier is deduplicated and has one text per labelled id. If there are no documents, the
    model scores everything as non-toxic.
    """
    with job(docs) as steps:
        texts = docs.select("doc_id", text_or_empty().alias("text"))
        if labels is None:
            texts = texts.withColumn("label", F.lit(float("nan")))
        else:
            sampled_labels = F.broadcast(
                steps.save(_sample_balanced_labels(labels, max_labelled_docs))
            )
            texts = texts.join(sampled_labels, "doc_id", "left").fillna(
                float("nan"), "label"
            )
        sample = training_sample(texts, max_unlabelled_docs / max(docs.count(), 1))
        sample = steps.save(sample.repartition(_TRAINING_TASKS))

        labelled = sample.filter(~F.isnan("label")).withColumn("target", F.col("label"))
        voters = LexiconVoters(
            lexicons, patterns, _select_predictive_terms(labelled, "likely", max_terms)
        )
        label_model = _fit_to_votes(texts.select("text", "label"), voters)

        weakly_labelled = steps.save(_with_targets(sample, voters, label_model))
        candidates = _select_predictive_terms(weakly_labelled, "sure", max_terms)
        terms = candidates.terms[
            meets_lift_threshold(
                candidates.toxic,
                candidates.clean,
                candidates.clean_per_toxic,
                LIFTS["sure"],
            )
        ]
        return ToxicityModel(
            voters, label_model, terms, *_fit_classifier(weakly_labelled, voters, terms)
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``, otherwise 0).

    Each row is scored independently on its full text. Null and empty texts score the same as a text with no hits.
    """

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_chunks(batches):
            rows, columns, values = _extract_features(
                Terms(texts), model.voters, model.terms
            )
            margins = (
                np.bincount(rows, values * model.weights[columns], len(texts))
                + model.intercept
            )
            scores = np.exp(-np.logaddexp(0, -margins))
            yield to_struct_array(
                score=scores, predicted=(scores >= threshold).astype(np.int32)
            )

    return with_struct_fields(
        docs, F.arrow_udf(score_batches, "score double, predicted int")(text_or_empty())
    )


def training_sample(texts: DataFrame, unlabelled_fraction: float) -> DataFrame:
    """Sample distinct ``(text, label)`` rows: one per labelled ``doc_id``, plus a fraction of those with NaN labels."""
    is_labelled = ~F.isnan("label")
    sample = (
        texts.withColumn("draw", F.xxhash64("text", "label"))
        .filter(is_labelled | is_sampled(F.col("draw"), unlabelled_fraction))
        .withColumn(
            "slot", F.when(is_labelled, F.xxhash64("doc_id")).otherwise(F.col("draw"))
        )
    )
    return (
        first_per_key(sample, ["slot"], ["draw"])
        .dropDuplicates(["draw"])
        .select("text", "label")
    )


def _sample_balanced_labels(labels: DataFrame, max_docs: int) -> DataFrame:
    mean_labels = (
        labels.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(F.avg(F.col("toxic").cast("int")).alias("label"))
    )
    shuffled = mean_labels.orderBy(F.xxhash64("doc_id"))
    return (
        shuffled.filter("label = 0")
        .limit(max_docs // 2)
        .union(shuffled.filter("label = 1").limit(max_docs // 2))
    )


def _select_predictive_terms(
    sample: DataFrame, lift_tier: str, max_terms: int
) -> TermCounts:
    """Select terms that predict a high ``target``, including those that qualify if one clean document is left out."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in record_chunks(batches):
            terms, rows, term_indices = Terms(batch["text"]).per_text()
            target = batch["target"].to_numpy()[rows]
            toxic_counts, clean_counts = (
                np.bincount(term_indices, weights, len(terms)).astype(float)
                for weights in (target, 1 - target)
            )
            yield pa.record_batch(
                {"term": terms, "toxic": toxic_counts, "clean": clean_counts}
            )

    n_docs, n_toxic = sample.selectExpr("count(*)", "coalesce(sum(target), 0)").first()
    clean_per_toxic = (n_docs - n_toxic) / max(n_toxic, 1)
    counts = (
        sample.mapInArrow(count_terms, "term bigint, toxic double, clean double")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(
            meets_lift_threshold(
                F.col("toxic"),
                F.expr("greatest(clean - 1, 0)"),
                clean_per_toxic,
                LIFTS[lift_tier],
            )
        )
        .orderBy(F.expr("(clean + 1) / toxic"), "term")
        .limit(max_terms)
        .toArrow()
    )
    return TermCounts(
        *(column.to_numpy() for column in counts.columns), clean_per_toxic
    )


def _fit_to_votes(texts: DataFrame, voters: LexiconVoters) -> LabelModel:
    def compute_vote_patterns(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_chunks(batches):
            votes = _compute_votes(batch, voters)
            yield pa.record_batch(
                {"votes": [row.tobytes() for row in votes], "label": batch["label"]}
            )

    counts_df = (
        texts.mapInArrow(compute_vote_patterns, "votes binary, label double")
        .groupBy("votes", "label")
        .count()
    )
    pattern_counts = (
        counts_df.orderBy("votes", "label").limit(_MAX_VOTE_PATTERNS + 1).toArrow()
    )
    if len(pattern_counts) > _MAX_VOTE_PATTERNS:
        raise ValueError(
            f"The voters cast more than {_MAX_VOTE_PATTERNS} distinct patterns; merge some lexicons."
        )
    votes = np.frombuffer(b"".join(pattern_counts["votes"].to_pylist()), bool).reshape(
        len(pattern_counts), len(voters.names)
    )
    return fit_label_model(
        votes, pattern_counts["count"].to_numpy(), pattern_counts["label"].to_numpy()
    )


def _compute_votes(batch: pa.RecordBatch, voters: LexiconVoters) -> np.ndarray:
    terms = Terms(batch["text"])
    return voters.votes(voters.hits(terms, batch["label"].to_numpy()), terms.n_words)


def _with_targets(
    sample: DataFrame, voters: LexiconVoters, label_model: LabelModel
) -> DataFrame:
    """Add ``target``: the label if known, otherwise the label model's posterior probability."""

    def infer_targets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in record_chunks(batches):
            labels = batch["label"].to_numpy()
            targets = np.where(
                np.isnan(labels),
                label_model.posterior(_compute_votes(batch, voters)),
                labels,
            )
            yield batch.append_column("target", pa.array(targets))

    return sample.select("text", "label").mapInArrow(
        infer_targets, "text string, label double, target double"
    )


def _extract_features(
    terms: Terms,
    voters: LexiconVoters,
    vocabulary: np.ndarray,
    training_labels: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the non-zero features as sorted COO arrays ``(rows, columns, values)``, with values between 0 and 1.

    Hit rates are normalized by text length and capped at one per 100 words, so isolated hits in a long text add little.
    """
    hits = voters.hits(terms, training_labels)
    length_scale = 100 / np.maximum(terms.n_words, 1)
    source_features = np.minimum(
        np.hstack([hits, hits / 3, hits * length_scale[:, None]]), 1
    )
    source_rows, source_columns = np.nonzero(source_features)

    word_indices, term_indices, _ = terms.find(vocabulary)
    packed_coords, counts = np.unique(
        terms.rows[word_indices] << 32 | term_indices + source_features.shape[1],
        return_counts=True,
    )
    values = np.append(
        source_features[source_rows, source_columns],
        np.minimum(counts * length_scale[packed_coords >> 32], 1),
    )
    packed_coords = np.append(source_rows << 32 | source_columns, packed_coords)
    order = np.argsort(packed_coords)
    return (
        packed_coords[order] >> 32,
        (packed_coords[order] & 0xFFFFFFFF).astype(np.int32),
        values[order],
    )


def _fit_classifier(
    sample: DataFrame, voters: LexiconVoters, vocabulary: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression and return its weights and intercept.

    Each document contributes one row per class, weighted by that class's probability.
    """
    n_features = _FEATURES_PER_SOURCE * len(voters.sources) + len(vocabulary)
    if sample.isEmpty():
        return np.zeros(n_features), float(np.log(1 - _MAX_TARGET_PROBABILITY))

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in record_chunks(batches):
            rows, columns, values = _extract_features(
                Terms(batch["text"]), voters, vocabulary, batch["label"].to_numpy()
            )
            lengths = np.bincount(rows, minlength=len(batch))
            sparse_vectors = to_struct_array(
                type=np.zeros(len(batch), np.int8),
                size=np.full(len(batch), n_features, np.int32),
                indices=to_list_array(columns, lengths),
                values=to_list_array(values, lengths),
            )
            targets = (
                batch["target"]
                .to_numpy()
                .clip(1 - _MAX_TARGET_PROBABILITY, _MAX_TARGET_PROBABILITY)
            )
            yield pa.record_batch({"features": sparse_vectors, "target": targets})

    schema = StructType().add("features", VectorUDT()).add("target", "double")
    training_df = sample.mapInArrow(featurize, schema).selectExpr(
        "features", "stack(2, 1D, target, 0D, 1 - target) AS (label, weight)"
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=1e-4, standardization=False, maxIter=40, tol=1e-5
    )
    model = estimator.fit(training_df.repartition(_TRAINING_TASKS // 2))
    return model.coefficients.toArray(), model.intercept
