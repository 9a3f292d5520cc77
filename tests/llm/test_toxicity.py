"""The abusive texts and the vocabulary built on the stem ``zork`` are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import edge_case_rows, corpus, random_text, collect_results
from tests.support import make_df, collect_rows
from trastienda.llm.label_model import fit_label_model
from trastienda.llm.toxicity import (
    score_toxicity,
    train_toxicity_model,
    training_sample,
)
from trastienda.llm.voters import LEXICONS, PATTERNS, TermCounts, Terms, LexiconVoters

NEUTRAL_WORDS = random_text("ordinary", 400).split()


def make_text(toxic_words, rng):
    words = [*rng.choices(NEUTRAL_WORDS, k=80), *toxic_words]
    return " ".join(rng.sample(words, len(words)))


def test_label_model_estimates_accuracies_and_detects_duplicate_voter_without_labels():
    rng = np.random.default_rng(1)
    rates = np.array([[0.02, 0.8], [0.05, 0.6], [0.01, 0.5], [0.03, 0.7], [0.2, 0.5]])
    true_labels = rng.random(100_000) < 0.25
    votes = (
        rng.random((len(true_labels), len(rates))) < rates.T[true_labels.astype(int)]
    )
    patterns, counts = np.unique(
        np.column_stack([votes, votes[:, -1]]), axis=0, return_counts=True
    )

    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))
    assert model.fire_rates()[:5] == pytest.approx(rates, abs=0.06)
    assert model.parents[5] == 4 or model.parents[4] == 5
    duplicate_voters_prob, accurate_voters_prob = model.posterior(
        np.array([[0, 0, 0, 0, 1, 1], [1, 1, 0, 0, 0, 0]])
    )
    assert duplicate_voters_prob < 0.1 and accurate_voters_prob > 0.8


def test_voters_ignore_case_and_punctuation_and_avoid_label_leakage():
    term_counts = TermCounts(
        Terms(pa.array(["zork"])).whole_words(), np.array([2.0]), np.array([0.0]), 6.0
    )
    voters = LexiconVoters(LEXICONS, PATTERNS, term_counts)
    texts = pa.array(
        ["¡IDIOTA! “Idiot”, idiomatic", "zork zork", "zork zork", "Go to hell", ""]
    )
    hits = voters.hits(Terms(texts), np.array([np.nan, np.nan, 1, np.nan, np.nan]))
    assert [{name: n for name, n in zip(voters.sources, row) if n} for row in hits] == [
        {"insults": 1, "spanish": 1},
        {"likely_words": 2},
        {},
        {"dismissal": 1},
        {},
    ]


def test_classifier_learns_out_of_lexicon_terms_from_labels(spark):
    rng = random.Random(1)

    def make_document(n):
        return make_text(
            [f"zork{random_text(rng.random(), 1)}" for _ in range(3 * (n % 8 == 0))],
            rng,
        )

    labels = [
        *((n, int(n % 8 == 0)) for n in range(160)),
        (0, 1),
        (1, 1),
        (170, None),
        (None, 1),
        (77777, 1),
    ]
    train_df = corpus(
        spark, [*((n, make_document(n)) for n in range(400)), *edge_case_rows()]
    )
    model = train_toxicity_model(
        train_df, make_df(spark, "doc_id bigint, toxic int", labels)
    )

    holdout_rows = [
        *((n, make_document(n)) for n in range(400, 480)),
        *edge_case_rows(),
    ]
    scored_rows = collect_results(
        score_toxicity(corpus(spark, holdout_rows), model),
        "doc_id",
        "predicted",
        "score",
    )
    assert sorted(doc_id for doc_id, predicted, _ in scored_rows if predicted) == list(
        range(400, 480, 8)
    )
    assert len(scored_rows) == len(holdout_rows) and all(
        0 < score < 1 for *_, score in scored_rows
    )


def test_classifier_learns_terms_cooccurring_with_lexicon_terms_without_labels(spark):
    rng = random.Random(2)
    lexicon_terms = (
        ["idiot", "fool", "jerk", "clown", "dumb"],
        ["scum", "filth", "vile", "vermin", "garbage"],
    )
    texts = [
        make_text([*map(rng.choice, lexicon_terms), "zork"] * (n % 10 == 0), rng)
        for n in range(400)
    ]
    model = train_toxicity_model(corpus(spark, enumerate(texts)))
    holdout_texts = [
        make_text(toxic_words, rng)
        for toxic_words in ([], ["zork"], ["moron", "trash", "zork"])
    ]
    scored_df = score_toxicity(corpus(spark, enumerate(holdout_texts)), model)
    clean_score, cooccurring_score, toxic_score = (
        score for _, score in collect_results(scored_df, "doc_id", "score")
    )
    assert (
        clean_score < 0.05 and cooccurring_score > 2 * clean_score and toxic_score > 0.7
    )


def test_skewed_doc_id_does_not_dominate_training_sample(spark):
    texts_df = spark.range(9_000).selectExpr(
        "IF(id < 3000, 0, id) AS doc_id",
        "IF(id IN (3000, 3001), 'copy', string(id)) AS text",
        "CASE WHEN id < 3000 THEN 1D WHEN id < 3010 THEN 0D ELSE double('NaN') END AS label",
    )
    counts = dict(
        collect_rows(
            training_sample(texts_df, 0.1)
            .selectExpr("string(label) AS label")
            .groupBy("label")
            .count()
        )
    )
    assert counts == {"1.0": 1, "0.0": 9, "NaN": pytest.approx(600, abs=100)}


def test_model_trained_on_empty_corpus_predicts_non_toxic(spark):
    model = train_toxicity_model(
        corpus(spark, []), make_df(spark, "doc_id bigint, toxic int")
    )
    assert collect_results(
        score_toxicity(corpus(spark, [(1, "idiot")]), model), "predicted"
    ) == [(0,)]
    assert collect_results(score_toxicity(corpus(spark, []), model), "score") == []
