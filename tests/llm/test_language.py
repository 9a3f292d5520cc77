import random

import numpy as np
import pytest

from tests.llm.support import edge_case_rows, corpus, collect_results
from tests.support import make_df
from trastienda.llm.language import identify_language, train_language_model

LABELLED_SCHEMA = "text string, lang string"
# Synthetic languages. The first two share an alphabet and differ only in letter order.
SYLLABLES = {"ab": "ka lo mi tu re", "ba": "ko li mu te ra", "el": "αλ φα βη τα γα"}


def random_sentence(lang, rng, n_words=25):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def test_classifies_unseen_texts_despite_class_imbalance(spark):
    rng = random.Random(1)
    train_rows = [
        (random_sentence(lang, rng), lang)
        for lang in ["ab"] * 400 + ["ba"] * 8 + ["el"] * 8
    ]
    edge_cases = [
        (None, "ab"),
        ("123", "digits"),
        ("ka lo", None),
        *train_rows[-1:] * 50,
    ]
    model = train_language_model(
        make_df(spark, LABELLED_SCHEMA, train_rows + edge_cases),
        max_training_docs=240,
        n_landmarks=20,
    )
    assert model.languages == list(SYLLABLES)

    langs = list(SYLLABLES) * 20
    rows = [(n, random_sentence(lang, rng, 6).title()) for n, lang in enumerate(langs)]
    rows += [
        (100, "1 + 1 = 2 😀"),
        (
            101,
            f"{random_sentence('ab', rng, 1)} {'. ' * 200_000}{random_sentence('el', rng)}",
        ),
    ]
    predictions = collect_results(
        identify_language(corpus(spark, rows + edge_case_rows()), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    predictions_by_id = {doc_id: prediction for doc_id, *prediction in predictions}
    assert [predictions_by_id[doc_id][0] for doc_id in (*range(len(langs)), 101)] == [
        *langs,
        "el",
    ]
    assert [predictions_by_id[doc_id] for doc_id in (100, 9000, 9001, 9002)] == [
        ["und", 0.0]
    ] * 4
    assert len(predictions) == len(rows + edge_case_rows()) and all(
        0 <= score <= 1 for *_, score in predictions
    )


def test_scores_match_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    def kernel(left, right):
        a, b = (
            {text[i : i + n] for n in range(1, 5) for i in range(len(text) - n + 1)}
            for text in (left, right)
        )
        return len(a & b) / (len(a) * len(b)) ** 0.5

    rng, langs = random.Random(2), list(SYLLABLES) * 4
    train_texts, test_texts = (
        [random_sentence(lang, rng, 8) for lang in langs] for _ in range(2)
    )
    train_kernel, test_kernel = (
        np.array([[kernel(a, b) for b in train_texts] for a in texts])
        for texts in (train_texts, test_texts)
    )
    expected = test_kernel @ np.linalg.solve(
        train_kernel + 0.1 * np.eye(len(langs)), np.equal.outer(langs, list(SYLLABLES))
    )

    model = train_language_model(
        make_df(spark, LABELLED_SCHEMA, zip(train_texts, langs)), ridge=0.1
    )
    actual = sorted(
        collect_results(
            identify_language(corpus(spark, enumerate(test_texts)), model),
            "doc_id",
            "score",
        )
    )
    assert [score for _, score in actual] == pytest.approx(
        expected.max(axis=1).clip(0, 1), abs=1e-4
    )


def test_language_is_undetermined_without_training_data(spark):
    model = train_language_model(make_df(spark, LABELLED_SCHEMA, []))
    assert collect_results(
        identify_language(corpus(spark, [(1, "ka lo")]), model), "lang_pred", "score"
    ) == [("und", 0.0)]
    assert collect_results(identify_language(corpus(spark, []), model), "score") == []
