"""Secret scanning tests. All credentials in this file are synthetic."""

import random
import re
import string

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    edge_case_rows,
    corpus,
    sort_rows,
    random_text,
    collect_results,
)
from tests.support import make_df
from trastienda.llm.secret_scan import (
    MASK,
    common_words,
    feature_sql,
    scan_secrets,
    train_secret_forest,
)

FINDINGS_SCHEMA = (
    "path string, before string, candidate string, after string, is_secret boolean"
)


def random_finding(rng):
    value = "".join(
        rng.choices(
            rng.choice([string.hexdigits[:16], string.ascii_letters + string.digits]),
            k=40,
        )
    )
    path, name, value, is_secret = rng.choice(
        [
            ("app/main.py", rng.choice(["token", "api_key", "password"]), value, True),
            ("app/main.py", rng.choice(["token", "api_key", "password"]), value, True),
            ("app/main.py", rng.choice(["commit", "sha256"]), value, False),
            ("tests/data.py", "token", value, False),
            (
                "app/main.py",
                "token",
                rng.choice(["your_token_here", "insertYourSecretKeyHere", "x" * 40]),
                False,
            ),
        ]
    )
    return (
        path,
        f'{random_text(rng.random(), 9)} {name} = "',
        value,
        f'" {random_text(rng.random(), 4)}',
        is_secret,
    )


@pytest.fixture(scope="module")
def forest(spark):
    rng = random.Random(1)
    edge_cases = [(None, None, None, None, False), ("a", "b", "c", "d", None)]
    return train_secret_forest(
        make_df(
            spark,
            FINDINGS_SCHEMA,
            [random_finding(rng) for _ in range(400)] + edge_cases * 2,
        ),
        n_trees=11,
    )


def test_filters_false_positives_from_unseen_findings(spark, forest):
    rng = random.Random(2)
    unseen_findings = [random_finding(rng) for _ in range(100)]
    rows = [
        (n, path, before + value + after)
        for n, (path, before, value, after, _) in enumerate(unseen_findings)
    ]
    scanned_df = scan_secrets(
        make_df(spark, "doc_id bigint, source string, text string", rows), forest
    )
    assert not re.search(
        "Python|Pandas|InArrow|UDF|Exchange",
        scanned_df._jdf.queryExecution().executedPlan().toString(),
    )
    expected = [
        (before + (MASK if is_secret else value) + after, 1)
        for _, before, value, after, is_secret in unseen_findings
    ]
    assert [
        (row.text, row.n_candidates) for row in sorted(scanned_df.collect())
    ] == expected


def test_secret_spans_are_correct_throughout_long_text(spark, forest):
    rng = random.Random(3)
    findings = [
        f for f in (random_finding(rng) for _ in range(300)) if f[0] == "app/main.py"
    ]
    text = "😀\n".join("".join(finding[1:4]) for finding in findings)
    rows = edge_case_rows()
    actual = collect_results(
        scan_secrets(corpus(spark, [(1, text), *rows]), forest),
        "doc_id",
        "text",
        "secrets",
    )
    detected_secrets = [
        text[span["start"] :][: span["length"]] for span in actual[0][2]
    ]
    assert detected_secrets == [
        value for _, _, value, _, is_secret in findings if is_secret
    ]
    assert actual[1:] == sort_rows((*row, []) for row in rows)
    assert collect_results(scan_secrets(corpus(spark, []), forest), "secrets") == []


def test_extracts_features_from_single_finding(spark):
    findings_df = make_df(
        spark,
        FINDINGS_SCHEMA,
        [
            (
                "tests/x.py",
                "the commit is API_KEY: '",
                "mesaKey77zz_",
                "' for example",
                None,
            )
        ],
    )
    feature_exprs = (
        f"double({sql}) AS {name}" for name, sql in feature_sql(["Mesa"]).items()
    )
    features_df = findings_df.select(F.struct("*").alias("f")).selectExpr(
        *feature_exprs
    )
    assert {
        name: value for name, value in features_df.first().asDict().items() if value
    } == {
        "length": 12,
        "class_changes": 5 / 12,
        "letter_digit_changes": 2 / 12,
        "repeated_characters": 2 / 12,
        "digits": 2 / 12,
        "signs": 1 / 12,
        "dictionary_coverage": 7 / 12,
        **dict.fromkeys(
            [
                "assigned",
                "test_path",
                "credential_in_last_word",
                "credential_in_words_before",
            ],
            1,
        ),
        **dict.fromkeys(["digest_in_words_before", "example_in_words_after"], 1),
    }


def test_common_words_uses_document_frequency_not_term_frequency(spark):
    docs = corpus(spark, enumerate(["uno uno uno dos", "dos tres", "tres dos", None]))
    assert common_words(docs, 2) == ["dos", "tres"]


def test_masks_every_candidate_without_training_data(spark):
    scanned_df = scan_secrets(
        corpus(spark, [(1, "pwd=hunter22; ok")]),
        train_secret_forest(make_df(spark, FINDINGS_SCHEMA)),
    )
    assert collect_results(scanned_df, "text") == [(f"pwd={MASK}; ok",)]
