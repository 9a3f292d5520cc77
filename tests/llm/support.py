"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df
from trastienda.llm.corpus import tokenizer_file

Rows = Sequence[tuple[int | None, str | None]]

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "doc",
    "variant",
    "found",
    "result",
    "hash",
    "line",
    "words",
    "label",
    "copy",
    "scan",
    "others",
    "f",
    "a.b",
]

_ASCII_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def random_text(seed: object, n_words: int) -> str:
    """Generate reproducible random words that are very unlikely to appear with another seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghijklmnoprstuvé", k=rng.randint(4, 9)))
        for _ in range(n_words)
    )


def edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank and very long texts, duplicate rows, duplicate ids and null ids."""
    texts = [
        None,
        "",
        " \t\n\r\n",
        "x" * 600_000,
        random_text("long", 90_000),
        "😀\xa0İẞ\x00  Σ",
    ]
    duplicate_row = (first_id + 10, random_text("repeated", 60))
    same_id_rows = [
        (first_id + 11, random_text(f"shared id {n}", 60)) for n in range(2)
    ]
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        *same_id_rows,
        (None, random_text("no id", 60)),
        (None, None),
    ]


def corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` rows, adding a null ``source`` and all ``CONFLICTING_COLUMNS``."""
    extra_schema = "".join(f", `{name}` string" for name in CONFLICTING_COLUMNS)
    return make_df(
        spark,
        f"doc_id bigint, text string, source string{extra_schema}",
        [(*row, None, *CONFLICTING_COLUMNS) for row in rows],
    )


def collect_results(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` as sorted tuples, after asserting that the conflicting columns are unchanged."""
    rows = df.toArrow().to_pylist()
    assert len(set(df.columns)) == len(df.columns) and set(CONFLICTING_COLUMNS) <= set(
        df.columns
    )
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return sort_rows(tuple(row[name] for name in columns) for row in rows)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def rank(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def read_vocabulary(name: str) -> bytes:
    try:
        return tokenizer_file(name).read_bytes()
    except ValueError as error:
        pytest.fail(str(error), pytrace=False)
