import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    edge_case_rows,
    corpus,
    sort_rows,
    random_text,
    collect_results,
    split_words,
)
from tests.support import make_arrow_table
from trastienda.llm.pieces import decode_pieces
from trastienda.runtime import materialize

FOOTER = random_text("footer", 55)
QUESTION = random_text("question", 12)
CLEAN_ROWS = [(n, random_text(n, 60)) for n in range(10)]
DROPPED_BY_STAGE = {
    "quality_rules": [
        (20, random_text(20, 60).upper()),
        *(row for row in edge_case_rows() if len(split_words(row[1])) < 50),
    ],
    "line_dedup": [(21, FOOTER)],
    "near_dedup": [(22, f"{CLEAN_ROWS[1][1]} and more"), (None, CLEAN_ROWS[2][1])],
    "decontamination": [(23, f"{random_text(23, 60)} {QUESTION}")],
}


@pytest.fixture
def folder(spark, tmp_path):
    pq.write_table(
        make_arrow_table("item_id bigint, text string", [(1, QUESTION)]),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, folder):
    valid_edge_cases = [
        row for row in edge_case_rows() if row not in DROPPED_BY_STAGE["quality_rules"]
    ]
    rows = [
        *((n, f"{text}\n{FOOTER}") for n, text in CLEAN_ROWS),
        *valid_edge_cases,
        *sum(DROPPED_BY_STAGE.values(), []),
    ]
    conflicting_columns = dict.fromkeys(
        ["kept", "n_words", "n_dropped", "contaminated"], F.lit("mine")
    )
    docs = corpus(spark, rows).withColumns(
        {"n_chars": F.length("text").cast("bigint"), **conflicting_columns}
    )
    input_dtypes = docs.dtypes

    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    assert [name for name, _ in filter_stages] == list(DROPPED_BY_STAGE)
    for name, stage in filter_stages:
        assert set(DROPPED_BY_STAGE[name]) <= set(rows)
        docs = materialize(stage(spark, docs, folder))
        rows = collect_results(docs, "doc_id", "text")
        assert docs.dtypes == input_dtypes and not set(DROPPED_BY_STAGE[name]) & set(
            rows
        )

    expected = [
        (0, f"{CLEAN_ROWS[0][1]}\n{FOOTER}"),
        *CLEAN_ROWS[1:],
        *set(valid_edge_cases),
    ]
    decoded = collect_results(
        decode_pieces(encode(spark, docs, folder)),
        "doc_id",
        "text",
        "n_chars",
        "kept",
        "round_trip",
    )
    assert decoded == sort_rows(
        (doc_id, text, len(text), "mine", True) for doc_id, text in expected
    )


def test_empty_corpus_returns_no_rows(spark, folder):
    corpus(spark, []).write.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert "token_ids" in result.columns and collect_results(result, "doc_id") == []
