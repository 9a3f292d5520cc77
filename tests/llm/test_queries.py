import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import random_text
from tests.support import assert_same_rows, collect_rows
from trastienda.definitions import sql_definition
from trastienda.llm import queries

# Synthetic edge-case rows appended to the smallest dataset.
EDGE_CASE_TEXTS = [
    None,
    "",
    "\n \n",
    "Two  Words\r\n",
    f"\x0b{random_text(1, 60)}\n",
    f"two words {random_text(1, 60)}\xa0 ",
]
EXTRA_ROWS = {
    "documents": [
        {"doc_id": 1000 + n, "text": text} for n, text in enumerate(EDGE_CASE_TEXTS)
    ],
    "benchmark": [
        {"item_id": 100, "text": "two, words"},
        {"item_id": 99, "text": "TWO WORDS"},
        {"item_id": 101},
    ],
    "labels": [{"doc_id": 1000}, {"doc_id": 1001, "toxic": 0}],
}


@pytest.fixture(scope="module")
def dataset(data_root, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    connection = duckdb.connect()
    for name, rows in EXTRA_ROWS.items():
        base_table = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        pq.write_table(
            pa.concat_tables(
                [base_table, pa.Table.from_pylist(rows, base_table.schema)]
            ),
            data_dir / f"{name}.parquet",
        )
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return str(data_dir), connection


@pytest.mark.parametrize(
    "name",
    [
        "repeated_lines",
        "repeated_passages",
        "quality_verdicts",
        "near_duplicate_groups",
        "benchmark_overlap",
    ],
)
def test_query_matches_sql_definition(spark, dataset, name):
    data_dir, connection = dataset
    actual = getattr(queries, name)(spark, data_dir).toArrow()
    expected = connection.sql(sql_definition(name))
    assert actual.column_names == expected.columns
    assert {field.type for field in actual.schema} <= {
        pa.int64(),
        pa.string(),
        pa.bool_(),
    }
    assert_same_rows(actual, expected.fetchall())


def test_predicts_correct_language_for_held_out_documents(spark, dataset):
    data_dir, connection = dataset
    true_labels = dict(connection.sql("SELECT doc_id, lang FROM documents").fetchall())
    rows = collect_rows(queries.document_languages(spark, data_dir))
    assert {row[0]: row[1] for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in true_labels
    }
    assert all(
        predicted == true_labels[doc_id]
        for doc_id, held_out, predicted, _ in rows
        if held_out and true_labels[doc_id]
    )


def test_toxicity_model_generalizes_without_label_leakage(spark, dataset, monkeypatch):
    data_dir, connection = dataset
    original_train = queries.train_toxicity_model
    train_ids = set()

    def spy_train(docs, labels):
        train_ids.update(row.doc_id for row in labels.collect())
        return original_train(docs, labels)

    monkeypatch.setattr(queries, "train_toxicity_model", spy_train)
    true_labels = dict(connection.sql("SELECT doc_id, toxic FROM labels").fetchall())
    held_out = {
        row[0]: row[3]
        for row in collect_rows(queries.toxicity_scores(spark, data_dir))
        if row[1] and row[0] in true_labels
    }
    assert (
        held_out.keys()
        == true_labels.keys() - train_ids
        == {
            doc_id
            for doc_id in true_labels
            if zlib.crc32(str(doc_id).encode()) % 3 == 1
        }
    )
    assert any(held_out.values())
    assert sum(
        true_labels[doc_id] == predicted for doc_id, predicted in held_out.items()
    ) >= 0.9 * len(held_out)
