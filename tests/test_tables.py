import pytest
from pyspark.errors import PySparkException

from tests.support import assert_same_rows, make_df
from trastienda.operators.joins import BatchKeyFilter
from trastienda.sources.tables import (
    HistoryTable,
    KeyedTable,
    Table,
    WriteConflict,
    save_table,
)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "numbers"), "id bigint")


def test_new_table_is_empty_with_declared_schema(table):
    assert (table.version(), table.read().dtypes, table.read().count()) == (
        0,
        [("id", "bigint")],
        0,
    )


def test_labelled_write_is_idempotent(spark, table):
    table.append(spark.range(2), "batch-1")
    assert_same_rows(table.append(spark.range(5), "batch-1"), [(0,), (1,)])
    table.append(spark.range(1), "batch-2")
    assert_same_rows(table.read(), [(0,), (0,), (1,)])
    assert_same_rows(table.read(before="batch-2"), [(0,), (1,)])


def test_rejects_path_traversal_in_label(spark, table):
    with pytest.raises(ValueError, match="label"):
        table.append(spark.range(1), "../elsewhere")


def test_existing_snapshot_is_unchanged_by_replace(spark, table):
    table.append(spark.range(2))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 10 AS id"))
    assert_same_rows(table.read(), [(10,), (11,)])
    assert_same_rows(snapshot_df, [(0,), (1,)])


def test_failed_replace_leaves_table_unchanged(spark, table):
    table.append(spark.range(1))
    with pytest.raises(PySparkException, match="power cut"):
        table.replace(
            spark.range(8).selectExpr("IF(id = 7, raise_error('power cut'), id) AS id"),
            "batch-1",
        )
    assert table.last_label() == ""
    assert_same_rows(table.read(), [(0,)])


def test_uncommitted_files_are_not_visible(spark, table, tmp_path, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Table, "_claim")
        table.append(spark.range(3), "batch-1")
    assert any(tmp_path.glob("numbers/*/_SUCCESS"))
    assert table.read().isEmpty()
    table.append(spark.range(1), "batch-1")
    assert_same_rows(table.read(), [(0,)])


@pytest.mark.parametrize("compact_every", [2, 50])
def test_upsert_replaces_or_deletes_only_matching_keys(spark, tmp_path, compact_every):
    schema = "key int, value string"
    keyed_table = KeyedTable(spark, str(tmp_path), schema, ["key"], compact_every)
    keyed_table.upsert(make_df(spark, schema, [(1, "a"), (1, "b"), (2, "c"), (3, "d")]))
    keyed_table.upsert(
        make_df(spark, schema, [(1, "e"), (2, None)]), "second", removed="value IS NULL"
    )
    keyed_table.upsert(make_df(spark, schema, [(4, "f"), (4, "g")]))

    assert_same_rows(keyed_table.read(), [(1, "e"), (3, "d"), (4, "f"), (4, "g")])
    key_filter = BatchKeyFilter(make_df(spark, "key int", [(1,)]), "key")
    assert_same_rows(
        keyed_table.read(only=key_filter, before="second"), [(1, "a"), (1, "b")]
    )


def test_first_commit_wins_for_concurrent_writes(spark, table, tmp_path, monkeypatch):
    original_write_files = table._write_files

    def write_after_concurrent_commit(df, path):
        Table(spark, str(tmp_path / "numbers")).append(spark.range(1))
        original_write_files(df, path)

    with monkeypatch.context() as patch, pytest.raises(WriteConflict):
        patch.setattr(table, "_write_files", write_after_concurrent_commit)
        table.append(spark.range(5, 9))
    table.append(spark.range(1, 2), based_on=1)
    assert_same_rows(table.read(), [(0,), (1,)])


def test_patches_store_only_changed_rows_until_compaction(spark, tmp_path):
    schema = "id int, value string"
    table = Table(spark, str(tmp_path), schema, key="id")
    table.append(make_df(spark, schema, [(1, "a"), (2, "a"), (3, "a")]))
    table.patch(make_df(spark, schema, [(2, "b"), (4, "b")]))
    table.patch(make_df(spark, schema, [(2, "c")]))
    expected = [(1, "a"), (2, "c"), (3, "a"), (4, "b")]
    assert_same_rows(table.read(), expected)
    assert (
        spark.read.parquet(f"{tmp_path}/0*").count() == 6 and table.split_at(1) is None
    )

    with pytest.raises(ValueError, match="compact"):
        table.folders()
    table.compact()
    assert_same_rows(spark.read.parquet(*table.folders()), expected)


def test_compacted_history_preserves_prior_state_for_replayed_batch(spark, tmp_path):
    history_table = HistoryTable(
        spark, str(tmp_path), "id bigint", "id", compact_every=2
    )
    for batch_id in (1, 2, 2):
        history_table.append(spark.range(batch_id, batch_id + 1), f"batch-{batch_id}")
    assert len(history_table.folders()) == 1
    assert_same_rows(history_table.read(), [(1,), (2,)])
    assert_same_rows(history_table.read(before="batch-2"), [(1,)])


def test_repeated_save_leaves_single_copy_on_disk(spark, tmp_path):
    for _ in range(2):
        save_table(
            spark.range(2).selectExpr("id", "int(id) AS part"),
            str(tmp_path),
            "facts",
            partition_by="part",
        )
    [data_dir] = tmp_path.glob("facts/0*")
    assert_same_rows(spark.read.parquet(str(data_dir)), [(0, 0), (1, 1)])
    assert_same_rows(spark.read.parquet(f"{tmp_path}/facts"), [(0, 0), (1, 1)])
