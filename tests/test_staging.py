import csv
import random
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from tests.support import assert_same_rows, category, make_df, incoming, collect_rows
from trastienda.schema import CATEGORIES
from trastienda.sources.staging import CsvTable, Staging, round_trip_csv


def test_round_trip_preserves_text_except_empty_strings(spark, tmp_path):
    # Synthetic strings covering CSV edge cases.
    rng = random.Random(1)
    tokens = [*",\"\\\n\r\t #'\0é😀\ufeff\u2028", "\r\n", "NA", "null", "007", "7.0"]
    texts = [
        None,
        "x" * 200_000,
        *("".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(3000)),
    ]
    rows = [(seq, text, text) for seq, text in enumerate(texts)]
    staged_df = round_trip_csv(
        make_df(spark, "seq int, middle string, last string", rows),
        str(tmp_path),
        "texts",
    )
    assert_same_rows(
        staged_df, [(seq, text or None, text or None) for seq, text, _ in rows]
    )


def test_output_is_readable_by_standard_csv_reader(spark, tmp_path):
    round_trip_csv(
        make_df(spark, "seq int, notas string", [(1, ' a "b",\r\n\\')]),
        str(tmp_path),
        "notes",
    )
    [data_dir] = CsvTable(spark, str(tmp_path / "notes")).folders()
    with next(Path(data_dir).glob("*.csv")).open(newline="", encoding="utf-8") as file:
        assert list(csv.reader(file)) == [["seq", "notas"], ["1", ' a "b",\r\n\\']]


def test_restaging_overwrites_only_target_table(spark, tmp_path):
    staging = Staging(spark, str(tmp_path))
    (tmp_path / "notes.txt").write_text("keep me")
    for seq in (1, 2):
        staging.write(
            {
                CATEGORIES.name: make_df(
                    spark, "categorias_lote", [incoming(seq, category(5, "Hogar"))]
                )
            }
        )
    assert collect_rows(staging.read(CATEGORIES)) == [(2, "5", "Hogar", None, "True")]
    assert (tmp_path / "notes.txt").exists()


def test_header_schema_mismatch_raises(spark, tmp_path):
    round_trip_csv(
        make_df(spark, "a string, b string", [("1", "2")]), str(tmp_path), "swapped"
    )
    with pytest.raises(Py4JJavaError, match="header"):
        CsvTable(
            spark, str(tmp_path / "swapped"), "b string, a string"
        ).read().collect()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_single_external_csv_in_file_order(spark, tmp_path, line_end):
    records = ["nombre,orden,categoria_id", '"Mesa, ""y"" bar",9,7.0', "NA,1,3", ""]
    (tmp_path / "categorias.csv").write_bytes(line_end.join(records).encode())
    staged_df = Staging(spark, str(tmp_path)).read(CATEGORIES)
    assert collect_rows(staged_df.orderBy("seq").drop("seq")) == [
        ("7.0", 'Mesa, "y" bar'),
        ("3", "NA"),
    ]


def test_rerun_or_resume_leaves_single_copy_on_disk(spark, tmp_path):
    rows = [(1, ""), (1, ""), (2, "b")]
    for n_rows in (1, 3, 3):
        round_trip_csv(
            make_df(spark, "seq int, notas string", rows[:n_rows]),
            str(tmp_path),
            "notes",
        )
    assert_same_rows(
        spark.read.csv(f"{tmp_path}/notes/*/*.csv", header=True),
        [("1", None), ("1", None), ("2", "b")],
    )
