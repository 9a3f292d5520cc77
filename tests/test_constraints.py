from datetime import date
from decimal import Decimal

import pytest

from tests.support import assert_same_rows, make_df, collect_rows
from trastienda.operators.constraints import apply_defaults, check_rows, valid_rows
from trastienda.schema import CATEGORIES, MONEY, ColumnSpec, TableSpec

TYPE_ERROR = (None, "type")

# For each column spec: raw input -> expected (cast value, violation).
CELL_CASES = {
    ColumnSpec("id", "bigint"): {
        "7.0": (7, None),
        " -2.9 ": (-2, None),
        "+" + "0" * 50 + "5": (5, None),
        "9223372036854775807.9": (2**63 - 1, None),
        "": (None, None),
        None: (None, None),
        **dict.fromkeys(
            ["9223372036854775808", "1e3", ".5", "5.", "7\n", "\t7", " ", "٣", "NaN"],
            TYPE_ERROR,
        ),
    },
    ColumnSpec("age", "int", check="BETWEEN 0 AND 120", rounded=True): {
        "34.5": (35, None),
        "-0.4": (0, None),
        "-0.5": (-1, "range"),
        "120." + "4" + "9" * 50: (120, None),
        "2147483647.5": TYPE_ERROR,
    },
    ColumnSpec("price", MONEY, required=True, check=">= 0"): {
        "1.005": (Decimal("1.01"), None),
        "-0.004": (Decimal("0.00"), None),
        "-0.005": (Decimal("-0.01"), "range"),
        "99999999.994": (Decimal("99999999.99"), None),
        "": (None, "required"),
        **dict.fromkeys(["99999999.995", "9" * 60, "12,50", "$4"], TYPE_ERROR),
    },
    ColumnSpec("flag", "boolean"): {
        **dict.fromkeys(["True", " TRUE ", "2", "-1.0", "9" * 60], (True, None)),
        **dict.fromkeys(["false", "0", "-0.9", "00.5"], (False, None)),
        **dict.fromkeys(["t", "yes"], TYPE_ERROR),
    },
    ColumnSpec("day", "date"): {
        " 2024-02-29 ": (date(2024, 2, 29), None),
        "0001-01-01": (date(1, 1, 1), None),
        **dict.fromkeys(
            ["2025-02-29", "2024", "2024-1-5", "2024-01-05 10:00", "0000-01-01"],
            TYPE_ERROR,
        ),
    },
    ColumnSpec("label", "string", required=True, max_length=2): {
        "😀😀   ": ("😀😀   ", None),
        "    ": ("    ", None),
        "NA": ("NA", None),
        " ab": (" ab", "length"),
        "ab\t": ("ab\t", "length"),
        "": (None, "required"),
    },
}


@pytest.mark.parametrize("column", CELL_CASES, ids=lambda column: column.name)
def test_values_are_cast_and_validated(spark, column):
    checked_df = check_rows(
        make_df(spark, f"{column.name} string", zip(CELL_CASES[column])),
        TableSpec("t", (column,)),
    )
    assert (
        dict(
            zip(
                CELL_CASES[column],
                collect_rows(checked_df.select(column.name, "violations.*")),
            )
        )
        == CELL_CASES[column]
    )


def test_doubles_are_cast_and_nan_becomes_null(spark):
    doubles_df = make_df(
        spark,
        "id double",
        [(12345678901.0,), (float("nan"),), (None,), (float("inf"),)],
    )
    checked_df = check_rows(doubles_df, TableSpec("t", (ColumnSpec("id", "bigint"),)))
    null_row = (None, None)
    assert collect_rows(checked_df.select("id", "violations.*")) == [
        (12345678901, None),
        null_row,
        null_row,
        TYPE_ERROR,
    ]


def test_defaults_fill_omitted_columns_but_not_nulls(spark):
    omitted_column_df = make_df(spark, "categoria_id bigint, nombre string", [(1, "a")])
    explicit_null_df = make_df(
        spark, "categoria_id bigint, nombre string, activa boolean", [(1, "a", None)]
    )
    assert collect_rows(
        apply_defaults(omitted_column_df, CATEGORIES).select(CATEGORIES.names)
    ) == [(1, "a", None, True)]
    assert collect_rows(
        apply_defaults(explicit_null_df, CATEGORIES).select(CATEGORIES.names)
    ) == [(1, "a", None, None)]


def test_valid_rows_truncates_only_spaces_beyond_max_length(spark):
    batch_df = make_df(
        spark,
        "categorias_lote",
        [(1, 1, "a" + " " * 200, " b ", "1"), (2, 2, "a" * 101, None, "1")],
    )
    assert_same_rows(
        valid_rows(batch_df, CATEGORIES), [(1, 1, "a" + " " * 99, " b ", True)]
    )
