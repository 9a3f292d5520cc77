import random

import pytest

from tests.support import assert_same_rows, make_df, collect_rows
from trastienda.operators.ordered import ScanMeasures, OrderedGroups, scan_in_order

MEASURES = ScanMeasures(
    running={"so_far": "amount"},
    totals={"overall": "amount"},
    previous={"earlier": "tag"},
    following={"later": "tag"},
)


def make_skewed_df(spark, n):
    """Build a DataFrame where half the rows share one key and day. Keys, days and tags may be null."""
    rng = random.Random(n)
    key_days = [
        (7, 3) if i % 2 else (rng.choice([None, *range(30)]), rng.choice([None, 1, 5]))
        for i in range(n)
    ]
    rows = [
        (*key_day, i, rng.randint(-9, 9), rng.choice(["a", "b", None]))
        for i, key_day in enumerate(key_days)
    ]
    return make_df(
        spark, "key int, day int, id int, amount int, tag string", rng.sample(rows, n)
    )


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("n", [0, 3, 2000])
def test_scan_matches_native_window_functions(spark, keys, n):
    df = make_skewed_df(spark, n)
    partition_clause = "PARTITION BY key" if keys else ""
    expected = df.selectExpr(
        "*",
        f"sum(amount) OVER ({partition_clause} ORDER BY day, id)",
        f"sum(amount) OVER ({partition_clause})",
        f"lag(tag) OVER ({partition_clause} ORDER BY day, id)",
        f"lead(tag) OVER ({partition_clause} ORDER BY day, id)",
    )
    assert_same_rows(
        scan_in_order(df, keys, ["day", "id"], MEASURES), collect_rows(expected)
    )


def test_skewed_key_is_split_into_small_slices(spark):
    df = make_skewed_df(spark, 2000)
    scanned_df = OrderedGroups(df, ["key"], ["day", "id"]).scan(df, MEASURES)
    assert (
        max(
            row["count"]
            for row in scanned_df.groupBy("key", "_slice").count().collect()
        )
        < 200
    )
