import hashlib

import pytest

from tests.support import assert_same_rows, make_df, collect_rows
from trastienda.operators import joins
from trastienda.operators.completeness import fill_missing, null_profile
from trastienda.operators.joins import (
    BatchKeyFilter,
    count_orphans,
    filter_by_parents,
    join_group_aggregates,
)
from trastienda.operators.selection import (
    union_batches,
    limit_per_key,
    page_rows,
    sample_rows,
    stage_counts,
)


def test_limit_per_key_treats_null_as_a_key(spark):
    df = make_df(spark, "key int, seq int", [(1, 3), (1, 1), (1, 2), (None, 5)])
    assert_same_rows(
        limit_per_key(df, ["key"], ["seq"], 2), [(1, 1, 1), (1, 2, 2), (None, 5, 1)]
    )


def test_pagination_respects_sort_order(spark):
    assert collect_rows(
        page_rows(spark.range(10).repartition(3), ["id"], limit=3, offset=8)
    ) == [(8,), (9,)]


@pytest.mark.parametrize("partitions", [1, 7])
def test_sample_depends_only_on_seed_and_keys(spark, partitions):
    expected_keys = sorted(
        range(100), key=lambda key: hashlib.md5(f"s{key}".encode()).hexdigest()
    )[:5]
    assert_same_rows(
        sample_rows(spark.range(100).repartition(partitions), "id", 5, "s"),
        zip(expected_keys, range(1, 6)),
    )


def test_union_batches_keeps_duplicates_and_merges_schemas(spark):
    batches = [
        make_df(spark, "a int", [(1,), (1,)]),
        make_df(spark, "b int, a int", [(2, 3)]),
    ]
    assert_same_rows(union_batches(batches), [(1, None), (1, None), (3, 2)])


def test_empty_inputs_report_zero_counts(spark):
    assert_same_rows(
        stage_counts({"none": spark.range(0), "some": spark.range(2)}),
        [("none", 0), ("some", 2)],
    )
    assert_same_rows(null_profile(spark.range(0), ["id"]), [("id", 0, 0)])


def test_fill_missing_preserves_non_null_values_and_column_type(spark):
    df = make_df(spark, "edad string, heard int", [(None, 7), ("", 7), (None, None)])
    assert collect_rows(fill_missing(df, {"edad": "heard"}).select("edad")) == [
        ("7",),
        ("",),
        (None,),
    ]


def test_null_keys_are_orphans_and_duplicate_parents_count_once(spark):
    children = make_df(spark, "key int", zip([1, 1, 2, 2, None]))
    parents = make_df(spark, "key int", zip([1, 1, 3, None]))
    assert collect_rows(filter_by_parents(children, {"key": parents})) == [(1,), (1,)]
    assert collect_rows(count_orphans(children, parents, "key")) == [(5, 3, 1)]


def test_join_group_aggregates_is_null_safe(spark):
    df = make_df(spark, "key int", zip([None, 1]))
    aggregates = make_df(spark, "key int, n int", [(None, 9)])
    assert_same_rows(
        join_group_aggregates(df, aggregates, ["key"]), [(None, 9), (1, None)]
    )


@pytest.mark.parametrize("broadcast_limit", [0, 100])
@pytest.mark.parametrize("keys", [[3, 3, 7, None, 50], [None], []])
def test_batch_key_filter_selects_each_matching_row_once(
    spark, monkeypatch, broadcast_limit, keys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_limit)
    key_filter = BatchKeyFilter(make_df(spark, "id bigint", zip(keys)), "id")
    assert_same_rows(
        key_filter.select_from(spark.range(10)),
        [(key,) for key in range(10) if key in keys],
    )


def test_outlier_key_does_not_widen_scan_range(spark):
    keys = [-(2**63), 5, 10**18, 10**18 + 3, 2**63 - 1]
    key_filter = BatchKeyFilter(make_df(spark, "id bigint", zip(keys)), "id")
    assert key_filter.ranges == [
        (keys[0], keys[0]),
        (5, 5),
        (10**18, 10**18 + 3),
        (keys[-1], keys[-1]),
    ]
    assert_same_rows(
        key_filter.select_from(
            make_df(spark, "id bigint", zip([*keys, 6, 10**18 + 1]))
        ),
        zip(keys),
    )
