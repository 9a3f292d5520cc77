import random

import pytest

from tests.support import assert_same_rows, make_df
from trastienda.operators.uniqueness import insert_ignore

SCHEMA = "seq bigint, id bigint, email string"


def reference_insert_ignore(batch, existing_rows):
    table = list(existing_rows)
    for row in sorted(batch):
        if all(row[1] != other[1] and row[2] != other[2] for other in table):
            table.append(row)
    return table[len(existing_rows) :]


def run_insert_ignore(spark, batch, existing_rows, keys=("id", "email"), **options):
    return insert_ignore(
        make_df(spark, SCHEMA, batch),
        make_df(spark, SCHEMA, existing_rows),
        keys,
        **options,
    )


@pytest.mark.parametrize(
    ("stored", "batch", "expected"),
    [
        ("1a", "1b 2a 3c", "3c"),
        ("", "1a 2a 2b", "1a 2b"),
        ("", "1a 1b 2b", "1a 2b"),
        ("1a 2b", "1a 2b", ""),
    ],
)
def test_skipped_row_does_not_block_later_inserts(spark, stored, batch, expected):
    def parse_rows(text):
        return [
            (seq, int(token[0]), token[1]) for seq, token in enumerate(text.split())
        ]

    assert_same_rows(
        run_insert_ignore(spark, parse_rows(batch), parse_rows(stored)).drop("seq"),
        [row[1:] for row in parse_rows(expected)],
    )


@pytest.mark.parametrize(
    "claims_per_task",
    [70, 10_000],
    ids=["chains replayed in pieces", "rest replayed at once"],
)
def test_matches_sequential_inserts_with_conflict_chains_and_hot_keys(
    spark, claims_per_task
):
    rng = random.Random(1)
    chained_keys = [(1000 + (i + 1) // 2, f"chain{i // 2}") for i in range(161)]
    skewed_keys = [(rng.randrange(100, 400), "shared") for _ in range(200)]
    random_keys = [(rng.randrange(120), str(rng.randrange(120))) for _ in range(200)]
    batch = [
        (seq, *keys)
        for seq, keys in enumerate(
            chained_keys + rng.sample(skewed_keys + random_keys, 400)
        )
    ]
    existing_rows = [(0, 5, "6"), (0, 7, "8")]

    inserted_df = run_insert_ignore(
        spark,
        rng.sample(batch, len(batch)),
        existing_rows,
        claims_per_task=claims_per_task,
    )
    assert_same_rows(inserted_df, reference_insert_ignore(batch, existing_rows))


def test_single_key_keeps_earliest_new_row(spark):
    batch = [(3, 1, "late"), (2, 1, "early"), (1, 2, "stored")]
    assert_same_rows(
        run_insert_ignore(spark, batch, [(0, 2, "x")], keys=["id"]), [(2, 1, "early")]
    )
