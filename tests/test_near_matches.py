import random
from itertools import combinations

import pytest

from tests.support import assert_same_rows, make_df
from trastienda.operators.near_matches import one_edit_pairs


def edit_distance(left, right):
    if not left or not right:
        return len(left) + len(right)
    return min(
        edit_distance(left[1:], right) + 1,
        edit_distance(left, right[1:]) + 1,
        edit_distance(left[1:], right[1:]) + (left[0] != right[0]),
    )


@pytest.mark.parametrize("rows_per_tile", [2, 1000])
def test_one_edit_pairs_has_no_missing_or_duplicate_pairs(spark, rows_per_tile):
    rng = random.Random(1)
    texts = ["".join(rng.choices("añ😀", k=rng.randrange(5))) for _ in range(100)] + [
        "aa"
    ] * 30
    rows = [
        (row_id, rng.choice("xy"), text)
        for row_id, text in enumerate(rng.sample(texts, len(texts)))
    ]
    distances = (
        (a[0], b[0], a[1], edit_distance(a[2], b[2]))
        for a, b in combinations(rows, 2)
        if a[1] == b[1]
    )

    pairs = one_edit_pairs(
        make_df(spark, "id bigint, area string, text string", rows), rows_per_tile
    )
    assert_same_rows(pairs, [pair for pair in distances if pair[3] <= 1])
