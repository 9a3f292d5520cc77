import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.support import assert_same_rows, make_df
from trastienda.operators.baskets import Baskets

_RNG = random.Random(1)
BASKET_CONTENTS = [
    *(
        {_RNG.randrange(-10, 10) * 13 for _ in range(_RNG.randint(1, 10))}
        for _ in range(90)
    ),
    set(range(-130, 130, 13)) | {2**62, 2**62 + 1},
    {999},
]


def count_itemsets(basket_contents, size):
    return Counter(
        items
        for basket in basket_contents
        for items in combinations(sorted(basket), size)
    )


def build_edges(basket_contents):
    edges = defaultdict(dict)
    for (src, dst), weight in count_itemsets(basket_contents, 2).items():
        edges[src][dst] = edges[dst][src] = weight
    return edges


def reference_pagerank(edges, iterations):
    weighted_degree = {item: sum(weights.values()) for item, weights in edges.items()}
    ranks = dict.fromkeys(edges, 1 / len(edges))
    for _ in range(iterations):
        ranks = {
            item: 0.15 / len(edges)
            + 0.85
            * sum(ranks[src] * w / weighted_degree[src] for src, w in weights.items())
            for item, weights in edges.items()
        }
    return [(item, weighted_degree[item], ranks[item]) for item in edges]


@pytest.fixture(scope="module", params=[3, 100], ids=["many large", "none large"])
def baskets(request, spark):
    rows = [
        (basket, item) for basket, items in enumerate(BASKET_CONTENTS) for item in items
    ]
    return Baskets(
        make_df(spark, "basket bigint, item bigint", rows), block_size=request.param
    )


@pytest.mark.parametrize("min_count", [1, 5])
def test_frequent_pairs(baskets, min_count):
    item_counts = count_itemsets(BASKET_CONTENTS, 1)
    expected = [
        (a, b, n, item_counts[a,], item_counts[b,])
        for (a, b), n in count_itemsets(BASKET_CONTENTS, 2).items()
        if n >= min_count
    ]
    assert_same_rows(baskets.frequent_pairs(min_count), expected)


def test_results_are_exact_for_baskets_with_billions_of_pairs(spark):
    unique_items_df = spark.range(300_000).selectExpr(
        "id % 6 AS basket", "id + 2 AS item"
    )
    shared_items_df = spark.range(12).selectExpr("id % 6", "id div 6")
    large_baskets = Baskets(unique_items_df.union(shared_items_df))
    assert_same_rows(large_baskets.frequent_pairs(5), [(0, 1, 6, 6, 6)])
    assert_same_rows(large_baskets.frequent_sets(5), [([0, 1], 6)])
    assert_same_rows(
        large_baskets.neighbour_counts().groupBy("n_neighbours").count(),
        [(300_001, 2), (50_001, 300_000)],
    )


def test_scales_to_hundreds_of_large_baskets_with_sparse_ids(spark):
    unique_items_df = spark.range(450_000).selectExpr(
        "id % 300 AS basket", "(id + 2) * 1000003 AS item"
    )
    shared_items_df = spark.range(10).selectExpr("id % 5", "id div 5")
    large_baskets = Baskets(unique_items_df.union(shared_items_df))
    assert_same_rows(large_baskets.frequent_pairs(5), [(0, 1, 5, 5, 5)])
    degree_counts_df = large_baskets.neighbour_counts().groupBy("n_neighbours").count()
    assert_same_rows(
        degree_counts_df, [(7501, 2), (1501, 5 * 1500), (1499, 295 * 1500)]
    )


def test_frequent_sets(baskets):
    expected = [
        (list(items), n)
        for size in range(2, 7)
        for items, n in count_itemsets(BASKET_CONTENTS, size).items()
        if n >= 4
    ]
    assert 3 < max(len(items) for items, _ in expected) < 6
    assert_same_rows(baskets.frequent_sets(4), expected)


def test_neighbour_counts(baskets):
    edges = build_edges(BASKET_CONTENTS)
    assert_same_rows(
        baskets.neighbour_counts(),
        [(item, len(edges[item])) for item in set().union(*BASKET_CONTENTS)],
    )


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_page_rank(baskets, monkeypatch, broadcast_limit):
    monkeypatch.setattr(
        "trastienda.operators.baskets.MAX_BROADCAST_KEYS", broadcast_limit
    )
    assert_same_rows(
        baskets.page_rank(3, 0.85), reference_pagerank(build_edges(BASKET_CONTENTS), 3)
    )
