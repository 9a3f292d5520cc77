import random

import pytest

from tests.support import make_df, collect_rows
from trastienda.operators.components import group_by_shared_values


def reference_components(edges):
    groups = []
    for value in {value for _, value in edges}:
        nodes = {node for node, node_value in edges if node_value == value}
        overlapping = [group for group in groups if group & nodes]
        groups = [group for group in groups if not group & nodes] + [
            nodes.union(*overlapping)
        ]
    return {frozenset(group) for group in groups if len(group) > 1}


@pytest.mark.parametrize(
    "edges_per_task", [0, 10_000], ids=["contraction only", "finished in one task"]
)
def test_finds_connected_components_with_long_chains_and_hot_keys(
    spark, edges_per_task
):
    rng = random.Random(1)
    chain_edges = [(node, value) for node in range(200) for value in (node, node + 1)]
    hot_key_edges = [(node, -1) for node in range(1000, 1300)]
    random_edges = [
        (rng.randrange(1290, 1500), rng.randrange(5000, 5300)) for _ in range(250)
    ]
    edges = chain_edges + hot_key_edges + random_edges + random_edges[:20]

    node_labels = collect_rows(
        group_by_shared_values(
            make_df(spark, "node bigint, value int", edges), edges_per_task
        )
    )
    groups = {
        label: frozenset(
            node for node, node_label in node_labels if node_label == label
        )
        for _, label in node_labels
    }
    assert set(groups.values()) == reference_components(edges)
    assert all(label in group for label, group in groups.items())
    assert len(node_labels) == sum(map(len, groups.values()))


def test_returns_no_groups_without_shared_values(spark):
    assert group_by_shared_values(
        make_df(spark, "node bigint, value int", [(1, 1), (1, 1), (2, 2)])
    ).isEmpty()
