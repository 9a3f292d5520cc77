"""Connected components of rows that are transitively linked by shared values.

The graph is reduced by randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020): every node merges into its lowest-priority neighbour, which removes a constant fraction of
the nodes in expectation. The number of iterations is therefore logarithmic in the graph's size, regardless of its
diameter. Once the edge count is small enough, union-find processes the remaining edges in a single task.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.operators.joins import skew_join
from trastienda.runtime import IntermediateTables, materialize

MAX_EDGES_PER_TASK = 250_000


def group_by_shared_values(
    node_values: DataFrame, edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Given ``(node, value)`` rows, return ``(node, label)`` for every node that shares a value with another.

    Each component is labelled with one of its nodes. Nodes that share a value are linked only to the smallest node
    with that value, so the edge count stays linear rather than quadratic even when millions share a value.
    """
    shared = (
        node_values.groupBy("value")
        .agg(F.expr("min(node) AS low"), F.expr("max(node) AS high"))
        .where("low < high")
    )
    edges = (
        skew_join(node_values, shared, "value", "inner")
        .where("low < node")
        .selectExpr("low", "node AS high")
    )
    with IntermediateTables() as intermediates:
        return connected_components(intermediates.save(edges), edges_per_task)


def connected_components(
    edges: DataFrame, edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, label)`` for each endpoint of the already materialized ``(low, high)`` edges.

    Each component is labelled with one of its nodes.
    """
    with IntermediateTables() as intermediates:
        label_maps, remaining_edges = [], edges
        for step in count():
            # The first iteration uses the node ID as priority, which merges all nodes sharing a value at once.
            label_maps.append(
                intermediates.save(
                    _lowest_neighbours(
                        remaining_edges, f"xxhash64(label, {step})" if step else "label"
                    )
                )
            )
            contracted, n_edges = intermediates.save_counted(
                _contract_edges(remaining_edges, label_maps[-1])
            )
            intermediates.release(remaining_edges)
            remaining_edges = contracted
            if n_edges <= edges_per_task:
                break

        labels = (
            _union_find_in_single_task(remaining_edges) if n_edges else label_maps.pop()
        )
        for label_map in reversed(label_maps):
            final_labels = labels.selectExpr("node AS label", "label AS final")
            labels = label_map.join(final_labels, "label", "left").selectExpr(
                "node", "coalesce(final, label) AS label"
            )
        return materialize(labels)


def _lowest_neighbours(edges: DataFrame, priority_sql: str) -> DataFrame:
    candidates = edges.selectExpr(
        "stack(4, low, low, low, high, high, low, high, high) AS (node, label)"
    )
    return candidates.groupBy("node").agg(
        F.expr(f"min_by(label, {priority_sql}) AS label")
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    return (
        edges.join(labels.selectExpr("node AS low", "label AS one"), "low")
        .join(labels.selectExpr("node AS high", "label AS other"), "high")
        .where("one <> other")
        .selectExpr("least(one, other) AS low", "greatest(one, other) AS high")
        .distinct()
    )


def _union_find_in_single_task(edges: DataFrame) -> DataFrame:
    def union_find(edges_pdf: pd.DataFrame) -> pd.DataFrame:
        endpoints, nodes = pd.factorize(
            pd.concat([edges_pdf["low"], edges_pdf["high"]])
        )
        endpoints = endpoints.reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root[root] != root).any():
                root = root[root]
        return pd.DataFrame({"node": nodes, "label": nodes[root]})

    return edges.groupBy().applyInPandas(union_find, edges.toDF("node", "label").schema)
