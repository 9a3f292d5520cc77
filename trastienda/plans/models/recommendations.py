"""Popularity-based product recommendations, boosted by each customer's category affinity.

A product's score is its buyer count times a boost of at least 1, based on its category's share of the user's products.
Within a category, and across the categories a user has never bought from, a more popular product always scores
higher. The top ``n`` unpurchased products are therefore near the top of a few popularity lists, each scanned to a
depth of ``n`` plus the user's purchases from that list. This gives the exact top ``n`` over the whole catalogue at a
cost that scales with the number of purchases, avoiding a cross join of users and products.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.operators.ordered import ScanMeasures, scan_in_order
from trastienda.operators.selection import limit_per_key
from trastienda.runtime import IntermediateTables, materialize
from trastienda.sources.dataset import Shop

# The maximum extra boost, for a user who buys from only one category, and the purchases needed to reach half of it.
AFFINITY_BOOST = 2.0
PRIOR_PURCHASES = 5

_OVERALL_LIST = "all"
_LIST_ENTRY_KEY = ["list", "place"]
_RANKS_PER_ROW = 10_000


def recommend(
    shop: Shop, cutoff: date, n: int, max_broadcast_rows: int = 100_000
) -> DataFrame:
    """Return the top ``n`` active, unpurchased products for each user with purchases before ``cutoff``.

    ``max_broadcast_rows`` caps the number of popularity list entries broadcast and does not affect the result.
    """
    with IntermediateTables() as temp:
        purchases = temp.save(
            shop.lines.join(
                shop.orders.filter(f"fecha_pedido < DATE'{cutoff}'"), "pedido_id"
            )
            .select("usuario_id", "producto_id")
            .distinct()
        )
        rankings = _popularity_lists(shop.products, purchases, temp)
        max_broadcast_rank = max_broadcast_rows // max(
            rankings.filter("place = 1").count(), 1
        )
        affinities = temp.save(
            purchases.join(shop.products, "producto_id", "left")
            .groupBy("usuario_id", "categoria_id")
            .agg(F.expr("count(*) AS n_bought"))
            .groupBy("usuario_id")
            .agg(
                F.expr("sum(n_bought) AS n_overall"),
                F.expr("collect_list(struct(categoria_id, n_bought)) AS tastes"),
            )
        )
        # At least n unpurchased products are as popular as the last overall entry scanned, so lower scores are pruned.
        last_ranks = affinities.selectExpr(
            "*", f"'{_OVERALL_LIST}' AS list", f"n_overall + {n} AS place"
        )
        users = _join_popularity_lists(
            last_ranks,
            rankings.selectExpr(*_LIST_ENTRY_KEY, "popularity AS floor"),
            max_broadcast_rank,
            "left",
        ).drop(*_LIST_ENTRY_KEY)
        candidates = (
            _join_popularity_lists(
                _candidate_ranks(users, n), rankings, max_broadcast_rank, "inner"
            )
            .withColumn("score", F.expr("popularity * boost"))
            .filter(
                "score >= coalesce(floor, 0) AND array_contains(read_elsewhere, categoria_id) IS NOT TRUE"
            )
            .join(purchases, ["usuario_id", "producto_id"], "left_anti")
        )
        top_products = limit_per_key(
            candidates, ["usuario_id"], [F.desc("score"), "producto_id"], n
        )
        return materialize(
            top_products.select("usuario_id", "posicion", "producto_id", "score")
        )


def _popularity_lists(
    products: DataFrame, purchases: DataFrame, temp: IntermediateTables
) -> DataFrame:
    """Compute each active product's popularity rank (``place``) in the overall ``list`` and in its category's."""
    entries = temp.save(
        products.filter("activo")
        .join(
            purchases.groupBy("producto_id").agg(F.expr("count(*) AS buyers")),
            "producto_id",
            "left",
        )
        .selectExpr(
            "producto_id", "categoria_id", "1 + coalesce(buyers, 0) AS popularity"
        )
        .selectExpr(
            "*",
            "-popularity AS best_first",
            f"explode(array('{_OVERALL_LIST}', string(categoria_id))) AS list",
        )
    )
    rank_measure = ScanMeasures(running={"place": "1"})
    return temp.save(
        scan_in_order(entries, ["list"], ["best_first", "producto_id"], rank_measure)
    )


def _join_popularity_lists(
    df: DataFrame, rankings: DataFrame, max_broadcast_rank: int, how: str
) -> DataFrame:
    """Join ``df`` to the popularity rankings on ``list`` and ``place``.

    The top ranks are hot keys that nearly every user looks up, so those up to ``max_broadcast_rank`` are broadcast to
    avoid a skewed shuffle. Deeper ranks are only looked up by the few users who bought about that many products.
    """
    is_hot_key = F.col("place") <= max_broadcast_rank
    hot_key_df = df.filter(is_hot_key).join(
        F.broadcast(rankings.filter(is_hot_key)), _LIST_ENTRY_KEY, how
    )
    return hot_key_df.union(
        df.filter(~is_hot_key).join(rankings.filter(~is_hot_key), _LIST_ENTRY_KEY, how)
    )


def _candidate_ranks(users: DataFrame, n: int) -> DataFrame:
    """Generate a row per user, ``list`` and ``place`` with its ``boost``, chunking long ranges to bound row size."""
    scan_ranges_expr = f"""array_append(
        transform(tastes, taste -> struct(
            string(taste.categoria_id) AS list,
            taste.n_bought + {n} AS depth,
            1 + {AFFINITY_BOOST}D * taste.n_bought / (n_overall + {PRIOR_PURCHASES}) AS boost
        )),
        struct('{_OVERALL_LIST}' AS list, n_overall + {n} AS depth, 1D AS boost)
    )"""
    return (
        users.selectExpr("*", f"inline({scan_ranges_expr})")
        .selectExpr(
            "*",
            f"IF(list = '{_OVERALL_LIST}', tastes.categoria_id, NULL) AS read_elsewhere",
            f"explode(sequence(1, depth, {_RANKS_PER_ROW})) AS start",
        )
        .selectExpr(
            "*",
            f"explode(sequence(start, least(depth, start + {_RANKS_PER_ROW - 1}))) AS place",
        )
    )
