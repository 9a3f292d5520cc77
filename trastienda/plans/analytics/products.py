"""Product margins, rankings and market basket analysis, based on delivered orders only."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.functions.money import safe_ratio, sum_money
from trastienda.operators.baskets import Baskets
from trastienda.operators.ordered import ScanMeasures, scan_in_order
from trastienda.operators.selection import limit_per_key
from trastienda.plans.reports.sales import order_month, filter_by_status
from trastienda.runtime import materialize
from trastienda.schema import MONEY_SUM
from trastienda.sources.dataset import Shop

# A product gets the first class whose threshold exceeds the cumulative revenue share of higher-ranked products.
ABC_SHARES = {"A": "0.80", "B": "0.95"}


def delivered_lines(shop: Shop) -> DataFrame:
    """Return the lines of delivered orders, with ``fecha_pedido``."""
    return shop.lines.join(
        filter_by_status(shop.orders).select("pedido_id", "fecha_pedido"), "pedido_id"
    )


def supplier_margin(shop: Shop) -> DataFrame:
    """Return revenue, cost (at current unit cost), margin and loss-making line count per category and supplier."""
    return (
        delivered_lines(shop)
        .join(shop.products, "producto_id")
        .groupBy("categoria_id", "proveedor_id")
        .agg(
            F.expr("sum(cantidad) AS unidades"),
            sum_money("subtotal").alias("ingresos"),
            F.expr("CAST(sum(cantidad * costo) AS decimal(30,2)) AS costo_total"),
            F.expr(
                "CAST(sum(subtotal) - sum(cantidad * costo) AS decimal(30,2)) AS margen"
            ),
            safe_ratio(
                F.expr("sum(subtotal) - sum(cantidad * costo)"), F.sum("subtotal")
            ).alias("margin_rate"),
            F.expr("count_if(subtotal < cantidad * costo) AS loss_lines"),
        )
    )


def top_per_category(shop: Shop, n: int) -> DataFrame:
    """Return the top ``n`` products by revenue per month and category, with their revenue share."""
    products = shop.products.selectExpr(
        "producto_id", "categoria_id", "nombre AS producto"
    )
    sales = materialize(
        delivered_lines(shop)
        .groupBy(order_month(), "producto_id")
        .agg(
            F.expr("sum(cantidad) AS unidades"), sum_money("subtotal").alias("ingresos")
        )
        .join(products, "producto_id")
        .join(
            shop.categories.selectExpr("categoria_id", "nombre AS categoria"),
            "categoria_id",
        )
    )
    # Use an aggregate because a window sum would shuffle a whole category into a single task.
    totals = sales.groupBy("mes", "categoria").agg(
        F.expr("sum(ingresos) AS all_products")
    )
    return (
        limit_per_key(
            sales, ["mes", "categoria"], [F.desc("ingresos"), "producto_id"], n
        )
        .join(totals, ["mes", "categoria"])
        .withColumn(
            "revenue_share", safe_ratio(F.col("ingresos"), F.col("all_products"))
        )
        .select(
            "mes",
            "categoria",
            "posicion",
            "producto_id",
            "producto",
            "unidades",
            "ingresos",
            "revenue_share",
        )
    )


def abc_classes(shop: Shop) -> DataFrame:
    """Rank all products by revenue and classify them ``A`` to ``C`` by ``ABC_SHARES``, or ``D`` if revenue <= 0."""
    product_sales = (
        delivered_lines(shop)
        .groupBy("producto_id")
        .agg(
            sum_money("subtotal").alias("ingresos"),
            F.expr("max(fecha_pedido) AS last_sold"),
        )
    )
    catalogue = materialize(
        shop.products.join(product_sales, "producto_id", "left").selectExpr(
            "producto_id",
            "coalesce(ingresos, 0) AS ingresos",
            "last_sold",
            "-coalesce(ingresos, 0) AS best_first",
        )
    )
    measures = ScanMeasures(
        running={"posicion": "1", "cumulative": "ingresos"},
        totals={"earned": "greatest(ingresos, 0)"},
    )
    when_clauses = (
        f"WHEN cumulative - ingresos < {share} * earned THEN '{name}'"
        for name, share in ABC_SHARES.items()
    )
    return scan_in_order(
        catalogue, [], ["best_first", "producto_id"], measures
    ).selectExpr(
        "producto_id",
        "ingresos",
        "last_sold",
        "posicion",
        f"CAST(cumulative AS {MONEY_SUM}) AS cumulative",
        f"CASE WHEN ingresos <= 0 THEN 'D' {' '.join(when_clauses)} ELSE 'C' END AS abc_class",
    )


def delivered_baskets(shop: Shop) -> Baskets:
    """Build a basket of distinct products for each delivered order that has lines."""
    # Deduplicate before the join so that Spark can still split the skewed join partition of a very large order.
    items = shop.lines.selectExpr(
        "pedido_id AS basket", "producto_id AS item"
    ).distinct()
    return Baskets(
        items.join(
            filter_by_status(shop.orders).selectExpr("pedido_id AS basket"),
            "basket",
            "left_semi",
        )
    )


def frequent_pairs(baskets: Baskets, min_baskets: int) -> DataFrame:
    """Return product pairs in at least ``min_baskets`` baskets. ``lift`` > 1 indicates above-chance co-occurrence."""
    return baskets.frequent_pairs(min_baskets).selectExpr(
        "item_a AS producto_a",
        "item_b AS producto_b",
        "n_both",
        "n_a",
        "n_b",
        f"double(n_both) * {baskets.count} / (double(n_a) * n_b) AS lift",
    )


def frequent_itemsets(
    baskets: Baskets, min_support: Fraction, min_baskets: int
) -> DataFrame:
    """Return itemsets of two or more products that meet both the ``min_support`` and ``min_baskets`` thresholds."""
    return baskets.frequent_sets(
        max(min_baskets, math.ceil(min_support * baskets.count))
    ).selectExpr(
        "array_join(CAST(items AS array<string>), ',') AS product_set",
        "size(items) AS set_size",
        "n AS n_baskets",
        f"try_divide(n, {baskets.count}) AS support",
    )


def copurchase_rank(baskets: Baskets, iterations: int, damping: float) -> DataFrame:
    """Return the degree, total edge weight and PageRank of each connected product in the co-purchase graph."""
    return (
        baskets.page_rank(iterations, damping)
        .join(baskets.neighbour_counts(), "item")
        .selectExpr("item AS producto_id", "n_neighbours", "strength", "score")
    )
