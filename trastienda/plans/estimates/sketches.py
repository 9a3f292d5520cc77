"""Approximate distinct counts, quantiles and heavy hitters using mergeable sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.plans.reports.sales import (
    order_month,
    product_categories,
    filter_by_status,
)
from trastienda.runtime import materialize, shuffle_partitions
from trastienda.sources.dataset import Shop

# 2^14 HyperLogLog registers give a standard error of 0.8%, so a 5% error is six standard deviations.
HLL_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

_BLOCK_DAYS = 16


def _sketch(column: str, alias: str) -> Column:
    return F.hll_sketch_agg(column, HLL_BITS).alias(alias)


def monthly_reach(shop: Shop) -> DataFrame:
    """Count delivered order lines and build HLL sketches of their buyers and orders, by category and month."""
    return (
        shop.lines.join(filter_by_status(shop.orders), "pedido_id")
        .join(product_categories(shop), "producto_id")
        .groupBy("categoria", order_month())
        .agg(
            F.expr("count(*) AS n_lines"),
            _sketch("usuario_id", "buyers"),
            _sketch("pedido_id", "orders"),
        )
    )


def reach_by_period(monthly_sketches: DataFrame) -> DataFrame:
    """Roll up the sketches from :func:`monthly_reach` into monthly, yearly and all-time estimates."""
    periods_expr = "explode(array(date_format(mes, 'yyyy-MM'), date_format(mes, 'yyyy'), 'all')) AS periodo"
    return (
        monthly_sketches.selectExpr("*", periods_expr)
        .groupBy("categoria", "periodo")
        .agg(
            F.expr("sum(n_lines) AS n_lines"),
            F.expr("hll_sketch_estimate(hll_union_agg(buyers)) AS approx_clientes"),
            F.expr("hll_sketch_estimate(hll_union_agg(orders)) AS approx_pedidos"),
        )
    )


def active_customers(orders: DataFrame, spans: Sequence[int]) -> DataFrame:
    """For each order date, count orders and estimate distinct buyers over trailing windows of ``spans`` days.

    Orders are scanned once to build daily sketches, so the remaining cost depends only on the number of days.
    Sketches are also pre-aggregated into fixed blocks, so a long window merges whole blocks and a few days at each end.
    """
    daily_sketches = materialize(
        orders.groupBy(F.expr("unix_date(fecha_pedido) AS day")).agg(
            F.expr("count(*) AS total_pedidos"), _sketch("usuario_id", "buyers")
        )
    )
    block = f"day - pmod(day, {_BLOCK_DAYS})"
    day_and_block_sketches = (
        daily_sketches.selectExpr(
            f"stack(2, day, false, {block}, true) AS (day, is_block)", "buyers"
        )
        .groupBy("day", "is_block")
        .agg(F.expr("hll_union_agg(buyers) AS buyers"))
    )
    estimates = (
        F.expr(
            f"hll_sketch_estimate(hll_union_agg(buyers) FILTER (WHERE span = {span})) AS active_{span}"
        )
        for span in spans
    )
    return (
        daily_sketches.selectExpr(
            "date_from_unix_date(day) AS dia", "day AS last_day", "total_pedidos"
        )
        .repartition(shuffle_partitions(orders.sparkSession), "dia")
        .withColumn("span", F.explode(F.lit(list(spans))))
        .selectExpr("*", "explode(sequence(last_day - span + 1, last_day)) AS day")
        .selectExpr(
            "*",
            f"{block} > last_day - span AND {block} + {_BLOCK_DAYS - 1} <= last_day AS is_block",
        )
        .filter(f"NOT is_block OR day = {block}")
        .join(day_and_block_sketches, ["day", "is_block"])
        .groupBy("dia", "total_pedidos")
        .agg(*estimates)
    )


def ticket_quantiles(shop: Shop, percents: Sequence[int]) -> DataFrame:
    """Return the order count and approximate percentiles of order totals (e.g. ``p50``) by month and country."""
    quantiles = F.percentile_approx(
        "total", [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    return (
        shop.orders.join(shop.users, "usuario_id")
        .groupBy(order_month(), "pais")
        .agg(F.expr("count(*) AS total_pedidos"), quantiles.alias("quantiles"))
        .selectExpr(
            "* EXCEPT (quantiles)",
            *(f"quantiles[{i}] AS p{percent}" for i, percent in enumerate(percents)),
        )
    )


def best_sellers(lines: DataFrame, min_share: float) -> DataFrame:
    """Return the products that appear on at least ``min_share`` of the order lines with a non-null product ID.

    The first pass finds candidates using ``2 / min_share`` counters per task, with no false negatives. The second
    pass counts only those candidates, so the lines of all other products are never shuffled.
    """
    lines = lines.select("producto_id").filter("producto_id IS NOT NULL")
    candidates = lines.freqItems(["producto_id"], min_share / 2).first()[0]
    product_id = F.col("producto_id")
    return (
        lines.groupBy(
            F.when(product_id.isin(candidates), product_id).alias("producto_id")
        )
        .agg(F.expr("count(*) AS approx_lines"))
        .selectExpr(
            "collect_list(struct(producto_id, approx_lines)) AS counts",
            "sum(approx_lines) AS total_lines",
        )
        .selectExpr("inline(counts)", "total_lines")
        .filter(
            f"producto_id IS NOT NULL AND approx_lines >= {min_share} * total_lines"
        )
    )
