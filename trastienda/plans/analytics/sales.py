"""Sales analytics by period, geography, customer demographic and branch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trastienda.functions.money import mean_money, safe_ratio, sum_money
from trastienda.operators.joins import join_group_aggregates
from trastienda.operators.ordered import ScanMeasures, OrderedGroups
from trastienda.plans.reports.sales import (
    category_sales,
    delivered_by_order_and_category,
    order_month,
    status_counts,
)
from trastienda.runtime import materialize
from trastienda.schema import MONEY_SUM
from trastienda.sources.dataset import Shop


def revenue_trend(shop: Shop) -> DataFrame:
    """Return gap-filled monthly delivered revenue per category, with prior-period comparisons and running totals.

    Window partitions stay small because they contain only one row per month.
    """
    sales = materialize(category_sales(shop).select("categoria", "mes", "ingresos"))
    months = sales.selectExpr("sequence(min(mes), max(mes), INTERVAL 1 MONTH)").scalar()
    calendar = sales.select("categoria").distinct().withColumn("months", months)
    window_spec = "PARTITION BY categoria ORDER BY mes"
    return (
        calendar.selectExpr("categoria", "explode(months) AS mes")
        .join(sales, ["categoria", "mes"], "left")
        .selectExpr("categoria", "mes", "coalesce(ingresos, 0) AS ingresos")
        .selectExpr(
            "*",
            f"lag(ingresos, 1) OVER ({window_spec}) AS previous_month",
            f"lag(ingresos, 12) OVER ({window_spec}) AS year_ago",
        )
        .withColumn(
            "growth",
            safe_ratio(F.expr("ingresos - previous_month"), F.col("previous_month")),
        )
        .selectExpr(
            "*",
            f"CAST(sum(ingresos) OVER ({window_spec} ROWS 2 PRECEDING) AS {MONEY_SUM}) AS trailing_3",
            f"CAST(sum(ingresos) OVER (PARTITION BY categoria, year(mes) ORDER BY mes) AS {MONEY_SUM}) AS year_to_date",
        )
    )


def by_geography(shop: Shop) -> DataFrame:
    """Roll up monthly buyers, orders and spend by ``ciudad``, ``pais`` and ``total``, across all order statuses.

    Each user has a single location, so distinct buyer counts are additive from city to country to grand total.
    """
    per_user = shop.orders.groupBy("usuario_id", order_month()).agg(
        F.expr("count(*) AS n_orders"), F.expr("sum(total) AS spend")
    )
    return (
        per_user.join(shop.users, "usuario_id")
        .groupingSets(
            [["mes", "pais", "ciudad"], ["mes", "pais"], ["mes"]],
            "mes",
            "pais",
            "ciudad",
        )
        .agg(
            F.expr(
                "CASE grouping_id() WHEN 0 THEN 'ciudad' WHEN 1 THEN 'pais' ELSE 'total' END AS nivel"
            ),
            F.expr("count(*) AS clientes"),
            F.expr("sum(n_orders) AS total_pedidos"),
            sum_money("spend").alias("gasto_total"),
        )
        .select(
            "mes", "nivel", "pais", "ciudad", "clientes", "total_pedidos", "gasto_total"
        )
    )


def by_demographic(shop: Shop) -> DataFrame:
    """Return delivered sales and revenue share per category within each gender and ten-year age band."""
    per_user = (
        delivered_by_order_and_category(shop)
        .groupBy("usuario_id", "categoria")
        .agg(F.expr("count(*) AS n_orders"), F.expr("sum(ingresos) AS ingresos"))
    )
    group_revenue = F.sum("ingresos").over(Window.partitionBy("genero", "age_band"))
    return (
        per_user.join(shop.users, "usuario_id")
        .groupBy("categoria", "genero", F.expr("edad - pmod(edad, 10) AS age_band"))
        .agg(
            F.expr("count(*) AS clientes"),
            F.expr("sum(n_orders) AS num_pedidos"),
            sum_money("ingresos").alias("ingresos"),
        )
        .withColumn("revenue_share", safe_ratio(F.col("ingresos"), group_revenue))
    )


def branch_scorecard(orders: DataFrame) -> DataFrame:
    """Return orders, cancellations, shipping cost, and mean and exact lower median order value per branch and month."""
    keys = ["sucursal_id", "mes"]
    orders = orders.select(
        "sucursal_id", order_month(), "estado", "costo_envio", "total"
    )
    metrics = orders.groupBy(*keys).agg(
        *status_counts(),
        sum_money("costo_envio").alias("envio_total"),
        mean_money(F.sum("total"), F.count("*")).alias("mean_ticket"),
    )
    # Pre-aggregate equal totals before sorting. High-volume branches are sorted in slices to limit skew.
    frequencies = orders.groupBy(*keys, "total").agg(F.expr("count(*) AS n"))
    medians = (
        OrderedGroups(orders, keys, ["total"])
        .scan(
            frequencies, ScanMeasures(running={"so_far": "n"}, totals={"overall": "n"})
        )
        .filter("(overall + 1) div 2 BETWEEN so_far - n + 1 AND so_far")
        .selectExpr(*keys, "total AS median_ticket")
    )
    return join_group_aggregates(metrics, medians, keys).selectExpr(
        *keys,
        "total_pedidos",
        "pedidos_entregados",
        "pedidos_cancelados",
        "pedidos_cancelados / total_pedidos AS cancel_rate",
        "envio_total",
        "mean_ticket",
        "median_ticket",
    )
