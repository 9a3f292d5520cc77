"""Customer behaviour analytics.

Orders can be heavily skewed towards one account, such as a point-of-sale account. Per-user windows therefore either
run over daily or monthly aggregates, whose size is bounded by the date range, or are computed in slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.functions.dates import month_bucket, utc_date
from trastienda.functions.money import safe_ratio, sum_money
from trastienda.operators.joins import BatchKeyFilter, skew_join, join_group_aggregates
from trastienda.operators.ordered import ScanMeasures, OrderedGroups, scan_in_order
from trastienda.operators.selection import union_batches, first_per_key, limit_per_key
from trastienda.plans.reports.sales import (
    customer_value,
    order_month,
    product_categories,
)
from trastienda.runtime import materialize
from trastienda.schema import MONEY_SUM
from trastienda.sources.dataset import Shop

# Maps each RFM score column to the SQL expression for its metric.
_RFM_METRICS = {
    "r_score": "unix_date(ultimo_pedido)",
    "f_score": "total_pedidos",
    "m_score": "gasto_total",
}


def top_by_country(shop: Shop, n: int) -> DataFrame:
    """Return the top ``n`` customers by spend per country, with their share of its spend and highest-spend category."""
    customers = materialize(
        customer_value(shop).select("usuario_id", "cliente", "pais", "gasto_total")
    )
    top_customers = materialize(
        limit_per_key(customers, ["pais"], [F.desc("gasto_total"), "usuario_id"], n)
    )
    country_totals = customers.groupBy("pais").agg(
        F.expr("sum(gasto_total) AS country_spend")
    )

    customer_orders = BatchKeyFilter(top_customers, "usuario_id").select_from(
        shop.orders.select("pedido_id", "usuario_id")
    )
    category_spend = (
        shop.lines.join(customer_orders, "pedido_id")
        .join(product_categories(shop), "producto_id")
        .groupBy("usuario_id", "categoria_id", F.expr("categoria AS main_categoria"))
        .agg(F.expr("sum(subtotal) AS spend"))
    )
    return (
        join_group_aggregates(top_customers, country_totals, ["pais"])
        .join(
            first_per_key(
                category_spend, ["usuario_id"], [F.desc("spend"), "categoria_id"]
            ),
            "usuario_id",
            "left",
        )
        .withColumn(
            "spend_share", safe_ratio(F.col("gasto_total"), F.col("country_spend"))
        )
        .select(
            "pais",
            "posicion",
            "usuario_id",
            "cliente",
            "gasto_total",
            "spend_share",
            "main_categoria",
        )
    )


def rfm_scores(shop: Shop, num_buckets: int) -> DataFrame:
    """Score recency, frequency and spend from 1 to ``num_buckets`` by the exact share of customers with lower values.

    The ranking is used only to find the lower bound of each bucket. Customers are then scored against these few
    thresholds, which avoids joining them back to their ranks.
    """
    customers = materialize(
        customer_value(shop).select(
            "usuario_id", "ultimo_pedido", "total_pedidos", "gasto_total"
        )
    )
    stack_args = ", ".join(
        f"'{score}', CAST({metric} AS decimal(22,2))"
        for score, metric in _RFM_METRICS.items()
    )
    metric_values = customers.selectExpr(
        f"stack({len(_RFM_METRICS)}, {stack_args}) AS (score, value)"
    )
    frequencies = metric_values.groupBy("score", "value").agg(F.expr("count(*) AS n"))
    thresholds = (
        OrderedGroups(metric_values, ["score"], ["value"])
        .scan(
            frequencies, ScanMeasures(running={"so_far": "n"}, totals={"overall": "n"})
        )
        .groupBy(
            "score", F.expr(f"1 + {num_buckets} * (so_far - n) div overall AS grade")
        )
        .agg(F.expr("min(value) AS lowest"))
        .collect()
    )

    def build_score_expr(score: str, metric: str) -> str:
        bucket_exprs = [
            f"IF({metric} >= {row.lowest}, {row.grade}, 1)"
            for row in thresholds
            if row.score == score
        ]
        return f"array_max(array({', '.join(['1', *bucket_exprs])})) AS {score}"

    return customers.selectExpr(
        "*",
        *(build_score_expr(score, metric) for score, metric in _RFM_METRICS.items()),
    )


def cohort_activity(shop: Shop) -> DataFrame:
    """Return active users, first-time buyers and spend by monthly sign-up cohort and months since sign-up."""
    users = shop.users.select(
        "usuario_id", month_bucket("fecha_registro").alias("cohort")
    )
    activity = (
        shop.orders.groupBy("usuario_id", order_month())
        .agg(F.expr("sum(total) AS spend"))
        .selectExpr("*", "mes = min(mes) OVER (PARTITION BY usuario_id) AS is_first")
        .join(users, "usuario_id")
        .groupBy("cohort", F.expr("int(months_between(mes, cohort)) AS month_offset"))
        .agg(
            F.expr("count(*) AS active_users"),
            F.expr("count_if(is_first) AS first_buyers"),
            sum_money("spend").alias("gasto_total"),
        )
    )
    return activity.join(
        users.groupBy("cohort").agg(F.expr("count(*) AS cohort_size")), "cohort"
    ).selectExpr(
        "cohort",
        "month_offset",
        "cohort_size",
        "active_users",
        "first_buyers",
        "gasto_total",
        "active_users / cohort_size AS active_rate",
    )


def order_sequence(orders: DataFrame) -> DataFrame:
    """Return each order's per-user sequence number, days since the previous order and cumulative spend."""
    orders = orders.select("pedido_id", "usuario_id", "fecha_pedido", "total")
    measures = ScanMeasures(
        running={"order_no": "1", "spend": "total"},
        previous={"previous_date": "fecha_pedido"},
    )
    return scan_in_order(
        orders, ["usuario_id"], ["fecha_pedido", "pedido_id"], measures
    ).selectExpr(
        "pedido_id",
        "usuario_id",
        "fecha_pedido",
        "order_no",
        "datediff(fecha_pedido, previous_date) AS days_since_previous",
        f"CAST(spend AS {MONEY_SUM}) AS running_spend",
    )


def coupon_metrics(orders: DataFrame, reorder_days: int) -> DataFrame:
    """Return each coupon's usage, cost, first-time buyers and how many of them reordered within ``reorder_days``."""
    usage = orders.groupBy("cupon_id").agg(
        F.expr("count(*) AS total_pedidos"),
        F.expr("count(DISTINCT usuario_id) AS clientes"),
        sum_money("descuento").alias("descuento_total"),
        sum_money("total").alias("gasto_total"),
    )
    order_days = orders.groupBy("usuario_id", "fecha_pedido").agg(
        F.expr("min_by(cupon_id, pedido_id) AS cupon_id")
    )
    acquisitions = (
        limit_per_key(order_days, ["usuario_id"], ["fecha_pedido"], 2)
        .groupBy("usuario_id")
        .agg(
            F.expr("min_by(cupon_id, fecha_pedido) AS cupon_id"),
            F.expr("datediff(max(fecha_pedido), min(fecha_pedido)) AS wait"),
        )
        .groupBy("cupon_id")
        .agg(
            F.expr("count(*) AS first_orders"),
            F.expr(f"count_if(wait BETWEEN 1 AND {reorder_days}) AS came_back"),
        )
    )
    return join_group_aggregates(usage, acquisitions, ["cupon_id"]).fillna(
        0, ["first_orders", "came_back"]
    )


def calls_with_latest_order(
    calls: DataFrame, orders: DataFrame, max_days: int
) -> DataFrame:
    """Match each call to the caller's latest order placed on the call's UTC date or up to ``max_days`` days earlier.

    This as-of join unions order dates and call dates, then forward-fills the latest order per user, so each call
    matches at most one order.
    """
    calls = calls.select(
        "usuario_id", "seq", utc_date("fecha_llamada").alias("day")
    ).distinct()
    order_events = orders.selectExpr(
        "usuario_id",
        "fecha_pedido AS day",
        "struct(fecha_pedido, pedido_id, estado) AS last",
    )
    matches = (
        union_batches([order_events, calls.filter("day IS NOT NULL")])
        .groupBy("usuario_id", "day")
        .agg(F.expr("max(last) AS last"), F.expr("count(seq) AS n_calls"))
        .withColumn(
            "last",
            F.expr(
                "max(last) OVER (PARTITION BY usuario_id ORDER BY day ROWS UNBOUNDED PRECEDING)"
            ),
        )
        .withColumn("days_after", F.expr("datediff(day, last.fecha_pedido)"))
        .filter(f"n_calls > 0 AND days_after <= {max_days}")
    )
    return skew_join(calls, matches, ["usuario_id", "day"]).selectExpr(
        "usuario_id",
        "seq",
        "day AS call_date",
        "last.pedido_id",
        "last.estado",
        "days_after",
    )
