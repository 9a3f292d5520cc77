"""Outlier detection for orders, relative to each customer's order history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.operators.joins import skew_join
from trastienda.plans.models.scaling import with_standard_scores
from trastienda.runtime import materialize
from trastienda.sources.dataset import Shop

# The measures to compare. asinh acts like a log transform but also accepts zero and negative values.
MEASURES = {
    "amount": "asinh(total)",
    "units": "asinh(coalesce(n_units, 0))",
    "lines": "asinh(coalesce(n_lines, 0))",
}

# Weight of the shop-wide prior, in orders. It smooths each customer's baseline so that short histories are usable.
PRIOR_ORDERS = 5


def unusual_orders(shop: Shop, threshold: float) -> DataFrame:
    """Return orders at least ``threshold`` standard deviations from their customer's baseline on any measure.

    ``reason`` names the measure that deviates most and ``deviation`` is its z-score, negative if below the baseline.
    The baseline is leave-one-out, so an outlier cannot mask itself.
    """
    counts = shop.lines.groupBy("pedido_id").agg(
        F.expr("count(*) AS n_lines"), F.expr("sum(cantidad) AS n_units")
    )
    output_columns = ["pedido_id", "usuario_id", "fecha_pedido", "total"]
    orders = materialize(
        shop.orders.select(output_columns).join(counts, "pedido_id", "left")
    )
    orders = with_standard_scores(orders, MEASURES)
    customer_stats = orders.groupBy("usuario_id").agg(
        F.expr("count(*) - 1 AS other_orders"),
        *(
            F.expr(
                f"struct(sum({name}) AS plain, sum({name} * {name}) AS squared) AS {name}_sums"
            )
            for name in MEASURES
        ),
    )
    deviations = ", ".join(
        f"struct(abs({_deviation_expr(name)}) AS size, {_deviation_expr(name)} AS deviation, '{name}' AS reason)"
        for name in MEASURES
    )
    return (
        skew_join(orders, customer_stats, "usuario_id")
        .withColumn("worst", F.expr(f"greatest({deviations})"))
        .filter(f"worst.size >= {threshold}")
        .select(*output_columns, "other_orders", "worst.reason", "worst.deviation")
    )


def _deviation_expr(measure: str) -> str:
    """Build SQL for a standardised measure's z-score against the customer's other orders and a unit-variance prior."""
    weight = f"(other_orders + {PRIOR_ORDERS})"
    mean = f"({measure}_sums.plain - {measure}) / {weight}"
    mean_square = (
        f"({measure}_sums.squared - {measure} * {measure} + {PRIOR_ORDERS}) / {weight}"
    )
    return f"({measure} - {mean}) / sqrt({mean_square} - pow({mean}, 2))"
