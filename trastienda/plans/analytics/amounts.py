"""Reconciliation checks for order and line amounts. Arithmetic is exact, so even a one-cent mismatch is reported."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.functions.money import round_money
from trastienda.operators.joins import skew_join
from trastienda.plans.reports.sales import line_totals
from trastienda.schema import LINES, MONEY_SUM
from trastienda.sources.dataset import Shop


def find_unreconciled_orders(shop: Shop) -> DataFrame:
    """Return orders with no lines, a subtotal that differs from the sum of their lines, or a miscalculated total."""
    return (
        shop.orders.join(line_totals(shop.lines), "pedido_id", "left")
        .selectExpr(
            "pedido_id",
            "coalesce(n_lines, 0) AS n_lines",
            f"CAST(coalesce(lines_subtotal, 0) AS {MONEY_SUM}) AS lines_subtotal",
            f"CAST(subtotal - coalesce(lines_subtotal, 0) AS {MONEY_SUM}) AS subtotal_gap",
            f"CAST(total - (subtotal - descuento + costo_envio) AS {MONEY_SUM}) AS total_gap",
        )
        .filter("n_lines = 0 OR subtotal_gap <> 0 OR total_gap <> 0")
    )


def find_suspect_lines(lines: DataFrame) -> DataFrame:
    """Return lines whose subtotal does not match quantity, price and discount, or that duplicate a lower-id line."""
    dedup_cols = LINES.names[1:]
    duplicates = (
        lines.groupBy(*dedup_cols)
        .agg(F.expr("min(detalle_id) AS first_id"), F.expr("count(*) AS copies"))
        .filter("copies > 1")
    )
    expected = round_money(
        F.expr("cantidad * precio_unitario * (100 - descuento_porcentaje) * 0.01")
    )
    return (
        skew_join(lines, duplicates, dedup_cols)
        .withColumn("expected", expected.cast("decimal(30,2)"))
        .selectExpr(
            "detalle_id",
            "pedido_id",
            "subtotal",
            "expected",
            "CAST(subtotal - expected AS decimal(30,2)) AS gap",
            "nullif(first_id, detalle_id) AS repeat_of",
        )
        .filter("gap <> 0 OR repeat_of IS NOT NULL")
    )
