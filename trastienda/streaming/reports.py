"""Incrementally maintained reports. Each micro-batch computes deltas and applies them to the stored report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.operators.constraints import valid_rows
from trastienda.operators.joins import BatchKeyFilter
from trastienda.operators.selection import union_batches, first_per_key
from trastienda.operators.uniqueness import insert_ignore
from trastienda.plans.reports.sales import (
    order_month,
    product_categories,
    status_counts,
    filter_by_status,
)
from trastienda.runtime import run_in_parallel
from trastienda.schema import LINES, MONEY, MONEY_SUM, ORDERS
from trastienda.sources.dataset import Shop
from trastienda.sources.tables import HistoryTable, Table
from trastienda.streaming.job import StreamJob


class MonthlyOrderStatus(StreamJob):
    """Maintains monthly order counts and amounts using each order's latest valid version (highest ``seq``).

    A newer version fully retracts the previous version's contribution, even if it was in a different month.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        version_type = f"struct<mes: date, estado: string, total: {MONEY}>"
        count_fields = (
            "total_pedidos bigint, pedidos_entregados bigint, pedidos_cancelados bigint"
        )
        versions_schema = f"pedido_id bigint, seq bigint, version {version_type}, replaced {version_type}"
        self._versions = HistoryTable(
            spark, f"{folder}/order_versions", versions_schema, ORDERS.key
        )
        self._report = Table(
            spark,
            f"{folder}/monthly_order_status",
            f"mes date, {count_fields}, importe_total {MONEY_SUM}",
        )

    def prepare(self, orders: DataFrame) -> DataFrame:
        version = F.struct(order_month(), "estado", "total").alias("version")
        return valid_rows(orders, ORDERS).select("pedido_id", "seq", version)

    def apply(self, batch: DataFrame, batch_label: str) -> None:
        history = BatchKeyFilter(batch, "pedido_id").select_from(
            self._versions.read(before=batch_label)
        )
        previous, latest = (
            first_per_key(df, ["pedido_id"], [F.desc("seq")]) for df in (history, batch)
        )
        previous = previous.selectExpr(
            "pedido_id", "seq AS counted_seq", "version AS replaced"
        )
        updates = latest.join(previous, "pedido_id", "left").filter(
            "counted_seq IS NULL OR seq > counted_seq"
        )
        deltas = (
            self._versions.append(updates, batch_label)
            .selectExpr("stack(2, 1, version, -1, replaced) AS (sign, version)")
            .filter("version IS NOT NULL")
            .select("sign", "version.*")
            .groupBy("mes")
            .agg(*status_counts("sign"), F.expr("sum(sign * total) AS importe_total"))
        )
        report = _apply_deltas(self._report.read(before=batch_label), deltas, ["mes"])
        self._report.replace(report.filter("total_pedidos > 0"), batch_label)

    def read(self) -> DataFrame:
        return self._report.read()


class CategorySales(StreamJob):
    """Keeps the category report from a stream of orders and one of lines, each in rising ``seq``.

    The first valid version of an order or line counts. Both are kept, so a line is counted whenever the later of
    the two arrives. ``shop`` supplies products and categories, which are looked up when a line arrives. Lines are
    kept sorted by order, and their ids apart in their own order, so that each lookup can skip most of its history.
    """

    def __init__(self, spark: SparkSession, folder: str, shop: Shop) -> None:
        super().__init__(spark, folder)
        lines_schema = f"detalle_id bigint, pedido_id bigint, categoria string, cantidad int, subtotal {MONEY}"
        report_schema = f"mes date, categoria string, num_pedidos bigint, unidades_vendidas bigint, ingresos {MONEY_SUM}"
        self._shop = shop
        self._orders = HistoryTable(
            spark,
            f"{folder}/seen_orders",
            "pedido_id bigint, mes date, estado string",
            ORDERS.key,
        )
        self._lines = HistoryTable(
            spark, f"{folder}/seen_lines", lines_schema, ORDERS.key
        )
        self._line_ids = HistoryTable(
            spark, f"{folder}/seen_line_ids", "detalle_id bigint", LINES.key
        )
        self._report = Table(spark, f"{folder}/sales_by_category", report_schema)

    def prepare(self, orders: DataFrame, lines: DataFrame) -> DataFrame:
        """Union valid orders and lines into one stream, where order rows have a null ``detalle_id``."""
        orders = valid_rows(orders, ORDERS).select(
            "seq", "pedido_id", order_month(), "estado"
        )
        lines = valid_rows(lines, LINES).select(
            "seq", "detalle_id", "pedido_id", "producto_id", "cantidad", "subtotal"
        )
        return union_batches([orders, lines])

    def apply(self, batch: DataFrame, batch_label: str) -> None:
        order_filter = BatchKeyFilter(batch, ORDERS.key)
        existing_orders = order_filter.select_from(
            self._orders.read(before=batch_label)
        ).persist()
        try:
            self._count(
                batch,
                existing_orders,
                order_filter.select_from(self._lines.read(before=batch_label)),
                batch_label,
            )
        finally:
            existing_orders.unpersist()

    def _count(
        self,
        batch: DataFrame,
        existing_orders: DataFrame,
        existing_lines: DataFrame,
        batch_label: str,
    ) -> None:
        def append_new_orders() -> DataFrame:
            to_insert = insert_ignore(
                batch.filter("detalle_id IS NULL"), existing_orders, [ORDERS.key]
            )
            return self._orders.append(to_insert, batch_label)

        def append_new_lines() -> DataFrame:
            existing_ids = BatchKeyFilter(batch, LINES.key).select_from(
                self._line_ids.read(before=batch_label)
            )
            to_insert = insert_ignore(
                batch.filter("detalle_id IS NOT NULL"), existing_ids, [LINES.key]
            )
            inserted = self._lines.append(
                to_insert.join(product_categories(self._shop), "producto_id", "left"),
                batch_label,
            )
            self._line_ids.append(inserted, batch_label)
            return inserted

        new_orders, new_lines = run_in_parallel(
            self.spark, [append_new_orders, append_new_lines]
        )
        orders, lines = (
            existing.selectExpr("*", "false AS is_new").union(
                new.selectExpr("*", "true")
            )
            for existing, new in (
                (existing_orders, new_orders),
                (existing_lines, new_lines),
            )
        )
        report = _apply_deltas(
            self._report.read(before=batch_label),
            _sales_deltas(orders, lines),
            ["mes", "categoria"],
        )
        self._report.replace(report, batch_label)

    def read(self) -> DataFrame:
        return self._report.read()


def _sales_deltas(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """What the pairs of delivered order and line in which either ``is_new`` add to the category report."""

    def aggregate_lines(condition: str) -> Column:
        filter_sql = f"FILTER (WHERE {condition})"
        return F.expr(
            f"struct(count(*) {filter_sql} AS n, sum(cantidad) {filter_sql} AS units, sum(subtotal) {filter_sql} AS amount)"
        )

    return (
        lines.filter("categoria IS NOT NULL")
        .groupBy("pedido_id", "categoria")
        .agg(
            aggregate_lines("true").alias("all_lines"),
            aggregate_lines("is_new").alias("new_lines"),
        )
        .join(filter_by_status(orders), "pedido_id")
        .withColumn("gained", F.expr("IF(is_new, all_lines, new_lines)"))
        .filter("gained.n > 0")
        .selectExpr(
            "mes",
            "categoria",
            "int(gained.n = all_lines.n) AS num_pedidos",
            "gained.units AS unidades_vendidas",
            "gained.amount AS ingresos",
        )
    )


def _apply_deltas(report: DataFrame, deltas: DataFrame, keys: list[str]) -> DataFrame:
    sum_exprs = (
        F.expr(f"sum({column}) AS {column}")
        for column in report.columns
        if column not in keys
    )
    return report.unionByName(deltas).groupBy(*keys).agg(*sum_exprs)
