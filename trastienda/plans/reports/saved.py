"""Materialized reports that are refreshed incrementally from newly loaded rows.

Each report write is labelled with the source table versions it reflects. A refresh processes only later commits, so
every row is counted exactly once regardless of how loads, replays, failures and refreshes interleave.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.functions.money import mean_money, sum_money
from trastienda.operators.joins import BatchKeyFilter
from trastienda.operators.selection import union_batches
from trastienda.plans.loading.warehouse import Warehouse
from trastienda.plans.reports.sales import (
    build_customer_report,
    order_month,
    order_totals,
    status_counts,
)
from trastienda.schema import LINES, MONEY, MONEY_SUM, ORDERS, TableSpec
from trastienda.sources.tables import KeyedTable, VersionSplit


class MaterializedReport(ABC):
    """A report stored under ``reports/<name>`` in the warehouse directory, with one row per ``key``."""

    name: str
    key: str
    schema: str
    sources: tuple[TableSpec, ...]

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self._table = KeyedTable(
            warehouse.spark,
            f"{warehouse.folder}/reports/{self.name}",
            self.schema,
            [self.key],
        )

    def refresh(self) -> None:
        """Refresh the report from the warehouse. A full refresh happens only on the first run and after a merge."""
        self.warehouse.create_if_absent(self.sources)
        tables = [self.warehouse.storage[source.name] for source in self.sources]
        last_label = self._table.last_label()
        current_label = "-".join(str(table.version()) for table in tables)
        if last_label == current_label:
            return
        splits = (
            [
                table.split_at(int(version))
                for table, version in zip(tables, last_label.split("-"))
            ]
            if last_label
            else None
        )
        if splits and all(splits):
            self._table.upsert(self._changed_rows(*splits), current_label)
        else:
            self._table.replace(self._all_rows(), current_label)

    def read(self) -> DataFrame:
        return self._table.read()

    @abstractmethod
    def _all_rows(self) -> DataFrame:
        """Compute the full report from the warehouse."""

    @abstractmethod
    def _changed_rows(self, *sources: VersionSplit) -> DataFrame:
        """Compute updated values for the report rows affected by new source rows."""


class MaterializedCustomerSummary(MaterializedReport):
    """The customer report, plus ``new_orders``: the number of orders added per user since the last full refresh."""

    name, key, sources = "customer_summary", "usuario_id", (ORDERS,)
    schema = (
        "usuario_id bigint, cliente string, pais string, ciudad string, genero string, total_pedidos bigint, "
        f"gasto_total {MONEY_SUM}, ticket_promedio {MONEY}, ultimo_pedido date, new_orders bigint"
    )

    def _all_rows(self) -> DataFrame:
        totals = order_totals(self.warehouse.orders).withColumn("new_orders", F.lit(0))
        return build_customer_report(totals, self.warehouse.users, "new_orders")

    def _changed_rows(self, orders: VersionSplit) -> DataFrame:
        user_filter = BatchKeyFilter(orders.new, "usuario_id")
        deltas = order_totals(orders.new).selectExpr("*", "total_pedidos AS new_orders")
        totals = (
            union_batches([deltas, self._table.read(only=user_filter)])
            .groupBy("usuario_id")
            .agg(
                F.expr("sum(total_pedidos) AS total_pedidos"),
                sum_money("gasto_total").alias("gasto_total"),
                F.expr("max(ultimo_pedido) AS ultimo_pedido"),
                F.expr("sum(new_orders) AS new_orders"),
            )
        )
        return build_customer_report(
            totals, user_filter.select_from(self.warehouse.users), "new_orders"
        )


class MaterializedMonthlyOrders(MaterializedReport):
    """The monthly report, plus ``new_lines``: the number of (order, line) pairs added since the last full refresh.

    Average order value is stored as a weighted sum and a count, so that every stored measure is additive.
    """

    name, key, sources = "monthly_orders", "mes", (ORDERS, LINES)
    schema = (
        "mes date, total_pedidos bigint, pedidos_entregados bigint, pedidos_cancelados bigint, "
        f"ingresos_brutos {MONEY_SUM}, ticket_sum decimal(24,2), n_pairs bigint, new_lines bigint"
    )

    def read(self) -> DataFrame:
        return self._table.read().select(
            "mes",
            "total_pedidos",
            "pedidos_entregados",
            "pedidos_cancelados",
            "ingresos_brutos",
            mean_money(F.col("ticket_sum"), F.col("n_pairs")).alias("ticket_promedio"),
            "new_lines",
        )

    def _all_rows(self) -> DataFrame:
        totals = _monthly_deltas(
            _with_is_new(self.warehouse.orders, new=True),
            _with_is_new(self.warehouse.lines, new=True),
        )
        return totals.withColumn("new_lines", F.lit(0))

    def _changed_rows(self, orders: VersionSplit, lines: VersionSplit) -> DataFrame:
        order_filter = BatchKeyFilter(
            orders.new.select("pedido_id").union(lines.new.select("pedido_id")),
            "pedido_id",
        )

        def select_affected_rows(split: VersionSplit) -> DataFrame:
            return _with_is_new(order_filter.select_from(split.old), new=False).union(
                _with_is_new(split.new, new=True)
            )

        deltas = _monthly_deltas(
            select_affected_rows(orders), select_affected_rows(lines)
        ).selectExpr("*", "n_pairs AS new_lines")
        return (
            union_batches(
                [
                    _with_is_new(deltas, new=True),
                    _with_is_new(self._table.read(), new=False),
                ]
            )
            .groupBy("mes")
            .agg(
                F.expr("bool_or(is_new) AS is_new"),
                *(F.expr(f"sum({name}) AS {name}") for name in deltas.columns[1:]),
            )
            .filter("is_new")
        )


def _with_is_new(df: DataFrame, new: bool) -> DataFrame:
    return df.withColumn("is_new", F.lit(new))


def _monthly_deltas(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute monthly deltas from the (order, line) pairs in which either side is new.

    An order is counted when it first joins to a line, which can be years later for an order loaded without lines.
    """
    line_totals = lines.groupBy("pedido_id").agg(
        F.expr("struct(count(*) AS n, sum(subtotal) AS amount) AS all_lines"),
        F.expr(
            "struct(count_if(is_new) AS n, sum(subtotal) FILTER (WHERE is_new) AS amount) AS added_lines"
        ),
    )
    return (
        orders.join(line_totals, "pedido_id")
        .withColumn("pairs", F.expr("IF(is_new, all_lines, added_lines)"))
        .groupBy(order_month())
        .agg(
            *status_counts("int(pairs.n = all_lines.n)"),
            sum_money("pairs.amount").alias("ingresos_brutos"),
            F.expr("sum(total * pairs.n) AS ticket_sum"),
            F.expr("sum(pairs.n) AS n_pairs"),
        )
    )
