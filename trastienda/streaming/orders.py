"""Streaming jobs that load incoming orders and track order lines with no matching order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.functions.dates import utc_hour
from trastienda.operators.joins import BatchKeyFilter, skew_join
from trastienda.operators.selection import union_batches
from trastienda.plans.loading.verdicts import BatchValidation
from trastienda.plans.loading.warehouse import Warehouse
from trastienda.runtime import run_in_parallel
from trastienda.schema import ORDERS, USERS
from trastienda.sources.dataset import DataFrameShop
from trastienda.sources.tables import HistoryTable, KeyedTable
from trastienda.streaming.job import StreamJob


class OrderLoading(StreamJob):
    """Loads orders into a warehouse as they arrive. Micro-batches must arrive in ascending ``seq`` order.

    Each batch is validated against the stored data, so a replay inserts nothing, regardless of its label.
    """

    def __init__(self, spark: SparkSession, folder: str, warehouse: Warehouse) -> None:
        super().__init__(spark, folder)
        self._warehouse = warehouse

    def prepare(self, orders: DataFrame) -> DataFrame:
        return orders.selectExpr("seq", *ORDERS.names)

    def apply(self, batch: DataFrame, label: str) -> None:
        snapshot = self._warehouse.snapshot([USERS.name, ORDERS.name])
        filtered = {
            table.name: BatchKeyFilter(batch, table.key).select_from(
                snapshot.table(table.name)
            )
            for table in (USERS, ORDERS)
        }
        # The micro-batch is already cached, so it does not need to be materialized.
        self._warehouse.commit(
            BatchValidation(
                ORDERS, batch, DataFrameShop(filtered, otherwise=snapshot), save=None
            )
        )

    def read(self) -> DataFrame:
        return self._warehouse.orders


class UnmatchedLines(StreamJob):
    """Tracks order lines whose order was not fetched within one hour before or after the line.

    An unmatched line is recorded immediately and removed if a matching fetch arrives later. An order's fetches are
    aggregated into hourly buckets with two timestamps, enough to match any line in that hour: the latest fetch in
    that hour or the previous one, and the earliest in that hour or the next. Each line therefore joins to at most
    one row, however often its order was fetched.
    """

    _LINE = ["seq", "detalle_id", "pedido_id", "extraido_en"]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        bounds_schema = (
            "pedido_id bigint, hour timestamp, latest timestamp, earliest timestamp"
        )
        lines_schema = (
            "seq bigint, detalle_id bigint, pedido_id bigint, extraido_en timestamp"
        )
        self._fetch_hours = HistoryTable(
            spark, f"{folder}/fetch_hours", bounds_schema, "pedido_id"
        )
        self._unmatched = KeyedTable(
            spark, f"{folder}/unmatched_lines", lines_schema, ["seq"]
        )

    def prepare(self, orders: DataFrame, lines: DataFrame) -> DataFrame:
        """Union order lines and order fetches into one stream, in which the fetches have a null ``seq``."""
        fetches = orders.filter("pedido_id IS NOT NULL").select(
            "pedido_id", "extraido_en"
        )
        return union_batches([lines.select(self._LINE), fetches])

    def apply(self, batch: DataFrame, label: str) -> None:
        event_hour = utc_hour("extraido_en")
        fetches = batch.filter("seq IS NULL").withColumn("own_hour", event_hour)
        new_bounds = _merge_hourly_bounds(
            fetches.selectExpr("*", "explode(array(-1, 0, 1)) AS shift").selectExpr(
                "pedido_id",
                "own_hour + shift * INTERVAL 1 HOUR AS hour",
                "IF(shift >= 0, extraido_en, NULL) AS latest",
                "IF(shift <= 0, extraido_en, NULL) AS earliest",
            )
        )
        order_filter = BatchKeyFilter(batch, "pedido_id")
        bounds = _merge_hourly_bounds(
            order_filter.select_from(self._fetch_hours.read(before=label)).union(
                new_bounds
            )
        )

        prev_unmatched = self._unmatched.read(order_filter, before=label).selectExpr(
            *self._LINE, "true AS is_listed"
        )
        lines = prev_unmatched.union(
            batch.filter("seq IS NOT NULL").selectExpr(*self._LINE, "false")
        )
        is_matched = "(latest >= extraido_en - INTERVAL 1 HOUR OR earliest <= extraido_en + INTERVAL 1 HOUR) IS TRUE"
        joined_df = skew_join(
            lines.withColumn("hour", event_hour), bounds, ["pedido_id", "hour"]
        )
        run_in_parallel(
            self.spark,
            [
                lambda: self._unmatched.upsert(
                    joined_df.filter(f"is_listed = ({is_matched})"),
                    label,
                    removed="is_listed",
                ),
                lambda: self._fetch_hours.append(new_bounds, label),
            ],
        )

    def read(self) -> DataFrame:
        return self._unmatched.read()


def _merge_hourly_bounds(df: DataFrame) -> DataFrame:
    return df.groupBy("pedido_id", "hour").agg(
        F.expr("max(latest) AS latest"), F.expr("min(earliest) AS earliest")
    )
