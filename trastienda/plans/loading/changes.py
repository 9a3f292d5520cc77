"""Detect the updates that an insert-only load skips, and preserve them through upserts or status history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.functions.money import safe_ratio
from trastienda.operators.constraints import valid_rows
from trastienda.operators.joins import skew_join
from trastienda.operators.ordered import ScanMeasures, OrderedGroups
from trastienda.operators.selection import union_batches, first_per_key
from trastienda.plans.loading.verdicts import BatchValidation
from trastienda.plans.loading.warehouse import Warehouse
from trastienda.runtime import run_in_parallel, materialize_counted
from trastienda.schema import PRODUCTS, TableSpec
from trastienda.sources.dataset import Shop


def skipped_changes(table: TableSpec, batch: DataFrame, stored: Shop) -> DataFrame:
    """Return the duplicates that differ from the row retained for their primary key.

    Each row has the stored schema, plus ``changed_columns`` and the retained row as the struct ``kept``.
    ``kept.seq`` is null if the retained row was stored before this batch.
    """
    validation = BatchValidation(table, batch, stored)
    retained = union_batches(
        [validation.inserted, stored.table(table.name)]
    ).selectExpr(table.key, "struct(*) AS kept")
    diff_exprs = ", ".join(
        f"IF({name} <=> kept.{name}, NULL, '{name}')" for name in table.names[1:]
    )
    return (
        skew_join(validation.acceptable, retained, table.key, "inner")
        .selectExpr("*", f"concat_ws(',', {diff_exprs}) AS changed_columns")
        .filter("changed_columns <> ''")
    )


def outdated_prices(batch: DataFrame, products: DataFrame) -> DataFrame:
    """Return stored products whose price or cost differs from their latest valid version in the batch."""
    latest = first_per_key(valid_rows(batch, PRODUCTS), [PRODUCTS.key], [F.desc("seq")])
    return (
        latest.selectExpr(
            PRODUCTS.key, "seq", "precio AS new_precio", "costo AS new_costo"
        )
        .join(products, PRODUCTS.key)
        .filter("precio <> new_precio OR costo <> new_costo")
        .withColumn(
            "price_change", safe_ratio(F.expr("new_precio - precio"), F.col("precio"))
        )
        .select(
            PRODUCTS.key,
            "seq",
            "precio",
            "new_precio",
            "costo",
            "new_costo",
            "price_change",
        )
    )


def merge(warehouse: Warehouse, table: TableSpec, batch: DataFrame) -> DataFrame:
    """Upsert the latest acceptable version of each key, overwriting all columns of an existing row.

    Returns the merged table with each row's ``outcome``: ``inserted``, ``updated`` or ``unchanged``. Invalid rows
    are quarantined. Only changed rows are written, and the previous version stays readable until the write completes.
    """
    if len(table.unique_keys) > 1:
        raise ValueError(
            f"{table.name} has a second unique key, which a merge by primary key could break."
        )
    validation = BatchValidation(table, batch, warehouse)
    existing = warehouse.table(table.name)
    latest = first_per_key(validation.acceptable, [table.key], [F.desc("seq")])
    row_struct = f"struct({', '.join(table.names)})"
    changes, n_changes = materialize_counted(
        latest.join(
            existing.selectExpr(table.key, f"{row_struct} AS stored"), table.key, "left"
        )
        .filter(f"NOT stored <=> {row_struct}")
        .selectExpr(
            *table.names, "IF(stored IS NULL, 'inserted', 'updated') AS outcome"
        )
    )

    def write_changes() -> None:
        warehouse.create_if_absent([table])
        if n_changes:
            warehouse.storage[table.name].patch(changes, based_on=validation.version)

    run_in_parallel(
        warehouse.spark, [write_changes, lambda: warehouse.set_aside(validation)]
    )
    merged = warehouse.table(table.name)
    return merged.join(changes.select(table.key, "outcome"), table.key, "left").fillna(
        {"outcome": "unchanged"}
    )


def status_periods(batch: DataFrame) -> DataFrame:
    """Collapse each order's consecutive fetches with the same status into validity periods.

    A period lasts from its first fetch to the first fetch of the next period. To handle skew, an order that was
    polled millions of times is split across tasks.
    """
    fetches = batch.filter("pedido_id IS NOT NULL AND estado <> ''").select(
        "pedido_id", "extraido_en", "seq", "estado"
    )
    history = OrderedGroups(fetches, ["pedido_id"], ["extraido_en", "seq"])
    numbered_fetches = history.scan(
        fetches,
        ScanMeasures(
            running={"fetch_no": "1"},
            totals={"all_fetches": "1"},
            previous={"last_estado": "estado"},
        ),
    )
    periods = history.scan(
        numbered_fetches.filter("NOT estado <=> last_estado"),
        ScanMeasures(
            running={"period_no": "1"},
            following={"valid_to": "extraido_en", "next_fetch_no": "fetch_no"},
        ),
    )
    return periods.selectExpr(
        "pedido_id",
        "int(period_no) AS period_no",
        "estado",
        "extraido_en AS valid_from",
        "valid_to",
        "coalesce(next_fetch_no, all_fetches + 1) - fetch_no AS n_fetches",
    )
