"""Load jobs over a dataset's batches. The dataset is read-only: loads target a warehouse initialised as a copy of it.

Loads are idempotent: rerunning with the same ``output_dir`` inserts nothing.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trastienda.operators.constraints import check_rows, list_violations
from trastienda.operators.selection import union_batches
from trastienda.plans.loading import changes, integrity, losses
from trastienda.plans.loading.verdicts import validate_in_load_order
from trastienda.runtime import run_in_parallel, materialize, new_folder
from trastienda.schema import (
    CATEGORIES,
    LINES,
    ORDERS,
    PRODUCTS,
    TABLES,
    USERS,
    TableSpec,
)
from trastienda.sources.database import Database
from trastienda.sources.dataset import Dataset
from trastienda.sources.staging import Staging
from trastienda.sources.tables import save_table


def coerce_batch_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a typed copy of each batch and return the orders with the number of failed casts per row."""
    dataset, output_dir = Dataset(spark, data_dir), output_dir or new_folder(
        spark, "typed"
    )

    def cast_and_save(table: TableSpec) -> DataFrame:
        typed_df = check_rows(dataset.batch(table), table)
        save_table(typed_df.selectExpr("seq", *table.names), output_dir, table.name)
        return typed_df

    orders = run_in_parallel(
        spark, (partial(cast_and_save, table) for table in TABLES)
    )[TABLES.index(ORDERS)]
    failed_casts_expr = " + ".join(
        f"int(violations.{name} <=> 'type')" for name in ORDERS.names
    )
    return orders.selectExpr(
        "seq", *ORDERS.names, f"{failed_casts_expr} AS n_unreadable"
    )


def validate_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every value in the five batches that violates a type, required, length or range constraint."""
    dataset = Dataset(spark, data_dir)
    return union_batches(
        list_violations(dataset.batch(table), table) for table in TABLES
    )


def load_rejections_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the full load and count, per rule, the rows rejected and those recoverable by fixing it alone."""
    dataset = Dataset(spark, data_dir)
    return losses.rejections_by_reason(
        validate_in_load_order(spark, dataset.batches(), dataset)
    )


def lost_sales_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the full load and report the valid lines and revenue dropped, by the first failing reference."""
    dataset = Dataset(spark, data_dir)
    validations = validate_in_load_order(spark, dataset.batches(), dataset)
    return losses.lost_sales_by_cause(
        {validation.table.name: validation for validation in validations}
    )


def foreign_key_discards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the orders and lines whose parent rows are in the same batch, and count the discarded rows."""
    dataset, output_dir = Dataset(spark, data_dir), output_dir or new_folder(
        spark, "kept"
    )
    batches = {
        table.name: dataset.batch(table) for table in (PRODUCTS, USERS, ORDERS, LINES)
    }

    def save_and_count(name: str, valid_df: DataFrame) -> DataFrame:
        return integrity.discard_counts(
            name, batches[name], save_table(valid_df, output_dir, name)
        )

    tables = integrity.drop_batch_orphans(batches).items()
    return union_batches(
        run_in_parallel(
            spark,
            (partial(save_and_count, name, valid_df) for name, valid_df in tables),
        )
    )


def audit_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows per foreign key, in both the stored tables and the pending batches."""
    dataset = Dataset(spark, data_dir)
    stored = dataset.tables()
    scopes = {
        "stored": integrity.orphan_audit(stored),
        "batch": integrity.orphan_audit(dataset.batches(), stored),
    }
    return union_batches(
        counts.selectExpr(f"'{scope}' AS scope", "*")
        for scope, counts in scopes.items()
    )


def skipped_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order updates that an insert-only load skips."""
    dataset = Dataset(spark, data_dir)
    return changes.skipped_changes(ORDERS, dataset.batch(ORDERS), dataset).selectExpr(
        "seq",
        "pedido_id",
        "kept.seq AS kept_seq",
        "changed_columns",
        "kept.estado AS kept_estado",
        "estado AS skipped_estado",
    )


def stale_product_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored products whose price or cost changed at the source, which an insert-only load never picks up."""
    dataset = Dataset(spark, data_dir)
    return changes.outdated_prices(dataset.batch(PRODUCTS), dataset.products)


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each order's status history from its successive extracts."""
    return changes.status_periods(Dataset(spark, data_dir).batch(ORDERS))
