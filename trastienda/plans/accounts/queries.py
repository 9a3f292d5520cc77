"""Account maintenance jobs. The source dataset is read-only; updated tables are written to ``output_dir``."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.operators.selection import union_batches
from trastienda.plans.accounts import erasure, merging
from trastienda.plans.analytics.identity import contact_groups
from trastienda.plans.extraction.fetched import CALLS, FetchedResponses
from trastienda.plans.reports.sales import order_totals
from trastienda.runtime import run_in_parallel, new_folder
from trastienda.schema import ORDERS, PROFILE_FIELDS, USERS
from trastienda.sources.dataset import BATCH_NAMES, Dataset
from trastienda.sources.tables import save_table


def merge_duplicate_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge duplicate accounts into each customer's oldest, reassign their orders and return one row per customer.

    Writes the merged users and orders, plus ``survivors``, which maps every stored id to its surviving id.
    Incoming accounts are used only to link stored accounts.
    """
    data = Dataset(spark, data_dir)
    output_dir = output_dir or new_folder(spark, "merged")
    contacts = union_batches(
        df.select(USERS.key, "email", "telefono")
        for df in (data.users, data.batch(USERS))
    )
    survivor_map = save_table(
        merging.survivors(data.users, contact_groups(contacts)), output_dir, "survivors"
    )
    merged_tables = {
        USERS.name: merging.merge_users(data.users, survivor_map),
        ORDERS.name: merging.reassign_orders(data.orders, survivor_map),
    }
    users, orders = _save_all(spark, merged_tables, output_dir)
    account_counts = (
        survivor_map.groupBy("survivor_id").count().toDF(USERS.key, "n_accounts")
    )
    return (
        users.drop("estado_cuenta")
        .join(account_counts, USERS.key)
        .join(order_totals(orders).drop("ultimo_pedido"), USERS.key, "left")
        .fillna(0, ["total_pedidos", "gasto_total"])
    )


def erase_inactive_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Erase inactive customers' PII from users, the user batch, calls and the log; report remaining data per user."""
    data = Dataset(spark, data_dir)
    output_dir = output_dir or new_folder(spark, "erased")
    is_inactive = F.col("estado_cuenta").eqNullSafe("Inactivo")
    erased_ids = data.users.filter(is_inactive).select(USERS.key)
    redacted_tables = {
        USERS.name: erasure.anonymize_users(data.users, erased_ids),
        CALLS: erasure.drop_erased_users(data.calls, erased_ids),
        BATCH_NAMES[USERS.name]: erasure.drop_erased_users(
            data.batch(USERS), erased_ids
        ),
        "respuestas_api": erasure.purge_response_log(data.responses, erased_ids),
    }
    users, calls, batch, log = _save_all(spark, redacted_tables, output_dir)
    remaining_records = {
        "n_calls": calls.select(USERS.key, "seq").distinct(),
        "n_batch_rows": batch,
        "n_log_records": FetchedResponses(log, [USERS.name]).users(),
    }
    report = users.select(USERS.key, *PROFILE_FIELDS, is_inactive.alias("erased"))
    for count_col, df in remaining_records.items():
        report = report.join(
            df.groupBy(USERS.key).count().toDF(USERS.key, count_col), USERS.key, "left"
        )
    return report.fillna(0, list(remaining_records))


def _save_all(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> list[DataFrame]:
    return run_in_parallel(
        spark,
        (partial(save_table, df, output_dir, name) for name, df in tables.items()),
    )
