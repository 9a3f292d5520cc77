"""Merge duplicate accounts into each customer's oldest account so that reports count each customer once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.operators.joins import skew_join
from trastienda.operators.selection import first_per_key
from trastienda.plans.profiles.users import clean
from trastienda.schema import ORDERS, USERS

_OPTIONAL_COLUMNS = [column.name for column in USERS.columns if not column.required]


def survivors(users: DataFrame, groups: DataFrame) -> DataFrame:
    """Map each ``usuario_id`` to the ``survivor_id`` of the customer's oldest account, breaking ties by lowest id.

    Accounts belong to the same customer if ``groups`` links them by contact details and they have the same
    non-empty cleaned first name. This avoids merging relatives who share a phone number.
    """
    match_keys = ["group_id", "nombre"]
    accounts = clean(users.select("usuario_id", "nombre", "fecha_registro")).join(
        groups, "usuario_id"
    )
    linked = accounts.filter("group_size > 1 AND nombre <> ''")
    oldest = first_per_key(linked, match_keys, ["fecha_registro", "usuario_id"])
    return skew_join(
        accounts, oldest.selectExpr(*match_keys, "usuario_id AS oldest_id"), match_keys
    ).selectExpr("usuario_id", "coalesce(oldest_id, usuario_id) AS survivor_id")


def merge_users(users: DataFrame, survivor_map: DataFrame) -> DataFrame:
    """Return the surviving accounts, filling each null from the oldest merged account with a non-null value."""
    fallback_values = (
        users.join(_non_survivors(survivor_map), "usuario_id")
        .groupBy(F.col("survivor_id").alias("heir"))
        .agg(
            *(
                F.expr(
                    f"min_by({name}, (fecha_registro, usuario_id)) FILTER (WHERE {name} IS NOT NULL) other_{name}"
                )
                for name in _OPTIONAL_COLUMNS
            )
        )
    )
    return (
        users.join(_non_survivors(survivor_map), "usuario_id", "left_anti")
        .join(
            fallback_values.withColumnRenamed("heir", "usuario_id"),
            "usuario_id",
            "left",
        )
        .withColumns(
            {name: F.coalesce(name, f"other_{name}") for name in _OPTIONAL_COLUMNS}
        )
        .select(USERS.names)
    )


def reassign_orders(orders: DataFrame, survivor_map: DataFrame) -> DataFrame:
    """Return all orders, reassigning those of merged accounts to the surviving account."""
    joined = orders.join(_non_survivors(survivor_map), "usuario_id", "left")
    return joined.withColumn(
        "usuario_id", F.coalesce("survivor_id", "usuario_id")
    ).select(ORDERS.names)


def _non_survivors(survivor_map: DataFrame) -> DataFrame:
    return survivor_map.filter("usuario_id <> survivor_id")
