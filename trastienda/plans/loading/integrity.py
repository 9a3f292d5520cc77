"""Referential integrity checks for stored tables and batches."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from trastienda.operators.joins import count_orphans, filter_by_parents
from trastienda.operators.selection import union_batches
from trastienda.schema import TABLES


def orphan_audit(
    tables: Mapping[str, DataFrame], *other_parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per foreign key (``edge``) with its counts and an ``ok`` flag that is true if it has no orphans.

    Parent rows are looked up in ``tables`` and in each of ``other_parents``.
    """
    audits = []
    for table in TABLES:
        for fk in table.foreign_keys:
            parents = union_batches(
                source[fk.parent].select(fk.name) for source in (tables, *other_parents)
            )
            counts = count_orphans(tables[table.name], parents, fk.name)
            audits.append(
                counts.selectExpr(
                    f"'{table.name}.{fk.name}' AS edge", "*", "n_orphans = 0 AS ok"
                )
            )
    return union_batches(audits)


def drop_batch_orphans(batches: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return the orders and lines whose parents are in the same batch. Dropping an order cascades to its lines."""
    filtered_batches = {}
    for table in (table for table in TABLES if table.orphans_expected):
        parents = {
            fk.name: filtered_batches.get(fk.parent, batches[fk.parent])
            for fk in table.foreign_keys
        }
        filtered_batches[table.name] = filter_by_parents(batches[table.name], parents)
    return filtered_batches


def discard_counts(
    table_name: str, input_df: DataFrame, filtered_df: DataFrame
) -> DataFrame:
    """Return a single-row summary of how many of a table's rows a filter kept and discarded."""
    flags = input_df.selectExpr("false AS is_kept").union(
        filtered_df.selectExpr("true")
    )
    return flags.selectExpr(
        f"'{table_name}' AS tabla",
        "count_if(NOT is_kept) AS batch_rows",
        "count_if(is_kept) AS n_kept",
        "count_if(NOT is_kept) - count_if(is_kept) AS n_discarded",
    )
