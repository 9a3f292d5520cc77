"""Relational insert constraints implemented as DataFrame transformations, since Parquet does not enforce them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.functions.conversion import (
    to_text_sql,
    trim_to_length_sql,
    parse_cell_sql,
    violation,
)
from trastienda.operators.joins import find_broadcastable_missing_keys
from trastienda.runtime import Save
from trastienda.schema import ColumnSpec, TableSpec


def apply_defaults(batch: DataFrame, table: TableSpec) -> DataFrame:
    """Add missing columns with their default value, or null if they have none. Explicit nulls are preserved."""
    existing_columns = set(batch.columns)
    default_exprs = [
        f"CAST({column.default or 'NULL'} AS {column.type}) AS {column.name}"
        for column in table.columns
        if column.name not in existing_columns
    ]
    return batch.selectExpr("*", *default_exprs) if default_exprs else batch


def _cast_expr(column: ColumnSpec, source_type: str) -> str:
    already_typed = source_type == column.type != "string"
    return (
        column.name
        if already_typed
        else parse_cell_sql(to_text_sql(column.name, source_type), column)
    )


def check_rows(batch: DataFrame, table: TableSpec) -> DataFrame:
    """Cast the table's columns to their declared types and validate every value, without a shuffle.

    Other columns pass through. Two struct columns are added: ``raw`` holds the original values as strings, and
    ``violations`` has one field per column with the name of the violated constraint, or null if the value is valid.
    """
    dtypes = dict(batch.dtypes)
    raw_fields = ", ".join(
        f"{to_text_sql(name, dtypes[name])} AS {name}" for name in table.names
    )
    violation_fields = ", ".join(
        f"{violation(f'raw.{column.name}', column.name, column)} AS {column.name}"
        for column in table.columns
    )
    return batch.selectExpr(
        *(f"`{name}`" for name in dtypes if name not in table.names),
        *(
            f"{_cast_expr(column, dtypes[column.name])} AS {column.name}"
            for column in table.columns
        ),
        f"struct({raw_fields}) AS raw",
    ).selectExpr("*", f"struct({violation_fields}) AS violations")


def violations_expr(table: TableSpec) -> str:
    """Build SQL that lists violations in :func:`check_rows` output as comma-separated ``column:rule`` entries.

    The expression evaluates to an empty string for a valid row.
    """
    return "concat_ws(',', {})".format(
        ", ".join(f"'{name}:' || violations.{name}" for name in table.names)
    )


def stored_column_exprs(table: TableSpec) -> list[str]:
    """Build SQL expressions that convert valid rows from :func:`check_rows` to the table's stored representation."""
    return [
        f"{trim_to_length_sql(column.name, column)} AS {column.name}"
        for column in table.columns
    ]


def list_violations(batch: DataFrame, table: TableSpec) -> DataFrame:
    """Return a ``(tabla, seq, columna, violation)`` row per value failing a type, required, length or range check."""
    stack_args = ", ".join(f"'{name}', violations.{name}" for name in table.names)
    return (
        check_rows(batch, table)
        .selectExpr(
            f"'{table.name}' AS tabla",
            "seq",
            f"stack({len(table.names)}, {stack_args}) AS (columna, violation)",
        )
        .filter("violation IS NOT NULL")
    )


def valid_rows(batch: DataFrame, table: TableSpec) -> DataFrame:
    """Return the rows without violations in their stored representation, along with ``seq``."""
    # Filter with a generator: a predicate would be pushed down below the casts and evaluate each of them again.
    filter_expr = (
        f"explode(IF({violations_expr(table)} = '', array(true), NULL)) AS _valid"
    )
    return (
        check_rows(batch, table)
        .selectExpr("seq", *stored_column_exprs(table), filter_expr)
        .drop("_valid")
    )


def flag_parent_exists(
    batch: DataFrame,
    table: TableSpec,
    parents: Mapping[str, DataFrame],
    save: Save | None = None,
) -> DataFrame:
    """Add a ``has_<column>`` flag for each foreign key. ``parents`` maps parent table names to their stored rows.

    If ``save`` is given, orphan keys are computed first from the key columns alone. If there are few enough, they are
    broadcast, which avoids shuffling the batch regardless of table size. Otherwise the batch is joined to its parents.
    """
    dtypes, flagged = dict(batch.dtypes), batch
    for column in table.foreign_keys:
        key, parent = column.name, parents[column.parent]
        child_key = F.expr(_cast_expr(column, dtypes[key]))
        missing_keys = (
            find_broadcastable_missing_keys(
                batch.select(child_key.alias(key)), parent, key, save
            )
            if save
            else None
        )
        if missing_keys is None:
            lookup = parent.selectExpr(f"{key} AS _listed")
            exists_sql = "_listed IS NOT NULL"
        else:
            lookup = F.broadcast(missing_keys.toDF("_listed"))
            exists_sql = "_child IS NOT NULL AND _listed IS NULL"
        flagged = (
            flagged.withColumn("_child", child_key)
            .join(lookup, F.expr("_child = _listed"), "left")
            .selectExpr("* EXCEPT (_child, _listed)", f"{exists_sql} AS has_{key}")
        )
    return flagged
