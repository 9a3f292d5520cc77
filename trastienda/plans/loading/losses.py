"""Report rejected rows and their root causes, so that fixes can be prioritized by impact."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.functions.money import sum_money
from trastienda.operators.constraints import valid_rows
from trastienda.operators.joins import skew_join
from trastienda.operators.selection import union_batches, first_per_key
from trastienda.plans.loading.verdicts import BatchValidation
from trastienda.schema import LINES, ORDERS, PRODUCTS, USERS


def rejections_by_reason(validations: Iterable[BatchValidation]) -> DataFrame:
    """Count rejected rows by table, column and violated rule, and how many of them have no other violation."""
    reasons = union_batches(
        validation.rejected.selectExpr(
            f"'{validation.table.name}' AS tabla",
            "seq",
            "split(reasons, ',') AS reasons",
        )
        for validation in validations
    )
    return (
        reasons.selectExpr("*", "explode(reasons) AS reason")
        .groupBy(
            "tabla",
            F.expr("split_part(reason, ':', 1) AS columna"),
            F.expr("split_part(reason, ':', 2) AS rule"),
        )
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count_if(size(reasons) = 1) AS n_only_reason"),
            F.expr("min(seq) AS first_seq"),
        )
    )


def lost_sales_by_cause(validations: Mapping[str, BatchValidation]) -> DataFrame:
    """Return the count and revenue of otherwise valid order lines rejected as orphans, by root cause.

    Each line is counted once, using its first valid version, and only if no version of it is stored. A missing order
    takes precedence over a missing product. A parent with several versions uses the outcome of the first, and one
    that was never received is ``absent``. For users, ``duplicate`` means that another account has the same email.
    """
    line_validation = validations[LINES.name]
    orphans = first_per_key(
        valid_rows(line_validation.rejected, LINES), [LINES.key], ["seq"]
    )
    lost_lines = orphans.join(line_validation.keys_afterwards(), LINES.key, "left_anti")

    lost_lines = skew_join(
        lost_lines,
        _final_outcomes(validations[ORDERS.name], "order_fate", USERS.key),
        ORDERS.key,
    )
    lost_lines = skew_join(
        lost_lines, _final_outcomes(validations[USERS.name], "user_fate"), USERS.key
    )
    lost_lines = skew_join(
        lost_lines,
        _final_outcomes(validations[PRODUCTS.name], "product_fate"),
        PRODUCTS.key,
    )
    root_cause_expr = f"""CASE order_fate
        WHEN 'stored' THEN struct('{PRODUCTS.name}' AS tabla, product_fate AS fate)
        WHEN 'orphan' THEN struct('{USERS.name}' AS tabla, user_fate AS fate)
        ELSE struct('{ORDERS.name}' AS tabla, order_fate AS fate)
    END"""
    return (
        lost_lines.withColumn("origin", F.expr(root_cause_expr))
        .groupBy(
            F.expr("origin.tabla AS tabla"),
            F.expr("coalesce(origin.fate, 'absent') AS cause"),
        )
        .agg(F.expr("count(*) AS n_lines"), sum_money("subtotal").alias("ingresos"))
    )


def _final_outcomes(
    validation: BatchValidation, outcome_col: str, *extra_cols: str
) -> DataFrame:
    """Return each key's outcome: ``stored`` if it is in the table after the load, else that of its first version."""
    key = validation.table.key
    stored_keys = validation.keys_afterwards().selectExpr(
        key, f"'stored' AS {outcome_col}"
    )
    versions = validation.rows.selectExpr(
        key, "seq", *extra_cols, f"coalesce(fault, 'duplicate') AS {outcome_col}"
    )
    return first_per_key(
        union_batches([stored_keys, versions]), [key], [F.asc_nulls_first("seq")]
    ).drop("seq")
