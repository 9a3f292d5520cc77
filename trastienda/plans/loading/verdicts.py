"""Batch validation: determine the load outcome of each row without writing to the warehouse.

A row's outcome is one of:

* ``invalid``: a value violates a column constraint;
* ``orphan``: a referenced parent row is not stored;
* ``duplicate``: a unique key conflicts with a stored row or a previously inserted row;
* ``inserted``: none of the above.

Outcomes are equivalent to processing the rows sequentially in ``seq`` order. A row that is not inserted never
conflicts with a later row, and stored rows are never updated.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.operators.constraints import (
    apply_defaults,
    check_rows,
    flag_parent_exists,
    stored_column_exprs,
    violations_expr,
)
from trastienda.operators.uniqueness import insert_ignore
from trastienda.runtime import Save, background, materialize
from trastienda.schema import TABLES, TableSpec
from trastienda.sources.dataset import DataFrameShop, Shop

_PARENT_TABLES = {key.parent for table in TABLES for key in table.foreign_keys}


class BatchValidation:
    """The result of validating one batch against the ``stored`` tables.

    Type casts, constraint checks and foreign key lookups run once, on construction, and are materialised with
    ``save``; everything else is derived from that result. ``save`` may be ``None`` if the batch is already cached.

    Attributes:
        version: The version of the stored table that the batch was validated against.
        rows: All rows after casting, with ``has_<column>`` for each foreign key and a ``fault`` column that is
            ``invalid``, ``orphan`` or null.
        acceptable: ``seq`` and the stored columns of the valid, non-orphan rows, before deduplication.
        inserted: The acceptable rows that remain after deduplication on the unique keys.
        rejected: The raw values of the failed rows, with ``outcome`` and all ``reasons``, such as ``total:type``.
    """

    def __init__(
        self,
        table: TableSpec,
        batch: DataFrame,
        stored: Shop,
        save: Save | None = materialize,
    ) -> None:
        self.table = table
        self.version = stored.version(table.name)
        self._stored = stored.table(table.name)
        parents = {
            column.parent: stored.table(column.parent) for column in table.foreign_keys
        }
        projected_df = apply_defaults(batch, table).selectExpr("seq", *table.names)
        flagged_df = flag_parent_exists(projected_df, table, parents, save)
        save = save or (lambda df: df)
        checked_df = save(self._with_faults(check_rows(flagged_df, table)))

        self.acceptable = checked_df.filter("fault IS NULL").selectExpr(
            "seq", *table.names
        )
        self.inserted = insert_ignore(
            self.acceptable, self._stored, table.unique_keys, save=save
        )
        if table.name in _PARENT_TABLES:
            # Materialise the inserted rows, since validating the child tables reads them again.
            self.inserted = save(self.inserted)
        self.rows = (
            self._with_repeats_excused(checked_df)
            if parents and not table.orphans_expected
            else checked_df
        )
        self.rejected = self.rows.filter("fault IS NOT NULL").selectExpr(
            "seq", "raw.*", "fault AS outcome", "reasons"
        )

    def outcomes(self) -> DataFrame:
        """Return ``rows`` with an ``outcome`` column."""
        inserted_df = self.inserted.selectExpr("seq", "'inserted' AS accepted")
        return self.rows.join(inserted_df, "seq", "left").selectExpr(
            "* EXCEPT (accepted)", "coalesce(fault, accepted, 'duplicate') AS outcome"
        )

    def keys_afterwards(self) -> DataFrame:
        """Return the table's primary keys after the batch is loaded."""
        return self._stored.select(self.table.key).union(
            self.inserted.select(self.table.key)
        )

    def _with_faults(self, checked_df: DataFrame) -> DataFrame:
        fk_columns = [column.name for column in self.table.foreign_keys]
        fk_checks = ", ".join(
            f"IF(has_{name}, NULL, '{name}:orphan')" for name in fk_columns
        )
        when_invalid = "WHEN broken <> '' THEN 'invalid'"
        when_orphan = "WHEN missing <> '' THEN 'orphan'"
        cases = (
            f"{when_orphan} {when_invalid}"
            if self.table.orphans_expected
            else f"{when_invalid} {when_orphan}"
        )
        return checked_df.selectExpr(
            "*",
            f"{violations_expr(self.table)} AS broken",
            f"concat_ws(',', {fk_checks or 'NULL'}) AS missing",
        ).selectExpr(
            "seq",
            *stored_column_exprs(self.table),
            *(f"has_{name}" for name in fk_columns),
            f"CASE {cases} END AS fault",
            "concat_ws(',', nullif(missing, ''), nullif(broken, '')) AS reasons",
            "IF(missing = '' AND broken = '', NULL, raw) AS raw",
        )

    def _with_repeats_excused(self, checked_df: DataFrame) -> DataFrame:
        """Reclassify orphans whose primary key already exists as duplicates, for tables that expect no orphans."""
        key = self.table.key
        existing_keys = self._stored.selectExpr(
            key, "true AS is_stored", "NULL AS taken_at"
        ).union(self.inserted.selectExpr(key, "false", "seq"))
        fault = F.expr(
            "IF(fault = 'orphan' AND (is_stored OR taken_at < seq), NULL, fault)"
        )
        return (
            checked_df.join(existing_keys, key, "left")
            .withColumn("fault", fault)
            .drop("is_stored", "taken_at")
        )


def validate_in_load_order(
    spark: SparkSession,
    batches: Mapping[str, DataFrame],
    stored: Shop,
    save: Save = materialize,
) -> Iterator[BatchValidation]:
    """Validate the batches, keyed by table name, and yield the results in load order as they complete.

    A foreign key is satisfied if its parent row was stored at the start or would be inserted. Each table waits only
    for its own parents, so independent tables run concurrently and the caller can commit one while the next runs.
    """
    tables = [table for table in TABLES if table.name in batches]
    required_tables = {
        *batches,
        *(key.parent for table in tables for key in table.foreign_keys),
    }
    snapshot = stored.snapshot(required_tables)
    futures: dict[str, Future[BatchValidation]] = {}

    def validate_table(table: TableSpec) -> BatchValidation:
        parents = [key.parent for key in table.foreign_keys if key.parent in batches]
        parent_keys = {
            name: futures[name].result().keys_afterwards() for name in parents
        }
        return BatchValidation(
            table,
            batches[table.name],
            DataFrameShop(parent_keys, otherwise=snapshot),
            save,
        )

    with background(spark) as submit:
        for table in tables:
            futures[table.name] = submit(validate_table, table)
        for future in futures.values():
            yield future.result()
