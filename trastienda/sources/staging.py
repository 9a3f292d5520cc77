"""CSV staging between extraction and loading that preserves free text.

Files are UTF-8 with a header. Fields may be double-quoted, with embedded quotes escaped by doubling. Schemas are
declared, never inferred, so leading zeros and strings such as ``NA`` are preserved. The only lossy case is that
empty strings are read back as null.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trastienda.runtime import run_in_parallel, ensure_parallelism
from trastienda.schema import TABLES, TABLES_BY_NAME, TableSpec
from trastienda.sources.tables import Table

# Wide enough for a 64-bit response ID followed by ten digits for the record's position in that response.
SEQ_TYPE = "decimal(29,0)"

# Multiline CSV files are not splittable, so cap the file size to keep reads parallel.
RECORDS_PER_FILE = 1_000_000

_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "encoding": "UTF-8",
}


class CsvTable(Table):
    """A table stored as CSV files. Reads fail if a header or record does not match the schema."""

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return super()._as_stored(df).replace("", None)

    def _write_files(self, df: DataFrame, folder: str) -> None:
        df.write.options(
            **_DIALECT,
            lineSep="\n",
            emptyValue="",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            maxRecordsPerFile=RECORDS_PER_FILE,
        ).csv(folder)

    def _read_files(self, folders: list[str]) -> DataFrame:
        strict = {"enforceSchema": False, "mode": "FAILFAST"}
        return self._spark.read.load(
            folders,
            "csv",
            self._schema,
            **_DIALECT,
            **strict,
            lineSep="\n",
            multiLine=True,
        )


def round_trip_csv(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as CSV table ``name`` in ``folder``, replacing any previous version, and read it back."""
    return CsvTable(df.sparkSession, f"{folder}/{name}", df.schema).renew(df)


class Staging:
    """A staging folder with one CSV table per warehouse table: arrival order ``seq``, then the table's columns."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self.folder = spark, folder

    def write(self, batches: Mapping[str, DataFrame]) -> None:
        """Stage the batches, keyed by table name, overwriting any previously staged data for those tables."""
        writes = (
            partial(self._staged(TABLES_BY_NAME[name]).renew, batch)
            for name, batch in batches.items()
        )
        run_in_parallel(self._spark, writes)

    def read(self, table: TableSpec) -> DataFrame:
        """Read a staged table as strings, so that the load can distinguish unparseable values from empty ones.

        Falls back to a single ``<table>.csv`` file if the table was not staged by :meth:`write`.
        """
        staged_table = self._staged(table)
        return (
            staged_table.read()
            if staged_table.version()
            else self._read_single_file(table)
        )

    def batches(self) -> dict[str, DataFrame]:
        return {table.name: self.read(table) for table in TABLES}

    def _staged(self, table: TableSpec) -> CsvTable:
        return CsvTable(
            self._spark,
            f"{self.folder}/{table.name}",
            f"seq {SEQ_TYPE}, {table.text_schema}",
        )

    def _read_single_file(self, table: TableSpec) -> DataFrame:
        """Read an externally produced CSV file, matching columns by header and assigning ``seq`` in file order."""
        df = self._spark.read.options(**_DIALECT, multiLine=True).csv(
            f"{self.folder}/{table.name}.csv"
        )
        columns = [name for name in table.names if name in df.columns]
        return ensure_parallelism(
            df.selectExpr(
                f"CAST(monotonically_increasing_id() AS {SEQ_TYPE}) AS seq", *columns
            )
        )
