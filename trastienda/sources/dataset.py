"""Access to the shop's tables by name, with DataFrame-backed and Parquet-backed implementations."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from trastienda.runtime import exists, split_skewed_joins
from trastienda.schema import (
    CATEGORIES,
    LINES,
    ORDERS,
    PRODUCTS,
    TABLES,
    TABLES_BY_NAME,
    USERS,
    TableSpec,
)
from trastienda.sources.tables import Table

CALLS_SCHEMA = (
    "usuario_id bigint, seq int, fecha_llamada timestamp, transcripcion string"
)
RESPONSES_SCHEMA = (
    "respuesta_id bigint, recurso string, clave string, solicitado_en timestamp, "
    "estado_http int, duracion_ms int, cuerpo string"
)
RECORDED_SOURCE_SCHEMA = (
    "seq bigint, recurso string, clave string, estado_http int, cuerpo string"
)
BATCH_NAMES = {
    CATEGORIES.name: "categorias_lote",
    PRODUCTS.name: "productos_lote",
    USERS.name: "usuarios_lote",
    ORDERS.name: "pedidos_lote",
    LINES.name: "detalle_lote",
}


def batch_schema(table: TableSpec) -> str:
    """Return the DDL schema of a raw batch: arrival order ``seq``, keys as bigint and all other columns as string.

    Orders and order lines also include the extraction timestamp ``extraido_en``.
    """
    columns = [
        f"{column.name} {'bigint' if column.name == table.key or column.parent else 'string'}"
        for column in table.columns
    ]
    fetched_at = ["extraido_en timestamp"] if table in (ORDERS, LINES) else []
    return ", ".join(["seq bigint", *columns, *fetched_at])


class Shop(ABC):
    """Storage-independent read interface to the five shop tables, used by reports and analyses."""

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Return the current rows of the named table."""

    def version(self, name: str) -> int | None:
        """Return the current version of the named table, or None if it is unversioned."""
        return None

    def snapshot(self, names: Iterable[str]) -> DataFrameShop:
        """Return a snapshot of the named tables and their versions."""
        versions = {name: self.version(name) for name in names}
        return DataFrameShop(
            {name: self.table(name) for name in versions}, versions=versions
        )

    def tables(self) -> dict[str, DataFrame]:
        return {table.name: self.table(table.name) for table in TABLES}

    def register_tables(self) -> None:
        """Register a snapshot of each table as a temporary view of the same name, for use in ``spark.sql``."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)

    @property
    def categories(self) -> DataFrame:
        return self.table(CATEGORIES.name)

    @property
    def products(self) -> DataFrame:
        return self.table(PRODUCTS.name)

    @property
    def users(self) -> DataFrame:
        return self.table(USERS.name)

    @property
    def orders(self) -> DataFrame:
        return self.table(ORDERS.name)

    @property
    def lines(self) -> DataFrame:
        return self.table(LINES.name)


class DataFrameShop(Shop):
    """A shop backed by DataFrames keyed by table name. Missing tables fall back to ``otherwise``."""

    def __init__(
        self,
        frames: Mapping[str, DataFrame],
        otherwise: Shop | None = None,
        versions: Mapping[str, int | None] | None = None,
    ) -> None:
        self._frames = frames
        self._otherwise = otherwise
        self._versions = versions or {}

    def version(self, name: str) -> int | None:
        return (
            self._otherwise.version(name)
            if self._otherwise
            else self._versions.get(name)
        )

    def table(self, name: str) -> DataFrame:
        if name not in self._frames and self._otherwise:
            return self._otherwise.table(name)
        return self._frames[name]


class Dataset(Shop):
    """A folder with a ``<name>.parquet`` file or folder per table: stored tables, batches, calls and responses.

    Only the tables that a job reads need to exist. A warehouse folder can also be read as a dataset of its tables.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        split_skewed_joins(spark)

    def table(self, name: str) -> DataFrame:
        schema = TABLES_BY_NAME[name].schema
        if not exists(self._spark, f"{self._folder}/{name}.parquet"):
            versioned_table = Table(
                self._spark, f"{self._folder}/{name}", schema, TABLES_BY_NAME[name].key
            )
            if versioned_table.version():
                return versioned_table.read()
        return self._read(name, schema)

    def batch(self, table: TableSpec) -> DataFrame:
        """Return the raw batch to be loaded into ``table``."""
        return self._read(BATCH_NAMES[table.name], batch_schema(table))

    def batches(self) -> dict[str, DataFrame]:
        return {table.name: self.batch(table) for table in TABLES}

    @property
    def calls(self) -> DataFrame:
        """Support calls. Rows with the same ``usuario_id`` and ``seq`` are duplicates."""
        return self._read("llamadas", CALLS_SCHEMA)

    @property
    def responses(self) -> DataFrame:
        """The API response log. Rows with the same ``respuesta_id`` are duplicates."""
        return self._read("respuestas_api", RESPONSES_SCHEMA)

    @property
    def recorded_source(self) -> DataFrame:
        """Recorded API responses. ``seq`` orders the successive responses for each ``recurso`` and ``clave``."""
        return self._read("fuente_api", RECORDED_SOURCE_SCHEMA)

    def _read(self, name: str, schema: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(f"{self._folder}/{name}.parquet")
