"""JDBC sink for relational databases. The JDBC driver JAR must be on Spark's classpath."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from trastienda.runtime import hadoop_path, is_single_process, new_folder
from trastienda.schema import TABLES_BY_NAME, ColumnSpec, TableSpec
from trastienda.sources.dataset import Shop

logger = logging.getLogger(__name__)

URL_SETTING = "spark.trastienda.jdbc.url"
INSERT_ATTEMPTS = 3

_MIN_KEYS_PER_RANGE = 20_000
_DERBY_MAX_VARCHAR_LENGTH = 32_672


def create_table_sql(
    table: TableSpec, all_constraints: bool = False, is_derby: bool = False
) -> str:
    """Build DDL with the primary key, NOT NULL constraints and defaults, for PostgreSQL or, if ``is_derby``, Derby.

    ``all_constraints`` adds length limits and check, unique and foreign key constraints, for a database that has
    other writers.
    """

    def get_string_type(column: ColumnSpec) -> str:
        max_length = all_constraints and column.max_length
        if not is_derby:
            return f"VARCHAR({max_length})" if max_length else "TEXT"
        # Derby counts UTF-16 code units (up to two per character) and accepts Spark's null strings only as CLOBs.
        if column.required:
            return f"VARCHAR({2 * max_length if max_length else _DERBY_MAX_VARCHAR_LENGTH})"
        return f"CLOB({2 * max_length})" if max_length else "CLOB"

    def build_unique_constraint(column: ColumnSpec) -> str:
        if not is_derby:
            return f'UNIQUE ("{column.name}")'
        # Derby comparisons ignore trailing spaces, so enforce uniqueness on a generated column with a sentinel suffix.
        generated_clause = f"""GENERATED ALWAYS AS ("{column.name}" || '.')"""
        return f'"{column.name}_key" VARCHAR({2 * column.max_length + 1}) {generated_clause} NOT NULL UNIQUE'

    def build_column_ddl(column: ColumnSpec) -> str:
        parts = [
            f'"{column.name}"',
            get_string_type(column) if column.type == "string" else column.type.upper(),
            column.default and f"DEFAULT {column.default}",
            column.required and "NOT NULL",
            column.name == table.key and "PRIMARY KEY",
        ]
        if all_constraints:
            parts += [
                column.check and f'CHECK ("{column.name}" {column.check})',
                column.parent and f'REFERENCES {column.parent} ("{column.name}")',
            ]
        return " ".join(part for part in parts if part)

    unique_constraints = [
        build_unique_constraint(column)
        for column in table.columns
        if column.unique and all_constraints
    ]
    return f"CREATE TABLE {table.name} ({', '.join([*map(build_column_ddl, table.columns), *unique_constraints])})"


class Database(Shop):
    """A database identified by its JDBC URL, with connection ``properties`` such as ``user`` and ``password``.

    ``connections`` limits the number of concurrent connections per read or write.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ) -> None:
        self._spark = spark
        self._url = url
        self._connections = connections
        self._properties = dict(properties or {})
        self._is_derby = url.startswith("jdbc:derby:")

    @classmethod
    def from_session(cls, spark: SparkSession) -> Database:
        """Return the database configured by ``spark.trastienda.jdbc.url``.

        If the URL is unset in local mode, fall back to a new embedded Derby database for testing exports.
        This is not supported on a cluster, where each executor would open its own database.
        """
        if url := spark.conf.get(URL_SETTING, None):
            return cls(spark, url)
        if not is_single_process(spark):
            raise RuntimeError(
                f"Set {URL_SETTING} to a database that all executors can reach."
            )
        file_system, path = hadoop_path(spark, new_folder(spark, "database"))
        file_system.mkdirs(path)
        folder = path.toUri().getPath()
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.file", f"{folder}/derby.log"
        )
        return cls(spark, f"jdbc:derby:{folder}/shop;create=true", connections=1)

    def create_if_absent(self, table: TableSpec, all_constraints: bool = False) -> None:
        with self._connection() as connection:
            if not _table_exists(connection, table.name):
                connection.createStatement().executeUpdate(
                    create_table_sql(table, all_constraints, self._is_derby)
                )

    def replace_view(self, name: str, query: str) -> None:
        """Create or replace a view in a single transaction."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            statement = connection.createStatement()
            try:
                if self._is_derby and _table_exists(connection, name):
                    statement.executeUpdate(f"DROP VIEW {name}")
                statement.executeUpdate(
                    f"CREATE {'' if self._is_derby else 'OR REPLACE'} VIEW {name} AS {query}"
                )
                connection.commit()
            finally:
                connection.rollback()

    def table(self, name: str) -> DataFrame:
        return self.read(TABLES_BY_NAME[name])

    def read(self, table: TableSpec) -> DataFrame:
        """Read the table in parallel, partitioned by primary key range."""
        return self.select(table.name, split_like=table).select(table.names)

    def select(self, relation: str, split_like: TableSpec | None = None) -> DataFrame:
        """Read a table, view or aliased subquery, range-partitioned on the primary key of ``split_like`` if given."""
        properties = {"fetchsize": "10000", **self._properties}
        if self._is_derby:
            # Disable predicate pushdown: Derby ignores trailing spaces in comparisons and cannot compare CLOBs.
            properties["pushDownPredicate"] = "false"
        if not split_like:
            return self._spark.read.jdbc(self._url, relation, properties=properties)
        key = split_like.key
        with self._connection() as connection:
            statement = connection.createStatement()
            bounds = statement.executeQuery(
                f'SELECT MIN("{key}"), MAX("{key}") FROM {split_like.name}'
            )
            bounds.next()
            lower_bound = bounds.getLong(1)
            upper_bound = bounds.getLong(2)
        num_partitions = min(
            self._connections, 1 + (upper_bound - lower_bound) // _MIN_KEYS_PER_RANGE
        )
        return self._spark.read.jdbc(
            self._url,
            relation,
            key,
            lower_bound,
            upper_bound,
            num_partitions,
            properties=properties,
        )

    def insert_missing(self, table: TableSpec, df: DataFrame) -> None:
        """Insert the rows that do not conflict with an existing row on any unique key.

        Each task inserts its rows in one transaction. If an executor is lost just after committing, the retried
        task conflicts with its own rows and the write fails. The next attempt re-reads the existing keys and
        inserts only the rows that are still missing.
        """
        for attempt in range(1, INSERT_ATTEMPTS + 1):
            missing, existing = df, self.read(table)
            for key in table.unique_keys:
                missing = missing.join(existing.select(key), key, "left_anti")
            writer = (
                missing.select(table.names)
                .repartition(table.key)
                .sortWithinPartitions(table.key)
                .write
            )
            try:
                writer.options(batchsize=10_000, numPartitions=self._connections).jdbc(
                    self._url, table.name, "append", self._properties
                )
                return
            except Py4JJavaError:
                if attempt == INSERT_ATTEMPTS:
                    raise
                logger.warning(
                    "Inserting into %s failed on attempt %d; sending what is missing.",
                    table.name,
                    attempt,
                )

    @contextmanager
    def _connection(self) -> Iterator[Any]:
        java = self._spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self._url, properties)
        try:
            yield connection
        finally:
            connection.close()


def _table_exists(connection: Any, name: str) -> bool:
    metadata = connection.getMetaData()
    stored_name = name.upper() if metadata.storesUpperCaseIdentifiers() else name
    return metadata.getTables(None, connection.getSchema(), stored_name, None).next()
