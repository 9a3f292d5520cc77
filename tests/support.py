"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trastienda.schema import TABLES, TableSpec
from trastienda.sources.dataset import (
    BATCH_NAMES,
    CALLS_SCHEMA,
    RESPONSES_SCHEMA,
    DataFrameShop,
    batch_schema,
)

SCHEMAS = {
    **{table.name: table.schema for table in TABLES},
    **{BATCH_NAMES[table.name]: batch_schema(table) for table in TABLES},
    "llamadas": CALLS_SCHEMA,
    "respuestas_api": RESPONSES_SCHEMA,
}


def timestamp_at(hours: float = 0, microseconds: int = 0) -> datetime:
    """Return the timestamp at the given offset from 2025-03-01 00:00 UTC."""
    return datetime(2025, 3, 1, tzinfo=timezone.utc) + timedelta(
        hours=hours, microseconds=microseconds
    )


# Factories for valid synthetic records. Keyword arguments override or add columns.


def category(categoria_id: int, nombre: str, **columns) -> dict:
    return {"categoria_id": categoria_id, "nombre": nombre, "activa": True} | columns


def product(producto_id: int, categoria_id: int, **columns) -> dict:
    defaults = {
        "nombre": "Cosa",
        "proveedor_id": 1,
        "precio": Decimal(2),
        "costo": Decimal(1),
        "activo": True,
    }
    return (
        {"producto_id": producto_id, "categoria_id": categoria_id} | defaults | columns
    )


def user(usuario_id: int | None, **columns) -> dict:
    defaults = {
        "nombre": "Ana",
        "apellido": "Ruiz",
        "email": f"u{usuario_id}@example.test",
        "estado_cuenta": "Activo",
    }
    return (
        {"usuario_id": usuario_id, "fecha_registro": date(2023, 1, 1)}
        | defaults
        | columns
    )


def order(
    pedido_id: int | None,
    usuario_id: int | None,
    order_date: str = "2024-01-05",
    amount: str = "10",
    **columns,
) -> dict:
    total, zero = Decimal(amount), Decimal(0)
    amounts = {
        "subtotal": total,
        "descuento": zero,
        "costo_envio": zero,
        "total": total,
    }
    defaults = {"fecha_pedido": date.fromisoformat(order_date), "estado": "Entregado"}
    return (
        {"pedido_id": pedido_id, "usuario_id": usuario_id}
        | defaults
        | amounts
        | columns
    )


def line(
    detalle_id: int | None,
    pedido_id: int | None,
    producto_id: int | None,
    amount: str = "10",
    **columns,
) -> dict:
    amounts = {
        "precio_unitario": abs(Decimal(amount)),
        "descuento_porcentaje": Decimal(0),
        "subtotal": Decimal(amount),
    }
    ids = {"detalle_id": detalle_id, "pedido_id": pedido_id, "producto_id": producto_id}
    return ids | {"cantidad": 1} | amounts | columns


def incoming(seq: int, record: Mapping, fetched: datetime | None = None) -> dict:
    """Wrap a record as a batch row. Its values are cast to strings when the table is built."""
    return {"seq": seq, **record, "extraido_en": fetched or timestamp_at()}


def call(
    usuario_id: int,
    seq: int,
    transcripcion: str | None = None,
    when: datetime | None = None,
) -> dict:
    return {
        "usuario_id": usuario_id,
        "seq": seq,
        "fecha_llamada": when,
        "transcripcion": transcripcion,
    }


def response(
    respuesta_id: int,
    recurso: str,
    clave: str | None,
    cuerpo: str | None,
    status: int | None = 200,
) -> dict:
    request = {
        "respuesta_id": respuesta_id,
        "recurso": recurso,
        "clave": clave,
        "solicitado_en": timestamp_at(),
    }
    return request | {"estado_http": status, "cuerpo": cuerpo}


def make_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table, casting values in string columns to ``str``. ``schema`` is a dataset table name or DDL."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    string_columns = {field.name for field in arrow_schema if field.type == pa.string()}
    row_dicts = (
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    )
    records = [
        {
            k: str(v) if k in string_columns and v is not None else v
            for k, v in row.items()
        }
        for row in row_dicts
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence] = ()
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_batch(
    spark: SparkSession, table: TableSpec, records: Iterable[Mapping]
) -> DataFrame:
    """Build a batch DataFrame for ``table``, assigning ``seq`` in input order."""
    return make_df(
        spark,
        BATCH_NAMES[table.name],
        [incoming(seq, record) for seq, record in enumerate(records)],
    )


def make_shop_tables(spark: SparkSession, **rows: Iterable[Mapping]) -> DataFrameShop:
    """Build the five stored tables. Omitted tables are empty."""
    return DataFrameShop(
        {
            table.name: make_df(spark, table.name, rows.get(table.name, ()))
            for table in TABLES
        }
    )


def write_dataset(
    output_dir: Path, rows: Mapping[str, Iterable[Mapping]], base: Path | None = None
) -> str:
    for name in SCHEMAS:
        table = make_arrow_table(name, rows.get(name, ()))
        if base:
            table = pa.concat_tables(
                [table, pq.read_table(base / f"{name}.parquet").cast(table.schema)]
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def connect_duckdb(
    data_dir: str | Path, **overrides: pa.Table
) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each dataset table."""
    connection = duckdb.connect()
    for name in SCHEMAS.keys() - overrides.keys():
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    for name, table in overrides.items():
        connection.register(name, table)
    return connection


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates. Only doubles are compared with a tolerance."""

    def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
        return sorted(
            rows,
            key=lambda row: [
                (0,) if v is None or isinstance(v, float) else (1, v) for v in row
            ],
        )

    def with_tolerance(row: tuple) -> tuple:
        return tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )

    actual_rows = sort_rows(collect_rows(actual))
    expected_rows = [with_tolerance(row) for row in sort_rows(expected)]
    mismatches = [
        (left, right)
        for left, right in zip(actual_rows, expected_rows)
        if left != right
    ]
    assert (
        len(actual_rows) == len(expected_rows) and not mismatches
    ), f"{len(actual_rows)} rows for {len(expected_rows)}: {mismatches[:2]}"


@contextmanager
def setting(spark: SparkSession, settings: Mapping[str, str]):
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
