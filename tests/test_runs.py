"""Check end-to-end runs against the manually chained SQL definitions of their steps."""

import pyarrow as pa
import pytest

from tests.support import make_arrow_table, assert_same_rows, connect_duckdb
from trastienda.definitions import sql_definition
from trastienda.plans.extraction.queries import extract_to_staging
from trastienda.schema import TABLES
from trastienda.sources.dataset import BATCH_NAMES


def run_sql_definition(name, data_dir, **overrides):
    return (
        connect_duckdb(data_dir, **overrides).sql(sql_definition(name)).to_arrow_table()
    )


def expected_tables_after_load(data_dir, **overrides):
    """Return the five stored tables, including the rows that loading the batches would insert."""
    connection = connect_duckdb(
        data_dir,
        outcomes=run_sql_definition("warehouse_outcomes", data_dir, **overrides),
        checked=run_sql_definition("checked_rows", data_dir, **overrides),
        **overrides,
    )
    tables = {}
    for table in TABLES:
        columns = ", ".join(
            f"CAST(left(cells['{column.name}'], {column.max_length or 10**9}) AS {column.type})"
            for column in table.columns
        )
        inserted_sql = f"checked JOIN outcomes USING (tabla, seq) WHERE tabla = '{table.name}' AND outcome = 'inserted'"
        tables[table.name] = connection.sql(
            f"FROM {table.name} UNION ALL SELECT {columns} FROM {inserted_sql}"
        ).to_arrow_table()
    return tables


def make_arrow_batch(name, records):
    sorted_records = sorted(
        records, key=lambda record: (record["respuesta_id"], record["posicion"])
    )
    return make_arrow_table(
        name,
        (
            {"seq": seq, "activa": r.get("activo"), **r}
            for seq, r in enumerate(sorted_records)
        ),
    )


@pytest.fixture(scope="module")
def fetched(odd_dir) -> dict[str, pa.Table]:
    """Return the response log's records and each user's first call as overrides for the dataset's batches and calls."""
    catalogue = run_sql_definition("ingest_catalog", odd_dir).to_pylist()
    first_calls_sql = f"""
        SELECT TRY_CAST(clave AS BIGINT) AS usuario_id, 0 AS seq, record ->> 'transcripcion' AS transcripcion
        FROM ({sql_definition("fetched_records")})
        WHERE posicion = 0 AND respuesta_id IN (
            SELECT min(respuesta_id) FROM ({sql_definition("judged_responses")})
            WHERE is_usable AND recurso = 'llamadas' GROUP BY clave
        )"""
    return {
        "categorias_lote": make_arrow_batch(
            "categorias_lote", (r for r in catalogue if r["recurso"] == "categorias")
        ),
        "productos_lote": make_arrow_batch(
            "productos_lote", (r for r in catalogue if r["recurso"] == "productos")
        ),
        "usuarios_lote": make_arrow_batch(
            "usuarios_lote",
            run_sql_definition("ingest_user_pages", odd_dir).to_pylist(),
        ),
        "pedidos_lote": make_arrow_batch(
            "pedidos_lote", run_sql_definition("ingest_orders", odd_dir).to_pylist()
        ),
        "detalle_lote": make_arrow_batch(
            "detalle_lote",
            run_sql_definition("ingest_order_lines", odd_dir).to_pylist(),
        ),
        "llamadas": connect_duckdb(odd_dir).sql(first_calls_sql).to_arrow_table(),
    }


def test_extraction_reports_row_counts_for_every_stage(spark, odd_dir, fetched):
    incomplete_users = run_sql_definition(
        "incomplete_users_first_call", odd_dir, **fetched
    )
    expected = {
        table.name: fetched[BATCH_NAMES[table.name]].num_rows for table in TABLES
    } | {
        "incomplete": incomplete_users.num_rows,
        "with_call": incomplete_users.num_rows
        - incomplete_users["call_seq"].null_count,
        "still_incomplete": run_sql_definition(
            "still_incomplete_users", odd_dir, **fetched
        ).num_rows,
    }
    assert_same_rows(extract_to_staging(spark, odd_dir), expected.items())
