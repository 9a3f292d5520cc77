"""Extraction jobs over a dataset's API response log.

Jobs that read the log write unusable responses to the ``failed_requests`` table and continue.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trastienda.operators.selection import union_batches, first_per_key, limit_per_key
from trastienda.plans.extraction.download import Download, fetch_by_key, response_log
from trastienda.plans.extraction.fetched import (
    ARRIVAL_SEQ_EXPR,
    CALLS,
    RESOURCES,
    FetchedResponses,
    field_drift,
)
from trastienda.plans.extraction.stage import extract
from trastienda.plans.extraction.subset import SubsetLimits, linked_subset
from trastienda.plans.profiles.users import incomplete
from trastienda.runtime import run_in_parallel, new_folder
from trastienda.schema import (
    CATEGORIES,
    LINES,
    ORDERS,
    PRODUCTS,
    TABLES,
    TABLES_BY_NAME,
    USERS,
)
from trastienda.sources.dataset import Dataset
from trastienda.sources.remote import LoggedSource, RecordedSource, Source
from trastienda.sources.responses import failures, read_records
from trastienda.sources.staging import Staging, round_trip_csv
from trastienda.sources.tables import save_table

_FAILED_REQUESTS_TABLE = "failed_requests"


def download_shop(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: Source | None = None,
) -> DataFrame:
    """Download all records into ``log``, stage five CSV tables and return the status of each required request.

    Pass an :class:`~trastienda.sources.remote.HttpSource` to call a live API (10-second timeout); the default is
    the dataset's recorded source. To exercise recovery, the download is stopped after two runs and resumed from
    its log. Requests that never succeed are written to ``unsettled_requests``.
    """
    output_dir = output_dir or new_folder(spark, "download")
    source = source or RecordedSource(Dataset(spark, data_dir).recorded_source)
    Download(spark, source, response_log(spark, f"{output_dir}/log")).run(max_runs=2)
    download = Download(spark, source, response_log(spark, f"{output_dir}/log"))
    download.run()

    requests = download.requests()
    report = partial(
        save_table,
        requests.filter("n_records IS NULL"),
        output_dir,
        "unsettled_requests",
    )
    run_in_parallel(
        spark,
        [
            partial(
                extract, download.responses(), Staging(spark, f"{output_dir}/staging")
            ),
            report,
        ],
    )
    return requests


def extract_to_staging(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the responses into five CSV staging tables and return the row count at each stage."""
    return extract(
        Dataset(spark, data_dir).responses,
        Staging(spark, output_dir or new_folder(spark, "staging")),
    )


def ingest_user_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return typed user records from all usable pages, each with its source response ID and position."""
    fetched = FetchedResponses(Dataset(spark, data_dir).responses, [USERS.name])
    save_table(
        fetched.failures(),
        output_dir or new_folder(spark, "users"),
        _FAILED_REQUESTS_TABLE,
    )
    return fetched.users()


def ingest_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage and return the orders of all fetched users."""
    fetched = FetchedResponses(
        Dataset(spark, data_dir).responses, [USERS.name, ORDERS.name]
    )
    orders = fetched.orders()
    _write_staging(spark, fetched, {ORDERS.name: orders}, output_dir)
    return orders


def ingest_order_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage and return the lines of all fetched users' orders."""
    fetched = FetchedResponses(
        Dataset(spark, data_dir).responses, [USERS.name, ORDERS.name, LINES.name]
    )
    lines = fetched.lines(fetched.orders())
    _write_staging(spark, fetched, {LINES.name: lines}, output_dir)
    return lines


def ingest_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the products and categories from all usable pages and return their union."""
    fetched = FetchedResponses(
        Dataset(spark, data_dir).responses, [PRODUCTS.name, CATEGORIES.name]
    )
    products, categories = (
        fetched.records(table, carry=["recurso", "clave"])
        for table in (PRODUCTS, CATEGORIES)
    )
    _write_staging(
        spark,
        fetched,
        {PRODUCTS.name: products, CATEGORIES.name: categories},
        output_dir,
    )
    lineage = ["respuesta_id", "posicion", "recurso", "clave"]
    return union_batches(
        [products, categories.withColumnRenamed("activa", "activo")]
    ).selectExpr(
        *lineage,
        "producto_id",
        "categoria_id",
        "nombre",
        "proveedor_id",
        "precio",
        "costo",
        "descripcion",
        "activo",
    )


def _write_staging(
    spark: SparkSession,
    fetched: FetchedResponses,
    records: Mapping[str, DataFrame],
    output_dir: str | None,
) -> None:
    staging = Staging(spark, output_dir or new_folder(spark, "staging"))
    batches = {
        name: df.selectExpr(f"{ARRIVAL_SEQ_EXPR} AS seq", "*")
        for name, df in records.items()
    }
    report_failures = partial(
        save_table, fetched.failures(), staging.folder, _FAILED_REQUESTS_TABLE
    )
    run_in_parallel(spark, [partial(staging.write, batches), report_failures])


def apply_column_defaults(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all five tables with column defaults applied to missing fields, and return the orders."""
    output_dir = output_dir or new_folder(spark, "defaults")
    fetched = FetchedResponses(
        Dataset(spark, data_dir).responses, TABLES_BY_NAME, defaults=True
    )
    write_tasks = (
        partial(save_table, fetched.records(table), output_dir, table.name)
        for table in TABLES
    )
    saved_tables = run_in_parallel(spark, write_tasks)
    return saved_tables[TABLES.index(ORDERS)].select(
        "respuesta_id",
        "posicion",
        "pedido_id",
        "descuento",
        "costo_envio",
        "total",
        "n_defaulted",
    )


def fetch_orders_by_user(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: Source | None = None,
) -> DataFrame:
    """Request each fetched user's orders once and return the outcome of each request.

    Pass an :class:`~trastienda.sources.remote.HttpSource` to call a live API (10-second timeout); by default the
    log is replayed. Fetched orders are written to ``pedidos`` and failed keys to ``failed_requests``.
    """
    log, output_dir = Dataset(spark, data_dir).responses, output_dir or new_folder(
        spark, "orders"
    )
    source = source or LoggedSource(log.filter(f"recurso = '{ORDERS.name}'"))
    responses = fetch_by_key(
        source, ORDERS.name, FetchedResponses(log, [USERS.name]).users(), USERS.key
    )
    outputs = {
        ORDERS.name: read_records(responses, ORDERS.columns, carry=["clave"]),
        _FAILED_REQUESTS_TABLE: failures(responses),
    }
    run_in_parallel(
        spark,
        (partial(save_table, df, output_dir, name) for name, df in outputs.items()),
    )
    return responses.selectExpr(
        USERS.key, "respuesta_id", "outcome", "n_records AS n_orders"
    )


def fetch_calls_and_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: Source | None = None,
) -> DataFrame:
    """Request calls once per fetched user with an incomplete profile, and lines once per fetched order.

    By default the log is replayed. Fetched records are written to ``llamadas`` and ``detalle_pedido``, and failed
    keys to ``failed_requests``. Returns the outcome of each request.
    """
    log, output_dir = Dataset(spark, data_dir).responses, output_dir or new_folder(
        spark, "children"
    )
    source, fetched = source or LoggedSource(log), FetchedResponses(
        log, [USERS.name, ORDERS.name]
    )

    def fetch_and_save(resource: str, parents: DataFrame, key: str) -> DataFrame:
        responses = fetch_by_key(source, resource, parents, key)
        save_table(
            read_records(responses, RESOURCES[resource], carry=["clave"]),
            output_dir,
            resource,
        )
        return responses.drop("data")

    specs = (
        (CALLS, incomplete(fetched.users()), USERS.key),
        (LINES.name, fetched.orders(), ORDERS.key),
    )
    responses = union_batches(
        run_in_parallel(spark, (partial(fetch_and_save, *spec) for spec in specs))
    )
    save_table(failures(responses), output_dir, _FAILED_REQUESTS_TABLE)
    return responses.select("recurso", "clave", "respuesta_id", "outcome", "n_records")


def refetch_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyed requests still needed to finish a partially failed or interrupted extraction."""
    fetched = FetchedResponses(
        Dataset(spark, data_dir).responses, [USERS.name, CALLS, ORDERS.name, LINES.name]
    )
    return fetched.open_requests().drop("needed_at")


def response_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in the raw API responses, before the declared schemas drop or null them."""
    return field_drift(Dataset(spark, data_dir).responses)


def stage_orders_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the incoming orders as CSV and read them back."""
    orders = Dataset(spark, data_dir).batch(ORDERS).drop("extraido_en")
    return round_trip_csv(
        orders, output_dir or new_folder(spark, "staging"), ORDERS.name
    )


def first_orders_per_user(
    spark: SparkSession, data_dir: str, orders_per_user: int = 2
) -> DataFrame:
    """Return each user's first ``orders_per_user`` incoming orders by arrival, deduplicated to the first version."""
    batch = (
        Dataset(spark, data_dir)
        .batch(ORDERS)
        .filter("usuario_id IS NOT NULL AND pedido_id IS NOT NULL")
    )
    orders = first_per_key(batch, ["usuario_id", "pedido_id"], ["seq"])
    return limit_per_key(orders, ["usuario_id"], ["seq"], orders_per_user).select(
        "usuario_id", "posicion", "seq", "pedido_id", "fecha_pedido", "estado", "total"
    )


def sample_linked_subset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limits: SubsetLimits | None = None,
) -> DataFrame:
    """Stage a deterministic sample of users with their orders and lines, and the first page of each catalogue.

    Returns the table, ID and rank of each sampled row.
    """
    staging = Staging(spark, output_dir or new_folder(spark, "sample"))
    subset = linked_subset(Dataset(spark, data_dir), limits or SubsetLimits())
    staging.write(
        {name: df.withColumnRenamed("posicion", "seq") for name, df in subset.items()}
    )
    return union_batches(
        staging.read(table).selectExpr(
            f"'{table.name}' AS tabla",
            f"bigint({table.key}) AS id",
            "int(seq) AS posicion",
        )
        for table in TABLES
    )
