"""Read records from an API response log and identify pending requests.

Users, products and categories are paginated. Calls and orders are requested per user and lines per order, with that
ID as the response's ``clave``. An order is included only if it was requested for a fetched user, and a line only if
it was requested for such an order.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trastienda.operators.joins import filter_by_parents
from trastienda.operators.selection import union_batches, first_per_key
from trastienda.plans.profiles.users import incomplete
from trastienda.runtime import materialize
from trastienda.schema import LINES, ORDERS, TABLES, USERS, ColumnSpec, TableSpec
from trastienda.sources.responses import (
    OK,
    failures,
    parse_responses,
    read_records,
    record_schema,
)
from trastienda.sources.staging import SEQ_TYPE

CALLS = "llamadas"

# The declared fields of each resource's records.
RESOURCES = {
    **{table.name: table.columns for table in TABLES},
    CALLS: (ColumnSpec("transcripcion", "string"),),
}

# Arrival sequence number: orders records by response ID, then by position within the response.
ARRIVAL_SEQ_EXPR = f"CAST(CAST(respuesta_id AS decimal(19,0)) * 10000000000BD + posicion AS {SEQ_TYPE})"

# The request key as a numeric ID, or null unless the key is that ID's canonical decimal representation.
_REQUESTED_ID_EXPR = "IF(CAST(try_cast(clave AS bigint) AS string) = clave, try_cast(clave AS bigint), NULL) AS asked_id"


class FetchedResponses:
    """The logged responses for ``resources``, deduplicated, parsed and materialized on construction.

    If ``defaults`` is true, fields missing from a record take their column's default instead of null.
    """

    def __init__(
        self,
        log: DataFrame,
        resources: Collection[str] = tuple(RESOURCES),
        defaults: bool = False,
    ) -> None:
        deduped = log.filter(F.col("recurso").isin(*resources)).dropDuplicates(
            ["respuesta_id"]
        )
        schema = record_schema(
            (column for resource in resources for column in RESOURCES[resource]),
            defaults,
        )
        self._responses = materialize(
            parse_responses(deduped, schema).selectExpr("*", _REQUESTED_ID_EXPR),
            ["recurso"],
        )
        self._defaults = defaults

    def failures(self) -> DataFrame:
        """Return the unusable responses with their failure reasons."""
        return failures(self._responses)

    def usable(self, resource: str) -> DataFrame:
        """Return the responses for ``resource`` that contain a list of records, even an empty one."""
        return self._responses.filter(f"recurso = '{resource}' AND outcome = '{OK}'")

    def records(self, table: TableSpec, carry: Sequence[str] = ()) -> DataFrame:
        """Return the records from all usable responses for ``table``, regardless of request key."""
        return read_records(
            self.usable(table.name), table.columns, carry, self._defaults
        )

    def users(self) -> DataFrame:
        return self.records(USERS)

    def orders(self) -> DataFrame:
        """Return the orders requested for fetched users."""
        return self._requested_for(self.users().select(USERS.key), ORDERS)

    def lines(self, orders: DataFrame) -> DataFrame:
        """Return the order lines requested for ``orders``."""
        return self._requested_for(orders.select(ORDERS.key), LINES)

    def first_calls(self) -> DataFrame:
        """Return the first call in each user's earliest usable response. An empty response yields no row."""
        earliest_responses = first_per_key(
            self.usable(CALLS), ["asked_id"], ["respuesta_id"]
        )
        calls = read_records(earliest_responses, RESOURCES[CALLS], carry=["asked_id"])
        return calls.filter("posicion = 0").selectExpr(
            "asked_id AS usuario_id", "posicion AS seq", "transcripcion"
        )

    def open_requests(self) -> DataFrame:
        """Return the keyed requests required by the fetched records that have no usable response yet.

        ``attempts``, ``last_status`` and ``last_attempt`` summarize previous attempts. ``needed_at`` is the arrival
        sequence number of the first record that requires the request.
        """
        users = self.users()
        specs = (
            (ORDERS.name, users, USERS.key),
            (CALLS, incomplete(users), USERS.key),
            (LINES.name, self.orders(), ORDERS.key),
        )
        required_requests = union_batches(
            parents.selectExpr(
                f"'{resource}' AS recurso",
                f"{key} AS asked_id",
                f"{ARRIVAL_SEQ_EXPR} AS needed_at",
            )
            for resource, parents, key in specs
        )
        attempts = self._responses.drop("data")
        return (
            union_batches([required_requests, attempts])
            .filter("asked_id IS NOT NULL")
            .groupBy("recurso", "asked_id")
            .agg(
                F.expr("count(respuesta_id) AS attempts"),
                F.expr("max_by(estado_http, respuesta_id) AS last_status"),
                F.expr("max_by(solicitado_en, respuesta_id) AS last_attempt"),
                F.expr("min(needed_at) AS needed_at"),
                F.expr(f"count_if(outcome = '{OK}') AS usable"),
            )
            .filter("needed_at IS NOT NULL AND usable = 0")
            .selectExpr(
                "recurso",
                "string(asked_id) AS clave",
                "attempts",
                "last_status",
                "last_attempt",
                "needed_at",
            )
        )

    def _requested_for(self, parent_ids: DataFrame, table: TableSpec) -> DataFrame:
        responses = filter_by_parents(
            self.usable(table.name), {"asked_id": parent_ids.toDF("asked_id")}
        )
        return read_records(responses, table.columns, defaults=self._defaults)


def field_drift(log: DataFrame) -> DataFrame:
    """Count records by resource, top-level field and JSON type, along with the records missing each field."""
    records = (
        parse_responses(log.dropDuplicates(["respuesta_id"]), "map<string, variant>")
        .selectExpr("recurso", "solicitado_en", "explode_outer(data) AS record")
        .filter("record IS NOT NULL")
    )
    json_type = """CASE left(to_json(value), 1) WHEN '"' THEN 'string' WHEN '{' THEN 'object' WHEN '[' THEN 'array'
        WHEN 'n' THEN 'null' WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'number' END AS kind"""
    # n_opened counts each record once: at its first field, or at the placeholder null row if it has no fields.
    field_stats = materialize(
        records.selectExpr(
            "recurso",
            "solicitado_en",
            "posexplode_outer(record) AS (place, member_name, value)",
        )
        .groupBy("recurso", "member_name", F.expr(json_type))
        .agg(
            F.expr("count(*) AS n_records"),
            F.expr("count_if(coalesce(place, 0) = 0) AS n_opened"),
            F.expr("min(solicitado_en) AS first_seen"),
            F.expr("max(solicitado_en) AS last_seen"),
        )
    )
    totals = field_stats.groupBy("recurso").agg(F.expr("sum(n_opened) AS n_all"))
    n_present = F.sum("n_records").over(Window.partitionBy("recurso", "member_name"))
    return (
        field_stats.filter("member_name IS NOT NULL")
        .join(totals, "recurso")
        .withColumn("n_absent", F.col("n_all") - n_present)
        .select(
            "recurso",
            "member_name",
            "kind",
            "n_records",
            "n_absent",
            "first_seen",
            "last_seen",
        )
    )
