"""Sources that fetch responses for a DataFrame of ``(recurso, clave)`` requests, from the live API or by replay."""

from __future__ import annotations

import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone
from typing import Protocol
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from trastienda.operators.selection import first_per_key, limit_per_key
from trastienda.runtime import materialize

# API path template per resource. Paginated resources use the page number as the key and derive the offset from it.
ROUTES = {
    "usuarios": "usuarios/random?cantidad={size}",
    "llamadas": "llamadas/usuario/{key}",
    "pedidos": "pedidos/usuario/{key}",
    "detalle_pedido": "detalle_pedido/pedido/{key}",
    "productos": "productos?limit={size}&offset={offset}",
    "categorias": "categorias?limit={size}&offset={offset}",
}
PAGE_SIZES = {"usuarios": 500, "productos": 120, "categorias": 15}

Transport = Callable[[str, float], tuple[int, str]]

_RESPONSE_ARROW_SCHEMA = pa.schema(
    [
        ("respuesta_id", pa.int64()),
        ("solicitado_en", pa.timestamp("us", tz="UTC")),
        ("estado_http", pa.int32()),
        ("duracion_ms", pa.int32()),
        ("cuerpo", pa.string()),
    ]
)


class Source(Protocol):
    def fetch(self, requests: DataFrame) -> DataFrame:
        """Send each request once and append the response columns to its row.

        The added columns are ``solicitado_en``, ``estado_http`` (null if there was no response), ``duracion_ms``,
        ``cuerpo``, and ``respuesta_id`` if the source assigns response IDs. Failed requests never raise.
        """


@dataclass(frozen=True)
class LoggedSource:
    """Replays the earliest logged response for each keyed request."""

    log: DataFrame

    def fetch(self, requests: DataFrame) -> DataFrame:
        earliest_responses = first_per_key(
            self.log, ["recurso", "clave"], ["respuesta_id"]
        )
        return requests.join(earliest_responses, ["recurso", "clave"], "left")


@dataclass(frozen=True)
class RecordedSource:
    """Replays the n-th recorded response by ``seq`` for ``attempt`` n of a request, or the last if there are fewer.

    A request with no recorded response gets an empty list.
    """

    answers: DataFrame

    def fetch(self, requests: DataFrame) -> DataFrame:
        request_keys = ["recurso", "clave"]
        max_attempt = requests.selectExpr("coalesce(max(attempt), 1)").first()[0]
        ranked_responses = limit_per_key(
            self.answers, request_keys, ["seq"], max_attempt, rank="turn"
        )
        candidates = requests.join(ranked_responses, request_keys, "left").where(
            "turn IS NULL OR turn <= attempt"
        )
        return first_per_key(candidates, request_keys, [F.desc("turn")]).selectExpr(
            *requests.columns,
            "current_timestamp() AS solicitado_en",
            "IF(turn IS NULL, 200, estado_http) AS estado_http",
            "0 AS duracion_ms",
            """IF(turn IS NULL, '{"data": []}', cuerpo) AS cuerpo""",
        )


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Send a GET request and return the status code and response body."""
    try:
        response = urllib.request.urlopen(url, timeout=timeout)
    except urllib.error.HTTPError as error:
        response = error
    with response:
        return response.status, response.read().decode("utf-8", errors="replace")


@dataclass(frozen=True)
class HttpSource:
    """Sends HTTP requests from the executors, which must have this package installed.

    Attributes:
        base_url: Base URL of the API.
        timeout: Request timeout in seconds. Timed-out requests are not retried.
        connections: Maximum number of concurrent requests.
        pause: Delay in seconds between requests on each connection, for rate limiting.
        transport: Sends a single request; override it to add authentication. It must be read-only, because a
            retried task resends its requests.
    """

    base_url: str
    routes: Mapping[str, str] = field(default_factory=ROUTES.copy)
    page_sizes: Mapping[str, int] = field(default_factory=PAGE_SIZES.copy)
    timeout: float = 10.0
    connections: int = 8
    pause: float = 0.0
    transport: Transport = http_get

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Fetch and eagerly materialize the responses, so that reusing the result does not resend the requests."""
        schema = StructType(
            [*requests.schema, *from_arrow_schema(_RESPONSE_ARROW_SCHEMA)]
        )
        repartitioned_df = requests.repartition(
            self.connections, F.xxhash64(*requests.columns)
        )
        return materialize(repartitioned_df.mapInArrow(self._answer_all, schema))

    def _answer_all(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        # Response bodies can be large, so yield small batches.
        for batch in batches:
            for requests in pa.Table.from_batches([batch]).to_batches(
                max_chunksize=100
            ):
                responses = [
                    self._answer(**row)
                    for row in requests.select(["recurso", "clave"]).to_pylist()
                ]
                columns = [
                    *requests.columns,
                    *pa.RecordBatch.from_pylist(
                        responses, _RESPONSE_ARROW_SCHEMA
                    ).columns,
                ]
                yield pa.RecordBatch.from_arrays(
                    columns,
                    names=[*requests.schema.names, *_RESPONSE_ARROW_SCHEMA.names],
                )

    def _answer(self, recurso: str, clave: str) -> dict:
        size = self.page_sizes.get(recurso)
        route = self.routes[recurso].format(
            key=quote(clave, safe=""), size=size, offset=size and size * int(clave)
        )
        url = f"{self.base_url.rstrip('/')}/{route}"
        requested_at = datetime.now(timezone.utc)
        start_time = time.monotonic()
        try:
            status, body = self.transport(url, self.timeout)
        except (OSError, http.client.HTTPException):
            status, body = None, None
        elapsed_ms = int(1000 * (time.monotonic() - start_time))
        time.sleep(self.pause)
        return {
            "solicitado_en": requested_at,
            "estado_http": status,
            "duracion_ms": elapsed_ms,
            "cuerpo": body,
        }
