"""Download tests using a fake API and recorded responses. No network requests are made."""

import json
from collections import Counter, defaultdict
from itertools import count

import pyarrow.parquet as pq
import pytest

from tests.fake_api import BASE_URL, RECORDS, FakeApi
from tests.support import assert_same_rows, make_df, collect_rows
from trastienda.plans.extraction.download import (
    PAGINATED_RESOURCES,
    Download,
    response_log,
)
from trastienda.plans.extraction.fetched import FetchedResponses
from trastienda.plans.extraction.queries import download_shop
from trastienda.schema import PRODUCTS, PROFILE_FIELDS, TABLES
from trastienda.sources.dataset import RECORDED_SOURCE_SCHEMA
from trastienda.sources.remote import HttpSource, RecordedSource
from trastienda.sources.staging import Staging
from trastienda.sources.tables import Table


def reference_download(recorded_rows):
    responses, outcomes = defaultdict(list), {}
    for row in sorted(recorded_rows, key=lambda row: row["seq"]):
        responses[row["recurso"], row["clave"]].append(
            (row["estado_http"], row["cuerpo"])
        )

    def fetch(resource, key):
        response_sequence = responses[resource, str(key)] or [(200, '{"data": []}')]
        for attempt, (status, body) in enumerate(
            (response_sequence + response_sequence[-1:] * 2)[:3], 1
        ):
            try:
                records = json.loads(body)["data"] if status < 400 else None
            except (TypeError, ValueError, KeyError):
                records = None
            outcomes[resource, str(key)] = (
                attempt,
                status,
                len(records) if isinstance(records, list) else None,
            )
            if isinstance(records, list):
                return [record for record in records if isinstance(record, dict)]
        return []

    def parse_int(value):
        try:
            return int(float(value))
        except (TypeError, ValueError):
            return None

    users = []
    for resource in PAGINATED_RESOURCES:
        for page in count():
            users += fetch(resource, page) * (resource == "usuarios")
            if outcomes[resource, str(page)][::2] == (1, 0):
                break
    for user in users:
        if (user_id := parse_int(user.get("usuario_id"))) is not None:
            if None in (parse_int(user.get("edad")), *map(user.get, PROFILE_FIELDS)):
                fetch("llamadas", user_id)
            for order_id in {
                parse_int(order.get("pedido_id")) for order in fetch("pedidos", user_id)
            } - {None}:
                fetch("detalle_pedido", order_id)
    return [(*request, *outcome) for request, outcome in outcomes.items()]


def test_recorded_source_download_matches_sequential_reference(
    spark, data_root, tmp_path
):
    expected = reference_download(
        pq.read_table(data_root / "sf0.001" / "fuente_api.parquet").to_pylist()
    )
    assert_same_rows(
        download_shop(spark, str(data_root / "sf0.001"), str(tmp_path)), expected
    )
    assert_same_rows(
        Table(spark, f"{tmp_path}/unsettled_requests").read(),
        [row for row in expected if row[4] is None],
    )
    for table in TABLES:
        n_records = sum(row[4] or 0 for row in expected if row[0] == table.name)
        assert (
            Staging(spark, f"{tmp_path}/staging").read(table).count() == n_records > 0
        )


def test_http_download_fetches_all_pages_and_orders_and_resumes_without_duplicate_requests(
    spark, tmp_path
):
    api = FakeApi(tmp_path, silent_on="detalle_pedido/pedido/10")
    for max_runs in (1, None):
        log = response_log(spark, str(tmp_path / "log"))
        download = Download(
            spark,
            HttpSource(BASE_URL, connections=2, transport=api),
            log,
            {"usuarios": 0},
        )
        download.run(max_runs)

    fetched = FetchedResponses(download.responses())
    assert (fetched.orders().count(), fetched.records(PRODUCTS).count()) == (7, 3)
    request_counts = Counter(route for route, _ in api.requests())
    assert (
        request_counts.pop(api.silent_on) == 3
        and set(request_counts.values()) == {1}
        and RECORDS.keys() - request_counts == {api.silent_on}
    )
    first_line_requests_df = (
        download.responses()
        .filter("recurso = 'detalle_pedido'")
        .orderBy("respuesta_id")
        .limit(3)
    )
    assert collect_rows(first_line_requests_df.select("clave")) == [
        ("21",),
        ("20",),
        ("10",),
    ]


def test_pagination_stops_only_when_page_is_empty_on_first_attempt(spark, tmp_path):
    def make_page(page_number, body, status=200):
        return "usuarios", str(page_number), status, body

    pages = [
        make_page(0, "", status=503),
        make_page(0, '{"data": []}'),
        *(make_page(page_number, '{"data": [{}]}') for page_number in range(1, 18)),
        make_page(19, '{"data": [{"usuario_id": 5}]}'),
    ]
    source = RecordedSource(
        make_df(
            spark,
            RECORDED_SOURCE_SCHEMA,
            [(seq, *row) for seq, row in enumerate(pages)],
        )
    )
    download = Download(spark, source, response_log(spark, str(tmp_path)))
    download.run()
    assert_same_rows(
        download.requests()
        .filter("recurso NOT IN ('productos', 'categorias')")
        .drop("recurso", "last_status"),
        [
            ("0", 2, 0),
            *((str(page_number), 1, 1) for page_number in range(1, 18)),
            ("18", 1, 0),
        ],
    )
    assert download.responses().filter("clave = '19'").isEmpty()


def test_pagination_aborts_after_max_consecutive_failed_pages(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("trastienda.plans.extraction.download._MAX_FAILED_PAGES", 10)
    source = HttpSource(
        BASE_URL, connections=1, transport=lambda url, timeout: (503, "")
    )
    with pytest.raises(ConnectionError, match="in a row"):
        Download(spark, source, response_log(spark, str(tmp_path))).run()
