"""Extraction tests against a fake in-process API; no network requests are made."""

import io
import json
from urllib.error import HTTPError

from tests.fake_api import BASE_URL, RECORDS, FakeApi
from tests.support import (
    assert_same_rows,
    make_df,
    line,
    order,
    response,
    collect_rows,
    make_shop_tables,
    user,
)
from trastienda.plans.extraction.download import fetch_by_key
from trastienda.plans.extraction.stage import extract
from trastienda.plans.extraction.subset import SubsetLimits, linked_subset
from trastienda.schema import LINES, ORDERS, USERS
from trastienda.sources.remote import HttpSource, http_get
from trastienda.sources.staging import Staging
from trastienda.sources.tables import Table


def test_http_get_returns_error_status_without_raising(monkeypatch):
    def raise_http_error(url, timeout):
        raise HTTPError(url, 503, "busy", {}, io.BytesIO("más tarde".encode()))

    monkeypatch.setattr("urllib.request.urlopen", raise_http_error)
    assert http_get(BASE_URL, 10) == (503, "más tarde")


def test_fetch_by_key_requests_each_key_once_and_continues_after_failures(
    spark, tmp_path
):
    api = FakeApi(tmp_path, silent_on="pedidos/usuario/1", refuses="pedidos/usuario/3")
    users = make_df(spark, "usuario_id bigint", zip([1, 2, 2, 3, None]))
    responses = fetch_by_key(
        HttpSource(BASE_URL, connections=2, transport=api),
        ORDERS.name,
        users,
        "usuario_id",
    )
    for _ in range(2):
        assert_same_rows(
            responses.select("usuario_id", "outcome"),
            [(1, "no_answer"), (2, "ok"), (3, "http_error")],
        )
    assert api.requests() == [(f"pedidos/usuario/{key}", 10.0) for key in (1, 2, 3)]


def test_extract_preserves_arrival_order_and_writes_reports(spark, tmp_path):
    def make_ok_response(response_id, resource, key, route):
        return response(
            response_id,
            resource,
            key,
            json.dumps({"data": RECORDS[route]}, default=str),
        )

    log = [
        make_ok_response(1, "usuarios", None, "usuarios/random?cantidad=500"),
        make_ok_response(2, "llamadas", "1", "llamadas/usuario/1"),
        make_ok_response(3, "pedidos", "2", "pedidos/usuario/2"),
        make_ok_response(4, "pedidos", "1", "pedidos/usuario/1"),
        make_ok_response(5, "detalle_pedido", "10", "detalle_pedido/pedido/10"),
        make_ok_response(6, "detalle_pedido", "21", "detalle_pedido/pedido/21"),
        make_ok_response(2**63 - 1, "detalle_pedido", "20", "detalle_pedido/pedido/20"),
        response(8, "productos", "0", None, status=503),
    ]
    staging = Staging(spark, str(tmp_path))
    extract(make_df(spark, "respuestas_api", log), staging)

    def read_staged_rows(table, *columns):
        return collect_rows(
            staging.read(table).orderBy("seq").select(table.key, *columns)
        )

    def read_report(name):
        return Table(spark, str(tmp_path / "reports" / name)).read()

    assert read_staged_rows(USERS, "ciudad", "genero") == [
        ("2", "Cali", "Femenino"),
        ("1", "La Paz", None),
    ]
    assert read_staged_rows(ORDERS) == [
        ("21",),
        ("20",),
        *((str(key),) for key in range(10, 15)),
    ]
    assert read_staged_rows(LINES) == [("4",), ("3",), ("1",), ("2",), ("5",)]
    assert collect_rows(
        read_report("failed_requests").select("respuesta_id", "outcome")
    ) == [(8, "http_error")]
    assert collect_rows(read_report("still_incomplete").select("usuario_id")) == [(1,)]
    assert ("ciudad", 1, 2) in collect_rows(read_report("user_nulls"))


def test_linked_subset_follows_sampled_users_and_allows_partial_orders(spark):
    shop = make_shop_tables(
        spark,
        usuarios=[user(key) for key in range(10)],
        pedidos=[order(key, key % 10) for key in range(30)],
        detalle_pedido=[line(key, key % 30, 1) for key in range(60)],
    )
    subset = linked_subset(shop, SubsetLimits(seed="other", users=2, orders=3, lines=3))
    first, second = (
        row.usuario_id for row in subset[USERS.name].orderBy("posicion").collect()
    )
    assert_same_rows(
        subset[ORDERS.name].select("pedido_id"), [(first,), (first + 10,), (second,)]
    )
    assert_same_rows(
        subset[LINES.name].select("detalle_id"),
        [(first,), (first + 30,), (first + 10,)],
    )
