"""Test queries on small synthetic datasets that cover boundary cases, against hand-calculated results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal as D

import pytest

from tests.support import (
    assert_same_rows,
    timestamp_at,
    call,
    category,
    incoming,
    line,
    order,
    product,
    response,
    user,
    write_dataset,
)
from trastienda.catalog import all_queries

JAN, FEB = date(2024, 1, 1), date(2024, 2, 1)
CATALOGUE = {
    "categorias": [category(1, "Libros"), category(2, "Hogar")],
    "productos": [product(1, 1), product(2, 2)],
}
COMPLETE_PROFILE = {
    "telefono": "5550142",
    "ciudad": "Cali",
    "edad": 30,
    "genero": "Otro",
}

EXAMPLES = {}


def example(build):
    """Register the ``(tables, expected rows)`` returned by ``build`` as the test case for the query of the same name."""
    EXAMPLES[build.__name__] = build()
    return build


def make_batch_rows(*records):
    return [incoming(seq, record) for seq, record in enumerate(records)]


@example
def reconcile_order_totals():
    orders = [
        order(1, 1, descuento=D(3), costo_envio=D(1), total=D(8)),
        order(2, 1, amount="0"),
        order(3, 1, total=D("10.01")),
        order(4, 1),
    ]
    lines = [line(1, 1, 1), line(2, 3, 1), line(3, 4, 1), line(4, 4, 1), line(5, 99, 1)]
    return {"pedidos": orders, "detalle_pedido": lines}, [
        (2, 0, 0, 0, 0),
        (3, 1, 10, 0, D("0.01")),
        (4, 2, 20, -10, 0),
    ]


@example
def audit_line_amounts():
    lines = [
        line(1, 1, 1, "0.03", precio_unitario=D("0.05"), descuento_porcentaje=D(50)),
        line(2, 1, 1, "-0.02", precio_unitario=D("0.05"), descuento_porcentaje=D(150)),
        *(line(line_id, 1, 1) for line_id in (5, 3, 4)),
        line(6, 2, 1),
    ]
    half_away_from_zero_row = (2, 1, D("-0.02"), D("-0.03"), D("0.01"), None)
    return {"detalle_pedido": lines}, [
        half_away_from_zero_row,
        (4, 1, 10, 10, 0, 3),
        (5, 1, 10, 10, 0, 3),
    ]


@example
def category_revenue_trend():
    sales = {"2023-01-31": "10", "2023-12-01": "4", "2024-01-01": "6"}
    orders = [
        order(order_id, 1, order_date) for order_id, order_date in enumerate(sales)
    ]
    lines = [line(key, key, 1, amount) for key, amount in enumerate(sales.values())]
    return CATALOGUE | {"pedidos": orders, "detalle_pedido": lines}, [
        ("Libros", date(2023, 1, 1), 10, None, None, None, 10, 10),
        ("Libros", date(2023, 2, 1), 0, 10, None, -1.0, 10, 10),
        ("Libros", date(2023, 3, 1), 0, 0, None, None, 10, 10),
        *(
            ("Libros", date(2023, month, 1), 0, 0, None, None, 0, 10)
            for month in range(4, 12)
        ),
        ("Libros", date(2023, 12, 1), 4, 0, None, None, 4, 14),
        ("Libros", JAN, 6, 4, 10, 0.5, 10, 6),
    ]


@example
def sales_by_geography():
    users = [user(1, pais="Perú", ciudad="Lima"), user(2, pais="Perú"), user(3)]
    return {
        "usuarios": users,
        "pedidos": [
            order(order_id, user_id)
            for order_id, user_id in enumerate([1, 1, 2, 3, 99])
        ],
    }, [
        (JAN, "ciudad", "Perú", "Lima", 1, 2, 20),
        (JAN, "ciudad", "Perú", None, 1, 1, 10),
        (JAN, "ciudad", None, None, 1, 1, 10),
        (JAN, "pais", "Perú", None, 2, 3, 30),
        (JAN, "pais", None, None, 1, 1, 10),
        (JAN, "total", None, None, 3, 4, 40),
    ]


@example
def category_sales_by_demographic():
    users = [
        user(1, genero="F", edad=30),
        user(2, genero="F", edad=39),
        user(3, genero="F", edad=40),
        user(4),
    ]
    orders = [
        *(order(key, key) for key in (1, 2, 3, 4)),
        order(5, 1, estado="entregado"),
    ]
    sales = [(1, 1), (1, 1), (2, 1), (2, 2), (3, 1), (4, 1, "0"), (5, 1)]
    lines = [line(line_id, *sale) for line_id, sale in enumerate(sales)]
    return CATALOGUE | {
        "usuarios": users,
        "pedidos": orders,
        "detalle_pedido": lines,
    }, [
        ("Libros", "F", 30, 2, 2, 30, 0.75),
        ("Hogar", "F", 30, 1, 1, 10, 0.25),
        ("Libros", "F", 40, 1, 1, 10, 1.0),
        ("Libros", None, None, 1, 1, 0, None),
    ]


@example
def branch_monthly_scorecard():
    status_by_total = {
        "-1": "Entregado",
        "2": "Cancelado",
        "3": "Entregado ",
        "4.02": "Enviado",
    }
    orders = [
        order(
            order_id, 1, amount=total, estado=status_by_total[total], costo_envio=D(1)
        )
        for order_id, total in enumerate(status_by_total)
    ]
    return {"pedidos": [*orders, order(9, 1, "2024-02-29", sucursal_id=7)]}, [
        (None, JAN, 4, 1, 1, 0.25, 4, D("2.01"), 2),
        (7, FEB, 1, 1, 0, 0.0, 0, 10, 10),
    ]


@example
def category_supplier_margin():
    lines = [
        line(1, 1, 1, "3", cantidad=3),
        line(2, 1, 1, "1", cantidad=2),
        line(3, 1, 2, "-5"),
        line(4, 2, 1),
    ]
    tables = CATALOGUE | {
        "pedidos": [order(1, 1), order(2, 1, estado="Devuelto")],
        "detalle_pedido": lines,
    }
    return tables, [(1, 1, 5, 4, 5, -1, -0.25, 1), (2, 1, 1, -5, 1, -6, None, 1)]


@example
def top_products_per_category():
    products = [product(product_id, 1) for product_id in range(1, 13)]
    lines = [*(line(key, 1, key) for key in range(1, 13)), line(13, 1, 12, "80")]
    return CATALOGUE | {
        "productos": products,
        "pedidos": [order(1, 1)],
        "detalle_pedido": lines,
    }, [
        (JAN, "Libros", 1, 12, "Cosa", 2, 90, 0.45),
        *(
            (JAN, "Libros", product_id + 1, product_id, "Cosa", 1, 10, 0.05)
            for product_id in range(1, 10)
        ),
    ]


@example
def product_abc_classes():
    lines = [
        line(key, 1, key, amount)
        for key, amount in {1: "80", 2: "15", 3: "5", 4: "-7"}.items()
    ]
    order_date = date(2024, 1, 5)
    return {
        "productos": [product(product_id, 1) for product_id in range(1, 7)],
        "pedidos": [order(1, 1)],
        "detalle_pedido": lines,
    }, [
        (1, 80, order_date, 1, 80, "A"),
        (2, 15, order_date, 2, 95, "B"),
        (3, 5, order_date, 3, 100, "C"),
        (5, 0, None, 4, 100, "D"),
        (6, 0, None, 5, 100, "D"),
        (4, -7, order_date, 6, 93, "D"),
    ]


@example
def top_customers_by_country():
    users = [*(user(user_id, pais="Perú") for user_id in range(1, 126)), user(200)]
    orders = [
        *(order(key, key) for key in range(1, 126)),
        order(200, 200, amount="-1", estado="Cancelado"),
    ]
    lines = [line(1, 200, 2), line(2, 200, 1)]
    return CATALOGUE | {
        "usuarios": users,
        "pedidos": orders,
        "detalle_pedido": lines,
    }, [
        *(
            ("Perú", user_id, user_id, "Ana Ruiz", 10, 0.008, None)
            for user_id in range(1, 101)
        ),
        (None, 1, 200, "Ana Ruiz", -1, None, "Libros"),
    ]


@example
def customer_rfm_scores():
    orders = [
        order(1, 1, "2024-01-01"),
        order(2, 2, "2024-02-01"),
        order(3, 3, "2024-02-01"),
        order(5, 99),
    ]
    return {
        "usuarios": list(map(user, range(1, 5))),
        "pedidos": [*orders, order(4, 3, amount="-1")],
    }, [
        (1, JAN, 1, 10, 1, 1, 2),
        (2, FEB, 1, 10, 2, 1, 2),
        (3, FEB, 2, 9, 2, 4, 1),
    ]


@example
def signup_cohort_activity():
    users = [user(user_id, fecha_registro=date(2024, 1, 31)) for user_id in range(1, 5)]
    purchases = [
        (1, "2023-12-31"),
        (1, "2024-02-01"),
        (2, "2024-02-01"),
        (2, "2024-02-29"),
        (99, "2024-02-01"),
    ]
    orders = [
        order(order_id, user_id, order_date)
        for order_id, (user_id, order_date) in enumerate(purchases)
    ]
    return {"usuarios": users, "pedidos": orders}, [
        (JAN, -1, 4, 1, 1, 10, 0.25),
        (JAN, 1, 4, 2, 1, 30, 0.5),
    ]


@example
def customer_order_sequence():
    orders = [
        order(3, 1, "2024-01-01"),
        order(2, 1, "2024-02-01", "-4"),
        order(1, 1, "2024-02-01"),
    ]
    return {"pedidos": [*orders, order(4, 2, "2024-02-01")]}, [
        (3, 1, JAN, 1, None, 10),
        (1, 1, FEB, 2, 31, 20),
        (2, 1, FEB, 3, 0, 16),
        (4, 2, FEB, 1, None, 10),
    ]


@example
def coupon_performance():
    first_orders = [
        order(user_id, user_id, "2024-01-01", cupon_id=7, descuento=D(1))
        for user_id in (1, 2, 3)
    ]
    reorders_after_0_90_91_days = [
        order(4, 1, "2024-01-01"),
        order(5, 2, "2024-03-31"),
        order(6, 3, "2024-04-01"),
    ]
    return {"pedidos": first_orders + reorders_after_0_90_91_days}, [
        (7, 3, 3, 3, 30, 3, 1),
        (None, 3, 3, 0, 30, 0, 0),
    ]


@example
def calls_matched_to_orders():
    orders = [
        order(1, 1, "2025-01-30"),
        order(2, 1, "2025-01-30", estado="Enviado"),
        order(3, 1, "2025-03-03"),
    ]
    calls = [
        *[call(1, 0, when=timestamp_at(24, -1))] * 2,
        call(1, 1, when=timestamp_at(24)),
        call(1, 2, when=timestamp_at(48)),
        call(1, 3),
    ]
    return {"pedidos": orders, "llamadas": calls}, [
        (1, 0, date(2025, 3, 1), 2, "Enviado", 30),
        (1, 1, date(2025, 3, 2), None, None, None),
        (1, 2, date(2025, 3, 3), 3, "Entregado", 0),
        (1, 3, None, None, None, None),
    ]


@example
def incomplete_users_first_call():
    users = make_batch_rows(
        user(1, **COMPLETE_PROFILE | {"ciudad": ""}),
        user(1, **COMPLETE_PROFILE, nombre=None),
        user(None, edad=1),
    )
    calls = [call(1, 4), call(1, 4), call(1, 9, "Cliente: Hola")]
    expected = [
        (1, 1, "nombre", 2, 4, None),
        (2, None, "telefono,ciudad,genero", 0, None, None),
    ]
    return {"usuarios_lote": users, "llamadas": calls}, expected


@example
def enrichment_yield():
    users_missing_age = (
        user(user_id, **COMPLETE_PROFILE | {"edad": None})
        for user_id in (1, 1, 2, 3, None)
    )
    users = make_batch_rows(
        *users_missing_age,
        user(4, **COMPLETE_PROFILE | {"telefono": "12", "ciudad": ""}),
    )
    calls = [
        call(1, 0, "Cliente: Tengo 40 años"),
        call(2, 0, "Cliente: Hola"),
        call(2, 1, "Cliente: Tengo 40 años"),
    ]
    return {"usuarios_lote": users, "llamadas": calls}, [
        *(
            (field, 0, 0, 0, 0, 0)
            for field in ("nombre", "apellido", "email", "ciudad", "genero")
        ),
        ("telefono", 0, 0, 0, 0, 1),
        ("edad", 5, 2, 2, 1, 3),
    ]


@example
def call_record_conflicts():
    utterances = [
        "Me llamo ANA Ruíz",
        "Mi número es 555-0142",
        "Tengo 31 años",
        "Vivo en Lima",
    ]
    calls = [
        *[call(1, 0, "\n".join(f"Cliente: {text}" for text in utterances))] * 2,
        call(1, 1, "Cliente: Hombre"),
    ]
    tables = {
        "usuarios": [user(1, **COMPLETE_PROFILE | {"ciudad": " "})],
        "llamadas": calls,
    }
    return tables, [(1, "apellido", "Ruiz", "Ruíz"), (1, "edad", "30", "31")]


@example
def contact_quality_by_country():
    users = make_batch_rows(
        user(1, pais="Perú", email=" A@example.test", telefono=" ", genero="mujer"),
        user(2, pais="Perú", email=" ", telefono="5550142", genero="MUJER"),
        user(3, email="a@example.test"),
        *(user(user_id, email="own@example.test") for user_id in (4, 4, None)),
    )
    return {"usuarios_lote": users}, [
        ("Perú", 2, 0, 1, 1, 1, 1),
        (None, 4, 4, 0, 0, 1, 0),
    ]


@example
def consolidate_call_profiles():
    calls = [
        *[call(1, 2, "Cliente: Tengo 130 años")] * 2,
        call(1, 5, "Cliente: Tengo 20 años\nCliente: Vivo en lima"),
        call(1, 7, "Cliente: Vivo en Cali"),
        call(2, 0),
    ]
    return {"llamadas": calls}, [
        (1, 3, None, None, None, None, "Lima", 130, None, 2),
        (2, 1, *[None] * 7, 0),
    ]


@example
def skipped_order_changes():
    batch = make_batch_rows(
        order(1, 1, total="10.0", notas=""),
        order(1, 1, estado="Entregado ", cupon_id=7),
        order(2, 1),
        order(2, 1, total="11"),
        order(2, 9, total="12"),
    )
    return {"usuarios": [user(1)], "pedidos": [order(1, 1)], "pedidos_lote": batch}, [
        (1, 1, None, "estado,cupon_id", "Entregado", "Entregado "),
        (3, 2, 2, "total", "Entregado", "Entregado"),
    ]


@example
def stale_product_prices():
    product_1_versions = (product(1, 1, precio=price) for price in ("9", "2.5", "-1"))
    product_2_prices = ("3", "2.00")
    batch = make_batch_rows(
        *product_1_versions,
        *(product(2, 2, precio=price) for price in product_2_prices),
        product(3, 1, precio="5"),
    )
    return CATALOGUE | {"productos_lote": batch}, [(1, 1, 2, D("2.5"), 1, 1, 0.25)]


@example
def order_status_history():
    fetches = [("A", 0), ("B", 2), ("A", 2), ("", 3), ("A", 1), ("a", 4)]
    batch = [
        incoming(seq, order(1, 1, estado=status), timestamp_at(hour))
        for seq, (status, hour) in enumerate(fetches)
    ]
    return {"pedidos_lote": batch}, [
        (1, 1, "A", timestamp_at(0), timestamp_at(2), 2),
        (1, 2, "B", timestamp_at(2), timestamp_at(2), 1),
        (1, 3, "A", timestamp_at(2), timestamp_at(4), 1),
        (1, 4, "a", timestamp_at(4), None, 1),
    ]


FAULTY_LOAD = CATALOGUE | {
    "usuarios_lote": make_batch_rows(
        user(1),
        user(2, edad=121),
        user(3, edad=-1, nombre=""),
        user(4, email=user(1)["email"]),
    ),
    "pedidos_lote": make_batch_rows(
        order(1, 1), order(2, 2), order(4, 4), order(5, 1, total="n/d")
    ),
    "detalle_lote": make_batch_rows(
        line(1, 1, 99, "1"),
        *(line(2, 2, 1, amount) for amount in ("2", "50")),
        line(3, 4, 1, "4"),
        line(4, 5, 1, "8"),
        line(5, 99, 99, "16"),
        *(line(6, order_id, 1) for order_id in (99, 1)),
    ),
}


@example
def load_rejections_by_reason():
    return FAULTY_LOAD, [
        ("usuarios", "edad", "range", 2, 1, 1),
        ("usuarios", "nombre", "required", 1, 0, 2),
        ("pedidos", "usuario_id", "orphan", 2, 2, 1),
        ("pedidos", "total", "type", 1, 1, 3),
        ("detalle_pedido", "producto_id", "orphan", 2, 1, 0),
        ("detalle_pedido", "pedido_id", "orphan", 6, 5, 1),
    ]


@example
def lost_sales_by_cause():
    return FAULTY_LOAD, [
        ("productos", "absent", 1, 1),
        ("usuarios", "invalid", 1, 2),
        ("usuarios", "duplicate", 1, 4),
        ("pedidos", "invalid", 1, 8),
        ("pedidos", "absent", 1, 16),
    ]


@example
def foreign_key_discards():
    return {
        "usuarios": [user(2)],
        "usuarios_lote": make_batch_rows(user(1), user(1), user(None)),
        "productos_lote": make_batch_rows(product(1, 1, precio="n/d")),
        "pedidos_lote": make_batch_rows(
            order(1, 1), order(1, 1), order(2, 2), order(3, None)
        ),
        "detalle_lote": make_batch_rows(
            line(1, 1, 1), line(2, 2, 1), line(3, 1, 9), line(4, 9, 9)
        ),
    }, [("pedidos", 4, 2, 2), ("detalle_pedido", 4, 1, 3)]


@example
def response_field_drift():
    first_response = response(
        1, "x", None, '{"data": [{"a": 1, "A": {"a": 1}}, {}, 5]}'
    )
    second_response = response(
        2,
        "x",
        None,
        '{"data": [{"a": 1e3}, {"a": "1", "A": []}, {"a": null, "A": true}]}',
    )
    responses = [
        first_response,
        first_response,
        second_response | {"solicitado_en": timestamp_at(1)},
        response(3, "x", None, '{"data": [{"b": 1}]}', status=500),
    ]
    return {"respuestas_api": responses}, [
        ("x", "a", "number", 2, 1, timestamp_at(0), timestamp_at(1)),
        *(
            ("x", "a", json_type, 1, 1, timestamp_at(1), timestamp_at(1))
            for json_type in ("string", "null")
        ),
        ("x", "A", "object", 1, 2, timestamp_at(0), timestamp_at(0)),
        *(
            ("x", "A", json_type, 1, 2, timestamp_at(1), timestamp_at(1))
            for json_type in ("array", "boolean")
        ),
    ]


@example
def approx_best_sellers():
    sold_product_ids = [1] * 2 + [2] * 3 + list(range(10, 1002))
    lines = [
        line(line_id, 1, product_id)
        for line_id, product_id in enumerate(sold_product_ids)
    ]
    return {
        "detalle_pedido": lines,
        "detalle_lote": make_batch_rows(*[line(1, 1, 1)] * 3, line(2, 1, None)),
    }, [(1, 5, 1000)]


@example
def first_orders_per_user():
    batch = make_batch_rows(
        order(9, 1, total="n/d"),
        order(9, 1),
        order(None, 1),
        order(5, 1),
        order(1, 1),
        order(2, None),
    )
    order_date = "2024-01-05"
    return {"pedidos_lote": batch}, [
        (1, 1, 0, 9, order_date, "Entregado", "n/d"),
        (1, 2, 3, 5, order_date, "Entregado", "10"),
    ]


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield futures for the selected examples. Queries run concurrently since they mostly wait on inputs this small."""
    selected_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
    ]
    data_dirs = {
        name: write_dataset(tmp_path_factory.mktemp(name), EXAMPLES[name][0])
        for name in selected_names
    }
    pool = ThreadPoolExecutor(max_workers=4)
    queries = all_queries()
    yield {
        name: pool.submit(
            lambda name: queries[name](spark, data_dirs[name]).toArrow(), name
        )
        for name in selected_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name][1])
