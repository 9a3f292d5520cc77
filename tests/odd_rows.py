"""Edge-case rows the dataset allows. All names, transcripts and malformed response bodies are synthetic."""

from __future__ import annotations

from decimal import Decimal

from tests.support import (
    timestamp_at,
    call,
    category,
    incoming,
    line,
    order,
    product,
    response,
    user,
)

LARGE_INT = 9_000_000_000_000_000_000
LATE_SEQ = 10**12

_STORED_ROWS = {
    # Includes a duplicate category name and rows with orphaned foreign keys.
    "categorias": [category(901, "Gemela"), category(902, "Gemela", activa=False)],
    "productos": [
        product(-7, 901),
        product(LARGE_INT, 902, costo=Decimal("99999999.99")),
        product(9001, 999),
    ],
    "usuarios": [
        user(-1, nombre="Íñigo", apellido="Paz😀", ciudad="Río Seco", edad=0),
        user(
            -2,
            nombre="ÍÑIGO",
            apellido="Paz",
            ciudad="RÍO SECO",
            edad=120,
            telefono="555 0100",
        ),
        user(
            LARGE_INT,
            nombre="Iñigo",
            apellido="Paz",
            ciudad="río seco",
            pais="",
            telefono="(555) 01-00 x9",
        ),
    ],
    "pedidos": [
        order(-1, -1, "2021-02-28", "-0.01"),
        order(-2, -1, "2021-02-28", "0.00", cupon_id=-5),
        order(-3, -2, "2024-02-29", "10.01", estado="Entregado "),
        order(-4, -2, "2024-05-29", "10.00"),
        order(-5, 777_777, "2025-01-30"),
        order(
            LARGE_INT,
            LARGE_INT,
            "2025-03-01",
            "99999999.99",
            notas='comillas " y\r\nsaltos \\',
        ),
    ],
    "detalle_pedido": [
        line(-1, -1, -7, "-5.00"),
        line(
            -2,
            -1,
            LARGE_INT,
            "5.00",
            cantidad=2_000_000_000,
            descuento_porcentaje=Decimal("-999.99"),
        ),
        line(
            -3,
            -1,
            LARGE_INT,
            "5.00",
            cantidad=2_000_000_000,
            descuento_porcentaje=Decimal("-999.99"),
        ),
        line(-4, LARGE_INT, 9001, "0.05", descuento_porcentaje=Decimal(50)),
        line(-5, LARGE_INT, 888_888),
        line(-6, -5, 1),
        line(-7, -20, 1),
    ],
}

_BATCH_ROWS = {
    "categorias_lote": [
        incoming(LATE_SEQ + 1, category(910, "x" * 100 + "  ", activa=" TRUE ")),
        incoming(LATE_SEQ + 2, category(911, "x" * 100, activa="0.9")),
        incoming(LATE_SEQ + 3, category(911, " ", activa="-3")),
        incoming(LATE_SEQ + 4, category(912, "Rota", activa="sí")),
    ],
    "productos_lote": [
        incoming(LATE_SEQ + 1, product(9100, 912)),
        incoming(LATE_SEQ + 2, product(9100, 911, precio="-0.004")),
        incoming(LATE_SEQ + 3, product(9100, 912)),
        incoming(LATE_SEQ + 4, product(-7, 912, precio="2.50")),
        incoming(LATE_SEQ + 5, product(9101, 910, costo="-0.005")),
        incoming(LATE_SEQ + 6, product(None, None)),
    ],
    "usuarios_lote": [
        incoming(LATE_SEQ + 1, user(9201, email="a@x.test", edad="120.4")),
        incoming(LATE_SEQ + 2, user(9202, email="a@x.test")),
        incoming(
            LATE_SEQ + 3,
            user(9202, email="b@x.test", nombre="d'ARVEL-ío\u00a0\u2003e\u0301ric"),
        ),
        incoming(
            LATE_SEQ + 4,
            user(9203, email=" B@X.test", edad="120.5", telefono="555 0100 ext. 12"),
        ),
        incoming(LATE_SEQ + 5, user(None, email=None, nombre=None)),
        incoming(LATE_SEQ + 6, user(9204, email=None, nombre=None, apellido="")),
    ],
    "pedidos_lote": [
        incoming(LATE_SEQ + 1, order(-20, 777_777), timestamp_at(0)),
        incoming(LATE_SEQ + 2, order(-20, -1, total="99999999.995"), timestamp_at(-1)),
        incoming(
            LATE_SEQ + 3,
            order(-20, -1, "2020-01-31", total=" +1.005 ", estado="Entregado"),
            timestamp_at(0),
        ),
        incoming(
            LATE_SEQ + 4,
            order(
                -20, -2, "2019-06-01", estado="Cancelado" + " " * 60, cupon_id="-2.9"
            ),
            timestamp_at(5),
        ),
        incoming(
            LATE_SEQ + 5, order(-4, -2, "2024-05-29", "10.0", notas=""), timestamp_at(9)
        ),
        incoming(
            LATE_SEQ + 6, order(-21, 9201, notas='\r"a",\\\n NA '), timestamp_at(9)
        ),
        incoming(
            LATE_SEQ + 7,
            order(
                None,
                None,
                fecha_pedido="0000-01-01",
                subtotal="1e3",
                total=" ",
                estado="",
            ),
        ),
    ],
    "detalle_lote": [
        incoming(LATE_SEQ + 1, line(-30, -20, -7, cantidad="2.9"), timestamp_at(1)),
        incoming(
            LATE_SEQ + 2,
            line(-30, -20, -7, cantidad="3"),
            timestamp_at(1, microseconds=1),
        ),
        incoming(LATE_SEQ + 3, line(-31, -4, LARGE_INT), timestamp_at(8)),
        incoming(LATE_SEQ + 4, line(-32, -21, 9100), timestamp_at(8, microseconds=-1)),
        incoming(
            LATE_SEQ + 5,
            line(-33, -20, 1, cantidad="0.9", descuento_porcentaje="999.995"),
        ),
        incoming(LATE_SEQ + 6, line(None, None, None, cantidad="2147483648")),
    ],
}

_CALLS = [
    call(
        -1,
        -5,
        "\u2003Cliente: Hombre\r\nAgente: ¿Edad?\r\nCliente: tengo\u00a0007 años\r\nCliente: F",
        timestamp_at(0),
    ),
    call(-1, 3, "Cliente: Mi número es +1 (555) 010-0199", timestamp_at(24)),
    call(-1, 3, "Cliente: Mi número es +1 (555) 010-0199", timestamp_at(24)),
    call(-1, 4, " \n", timestamp_at(48, microseconds=1)),
    call(
        LARGE_INT,
        0,
        "Cliente: Vivo en RÍO\tseco\nCliente: Me llamo Íñigo Paz",
        timestamp_at(0),
    ),
    call(777_777, 0, None, timestamp_at(23.9)),
    call(777_777, 1, "", timestamp_at(24)),
    call(9204, 7, "Cliente: soy Eva de la Sol\nCliente: Es EVA@x.test."),
]

_RESPONSES = [
    response(
        LATE_SEQ + 1,
        "usuarios",
        None,
        '{"data": [{"usuario_id": "9301.0", "edad": 34.5, "nombre": ""}, 3, {}]}',
    ),
    response(
        LATE_SEQ + 2, "usuarios", None, '{"data": [{"usuario_id": 9302}]} and more'
    ),
    response(
        LATE_SEQ + 3,
        "usuarios",
        None,
        '{"data": [{"usuario_id": 9303, "Edad": 1}], "total": 1}',
        status=399,
    ),
    response(LATE_SEQ + 4, "llamadas", "9301", '{"data": []}'),
    response(
        LATE_SEQ + 5,
        "llamadas",
        "9301",
        '{"data": [{"transcripcion": "Cliente: Mujer"}]}',
    ),
    response(
        LATE_SEQ + 6,
        "llamadas",
        "9303",
        '{"data": [{}, {"transcripcion": "Cliente: Mujer"}]}',
    ),
    response(LATE_SEQ + 7, "pedidos", "09301", '{"data": [{"pedido_id": 1}]}'),
    response(LATE_SEQ + 8, "pedidos", "9301", '{"data": {"pedido_id": 2}}'),
    response(
        LATE_SEQ + 9,
        "pedidos",
        "9303",
        '{"data": [{"pedido_id": -40, "descuento": null, "total": 12345678.9}]}',
    ),
    response(
        LATE_SEQ + 9,
        "pedidos",
        "9303",
        '{"data": [{"pedido_id": -40, "descuento": null, "total": 12345678.9}]}',
    ),
    response(
        LATE_SEQ + 10,
        "detalle_pedido",
        "-40",
        '{"data": [{"detalle_id": [1], "cantidad": true}, null]}',
    ),
    response(LATE_SEQ + 11, "detalle_pedido", "-40", None, status=None),
    response(LATE_SEQ + 12, "cupones", "x", '{"data": [{"importe": {"valor": 1}}]}'),
]

EDGE_CASE_ROWS = {
    **_STORED_ROWS,
    **_BATCH_ROWS,
    "llamadas": _CALLS,
    "respuestas_api": _RESPONSES,
}
