import pytest

from tests.support import (
    assert_same_rows,
    make_batch,
    category,
    line,
    order,
    product,
    collect_rows,
    setting,
    make_shop_tables,
    user,
)
from trastienda.plans.loading.verdicts import BatchValidation
from trastienda.runtime import exists, materialize
from trastienda.schema import CATEGORIES, LINES, ORDERS, PRODUCTS, TABLES, USERS
from trastienda.sources.tables import Table

RECORDS = {
    CATEGORIES: [category(1, "Libros"), category(2, "Libros")],
    PRODUCTS: [product(10, 1), product(20, 2)],
    USERS: [user(1), user(2, email="u1@example.test"), user(3, edad=150, nombre="")],
    ORDERS: [
        order(100, 1),
        order(100, 1, estado="Cancelado"),
        order(200, 2),
        order(300, 3, total="n/d"),
    ],
    LINES: [
        line(1, 100, 10),
        line(2, 100, 20),
        line(3, 200, 10),
        line(4, 100, 10, cantidad=0),
        line(5, 100, 10),
    ],
}
EXPECTED_KEYS = {
    "categorias": [1],
    "productos": [10],
    "usuarios": [1],
    "pedidos": [100],
    "detalle_pedido": [1, 5],
}
EXPECTED_QUARANTINED = {
    CATEGORIES: [],
    PRODUCTS: [(1, "orphan", "categoria_id:orphan")],
    USERS: [(2, "invalid", "nombre:required,edad:range")],
    ORDERS: [
        (2, "orphan", "usuario_id:orphan"),
        (3, "orphan", "usuario_id:orphan,total:type"),
    ],
    LINES: [
        (1, "orphan", "producto_id:orphan"),
        (2, "orphan", "pedido_id:orphan"),
        (3, "invalid", "cantidad:range"),
    ],
}


def batches(spark, records):
    return {
        table.name: make_batch(spark, table, rows) for table, rows in records.items()
    }


def get_stored_keys(warehouse):
    return {
        table.name: sorted(row[0] for row in collect_rows(warehouse.table(table.name)))
        for table in TABLES
    }


def assert_fully_loaded(warehouse):
    assert get_stored_keys(warehouse) == EXPECTED_KEYS
    for table, expected in EXPECTED_QUARANTINED.items():
        assert_same_rows(
            warehouse.quarantined(table).select("seq", "outcome", "reasons"), expected
        )


@pytest.mark.parametrize(("most_keys", "is_shuffled"), [(2, False), (1, True)])
def test_batch_is_shuffled_only_if_missing_parent_keys_exceed_broadcast_limit(
    spark, monkeypatch, most_keys, is_shuffled
):
    monkeypatch.setattr("trastienda.operators.joins.MAX_BROADCAST_KEYS", most_keys)
    stored_tables = make_shop_tables(
        spark, productos=[product(10, 1)], pedidos=[order(100, 1)]
    )
    foreign_keys = [
        (100, 10),
        (100, 10),
        (100, 20),
        (200, 10),
        (200, 20),
        (None, 10),
        (100, None),
    ]
    batch = make_batch(
        spark,
        LINES,
        [line(n, *parent_ids) for n, parent_ids in enumerate(foreign_keys)],
    )
    plans = []

    def capture_plan_and_materialize(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    with setting(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        validation = BatchValidation(
            LINES, batch, stored_tables, capture_plan_and_materialize
        )
    assert ("Exchange hashpartitioning" in plans[-1]) == is_shuffled
    assert_same_rows(
        validation.rows.select("detalle_id", "has_pedido_id", "has_producto_id"),
        [
            (n, pedido_id == 100, producto_id == 10)
            for n, (pedido_id, producto_id) in enumerate(foreign_keys)
        ],
    )
