from datetime import date
from pathlib import Path

import pytest

from tests.support import (
    make_batch,
    category,
    line,
    order,
    product,
    make_shop_tables,
    user,
    write_dataset,
)
from trastienda.plans.reports.queries import sales_fact_table
from trastienda.schema import LINES, ORDERS
from trastienda.sources.tables import Table

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)

ROWS = {
    "categorias": [category(1, "Libros"), category(2, "Hogar")],
    "productos": [product(10, 1), product(20, 2)],
    "usuarios": [user(1), user(2, nombre="Luis", apellido="Paz"), user(3)],
    "pedidos": [
        order(100, 1, "2024-01-05", "100.00"),
        order(101, 1, "2024-01-20", "40.00", estado="Cancelado"),
        order(102, 2, "2024-02-01", "10.01"),
        order(103, 2, "2024-02-29", "10.00", estado="Pendiente"),
    ],
    "detalle_pedido": [
        line(1, 100, 10, "30.00", cantidad=2),
        line(2, 100, 10, "20.00"),
        line(3, 100, 20, "45.00"),
        line(4, 101, 20, "35.00"),
        line(5, 102, 10, "9.00"),
    ],
}
NEW_ORDERS = [order(104, 3, "2024-03-01"), order(105, 2, "2023-12-31", "5.00")]
NEW_LINES = [line(6, 102, 10), line(7, 103, 10), line(8, 104, 10)]


@pytest.fixture(scope="module")
def shop(spark):
    return make_shop_tables(spark, **ROWS)


@pytest.fixture(scope="module")
def grown(spark):
    updated_tables = {
        "pedidos": ROWS["pedidos"] + NEW_ORDERS,
        "detalle_pedido": ROWS["detalle_pedido"] + NEW_LINES,
    }
    return make_shop_tables(spark, **ROWS | updated_tables)


def load_new_rows(warehouse):
    for table, records in ((ORDERS, NEW_ORDERS), (LINES, NEW_LINES)):
        warehouse.load(table, make_batch(warehouse.spark, table, records))


def test_fact_table_is_partitioned_by_month_and_drops_stale_partitions(spark, tmp_path):
    def write_and_list_partitions(orders):
        sales_fact_table(
            spark, write_dataset(tmp_path, ROWS | {"pedidos": orders}), str(tmp_path)
        )
        [table_dir] = Table(spark, str(tmp_path / "sales_facts")).folders()
        return sorted(path.name for path in Path(table_dir).glob("mes=*"))

    assert write_and_list_partitions(ROWS["pedidos"]) == [
        "mes=2024-01-01",
        "mes=2024-02-01",
    ]
    assert write_and_list_partitions(ROWS["pedidos"][:1]) == ["mes=2024-01-01"]
