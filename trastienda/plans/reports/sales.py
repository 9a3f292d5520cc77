"""The shop's three standard sales reports.

Lines are pre-aggregated by order, and orders by user before joining to users. This reduces shuffle size, mitigates
key skew, and replaces each distinct count of orders with a plain count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.functions.dates import month_bucket
from trastienda.functions.money import mean_money, sum_money
from trastienda.functions.text import full_name
from trastienda.runtime import repartition_by_keys
from trastienda.schema import CANCELLED, DELIVERED
from trastienda.sources.dataset import Shop

LINES_PER_TASK = 500_000


def order_month() -> Column:
    return month_bucket("fecha_pedido").alias("mes")


def filter_by_status(orders: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Return orders with the given status. The match is case- and whitespace-sensitive."""
    return orders.filter(F.col("estado") == status)


def product_categories(shop: Shop) -> DataFrame:
    """Return each product with its category name as ``categoria``, including inactive products and categories."""
    categories = shop.categories.selectExpr("categoria_id", "nombre AS categoria")
    return shop.products.select("producto_id", "categoria_id").join(
        categories, "categoria_id"
    )


def delivered_by_order_and_category(shop: Shop) -> DataFrame:
    """Aggregate line count, units and revenue per delivered order and category, with the order's user and month.

    Small inputs reuse the partitioning of the join with orders, so the aggregation needs no extra shuffle.
    Large inputs are repartitioned to one task per ``LINES_PER_TASK`` lines to bound per-task aggregation state.
    """
    lines = shop.lines
    orders = filter_by_status(shop.orders).select(
        "pedido_id", "usuario_id", order_month()
    )
    delivered_lines = lines.join(product_categories(shop), "producto_id").join(
        orders, "pedido_id"
    )
    return (
        repartition_by_keys(
            delivered_lines,
            ["pedido_id", "categoria"],
            tasks=1 + lines.count() // LINES_PER_TASK,
        )
        .groupBy("pedido_id", "categoria", "mes")
        .agg(
            F.expr("count(*) AS n_lines"),
            F.expr("sum(cantidad) AS unidades"),
            F.expr("sum(subtotal) AS ingresos"),
            F.expr("max(usuario_id) AS usuario_id"),
        )
    )


def category_sales(shop: Shop) -> DataFrame:
    """Aggregate delivered orders, units and line revenue by month and category. Orders count once per category."""
    return (
        delivered_by_order_and_category(shop)
        .groupBy("mes", "categoria")
        .agg(
            F.expr("count(*) AS num_pedidos"),
            F.expr("sum(unidades) AS unidades_vendidas"),
            sum_money("ingresos").alias("ingresos"),
        )
    )


def line_totals(lines: DataFrame) -> DataFrame:
    """Compute ``n_lines`` and ``lines_subtotal`` per order."""
    return lines.groupBy("pedido_id").agg(
        F.expr("count(*) AS n_lines"), F.expr("sum(subtotal) AS lines_subtotal")
    )


def status_counts(weight: str = "1") -> list[Column]:
    """Build total, delivered and cancelled order counts, weighting each row by the SQL expression ``weight``."""
    return [
        F.expr(f"sum({weight}) AS total_pedidos"),
        F.expr(f"sum(IF(estado = '{DELIVERED}', {weight}, 0)) AS pedidos_entregados"),
        F.expr(f"sum(IF(estado = '{CANCELLED}', {weight}, 0)) AS pedidos_cancelados"),
    ]


def monthly_volume(shop: Shop) -> DataFrame:
    """Aggregate orders, deliveries, cancellations, gross line revenue and average order value by month.

    Orders of any status are included. The report is defined at order-line grain: orders without lines are excluded,
    and ``ticket_promedio`` weights each order's total by its line count.
    """
    return (
        shop.orders.join(line_totals(shop.lines), "pedido_id")
        .groupBy(order_month())
        .agg(
            *status_counts(),
            sum_money("lines_subtotal").alias("ingresos_brutos"),
            mean_money(F.expr("sum(total * n_lines)"), F.sum("n_lines")).alias(
                "ticket_promedio"
            ),
        )
    )


def order_totals(orders: DataFrame) -> DataFrame:
    """Compute ``total_pedidos``, ``gasto_total`` and ``ultimo_pedido`` per user."""
    return orders.groupBy("usuario_id").agg(
        F.expr("count(*) AS total_pedidos"),
        sum_money("total").alias("gasto_total"),
        F.expr("max(fecha_pedido) AS ultimo_pedido"),
    )


def build_customer_report(
    totals: DataFrame, users: DataFrame, *extra_columns: str
) -> DataFrame:
    """Join :func:`order_totals` to users and select the customer report columns, followed by ``extra_columns``."""
    return totals.join(users, "usuario_id").select(
        "usuario_id",
        full_name("nombre", "apellido").alias("cliente"),
        "pais",
        "ciudad",
        "genero",
        "total_pedidos",
        "gasto_total",
        mean_money(F.col("gasto_total"), F.col("total_pedidos")).alias(
            "ticket_promedio"
        ),
        "ultimo_pedido",
        *extra_columns,
    )


def customer_value(shop: Shop) -> DataFrame:
    """Compute order count, spend, average order value and latest order date for each user with orders.

    Cancelled orders are included.
    """
    return build_customer_report(order_totals(shop.orders), shop.users)


def sales_facts(shop: Shop) -> DataFrame:
    """Join each order line to its order, customer, product and category, dropping lines missing any of them."""
    orders = shop.orders.select(
        "pedido_id", "usuario_id", "fecha_pedido", order_month(), "estado"
    )
    customers = shop.users.select("usuario_id", "pais", "ciudad", "genero")
    products = shop.products.selectExpr(
        "producto_id", "nombre AS producto", "proveedor_id", "categoria_id"
    )
    categories = shop.categories.selectExpr("categoria_id", "nombre AS categoria")
    return (
        shop.lines.join(products.join(categories, "categoria_id"), "producto_id")
        .join(orders.join(customers, "usuario_id"), "pedido_id")
        .selectExpr(
            *(
                "detalle_id",
                "pedido_id",
                "usuario_id",
                "fecha_pedido",
                "mes",
                "estado",
                "pais",
                "ciudad",
                "genero",
            ),
            *(
                "producto_id",
                "producto",
                "proveedor_id",
                "categoria",
                "cantidad",
                "subtotal",
            ),
        )
    )
