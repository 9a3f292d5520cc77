"""Test the physical plan properties that determine whether a job scales."""

import re

import pytest

from tests.support import (
    assert_same_rows,
    category,
    line,
    order,
    product,
    collect_rows,
    setting,
    make_shop_tables,
    user,
)
from trastienda.catalog import all_queries
from trastienda.operators.constraints import flag_parent_exists
from trastienda.operators.joins import skew_join
from trastienda.operators.selection import first_per_key
from trastienda.plans.analytics.sales import by_demographic
from trastienda.plans.estimates.sketches import monthly_reach, ticket_quantiles
from trastienda.plans.reports.sales import category_sales, sales_facts
from trastienda.schema import ORDERS
from trastienda.sources.dataset import DataFrameShop

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
TINY_PARTITIONS_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}
# Spark splits a skewed partition by map task, so the upstream tasks must not be coalesced into one.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name", ["extract_call_profiles", "enrich_users", "clean_users", "validate_batch"]
)
def test_text_processing_uses_no_python_udfs(spark, odd_dir, name):
    assert not re.search(
        "Python|Pandas|InArrow", get_executed_plan(all_queries()[name](spark, odd_dir))
    )


@pytest.mark.parametrize("name", ["clean_users", "validate_batch"])
def test_row_level_transformations_do_not_shuffle(spark, odd_dir, name):
    assert "Exchange" not in get_executed_plan(all_queries()[name](spark, odd_dir))


@pytest.mark.parametrize(
    "name",
    ["enrich_users", "calls_matched_to_orders", "similar_customer_names"],
)
def test_unbounded_tables_avoid_forced_broadcasts_and_cartesian_products(
    spark, odd_dir, name
):
    with setting(spark, NO_BROADCAST_CONF):
        assert not re.search(
            "Broadcast|Cartesian",
            get_executed_plan(all_queries()[name](spark, odd_dir)),
        )


def test_first_per_key_applies_partial_limit_before_shuffle(spark):
    plan = get_executed_plan(
        first_per_key(
            spark.range(100).selectExpr("id", "id % 2 AS key"), ["key"], ["id"]
        )
    )
    assert re.search(r"Exchange.*WindowGroupLimit.*Partial", plan, re.DOTALL)


def test_skew_join_splits_skewed_partition(spark):
    df = spark.range(0, 20_000, numPartitions=4).selectExpr(
        "id", "IF(id % 10 = 0, id, 0) AS key"
    )
    with setting(spark, NO_BROADCAST_CONF | TINY_PARTITIONS_CONF):
        joined_df = skew_join(df, df.groupBy("key").count(), "key")
        assert len(joined_df.collect()) == 20_000
        assert "skew=true" in get_executed_plan(joined_df)


def test_category_sales_avoids_extra_shuffle_and_splits_skewed_order(spark):
    ids = spark.range(0, 20_000, numPartitions=4)
    lines = ids.selectExpr(
        "IF(id < 2000, id, 0) pedido_id", "id producto_id", "1 cantidad", "id subtotal"
    )
    tables = {
        "categorias": ids.selectExpr("id AS categoria_id", "string(id) AS nombre"),
        "productos": ids.selectExpr("id AS producto_id", "id % 2 AS categoria_id"),
        "pedidos": ids.selectExpr(
            "id pedido_id",
            "id usuario_id",
            "current_date() fecha_pedido",
            "'Entregado' estado",
        ),
        "detalle_pedido": lines,
    }
    with setting(spark, NO_BROADCAST_CONF | TINY_PARTITIONS_CONF | NO_COALESCE_CONF):
        report = category_sales(DataFrameShop(tables))
        assert sorted(row[1:4] for row in report.collect()) == [
            ("0", 1000, 10_000),
            ("1", 1001, 10_000),
        ]
    final_plan, _, initial_plan = get_executed_plan(report).partition("Initial Plan")
    assert re.search(r"skew=true\) \[pedido_id", final_plan)
    assert initial_plan and not re.search(
        r"Exchange hashpartitioning\(pedido_id#\w+, categoria", initial_plan
    )


@pytest.mark.parametrize("job", [category_sales, by_demographic])
@pytest.mark.parametrize(("n_orders", "n_tasks"), [(30, 10), (60, 19)])
def test_aggregation_partitions_scale_with_line_count(
    spark, monkeypatch, job, n_orders, n_tasks
):
    shop = make_shop_tables(
        spark,
        categorias=[category(0, "Libros"), category(1, "Libros"), category(2, "Hogar")],
        productos=[product(n, n) for n in range(3)],
        usuarios=[user(0), user(1)],
        pedidos=[order(n, n % 2) for n in range(n_orders)],
        detalle_pedido=[line(n, n // 3, n % 3) for n in range(3 * n_orders)],
    )
    baseline_rows = collect_rows(job(shop))
    monkeypatch.setattr(
        "trastienda.plans.reports.sales.LINES_PER_TASK", 10, raising=False
    )
    report = job(shop)
    assert re.search(
        rf"Exchange hashpartitioning\(pedido_id#\w+, categoria#\w+, {n_tasks}\)",
        get_executed_plan(report),
    )
    assert_same_rows(report, baseline_rows)
    assert_same_rows(
        report.selectExpr("categoria", "num_pedidos", "int(ingresos)"),
        [("Hogar", n_orders, 10 * n_orders), ("Libros", n_orders, 20 * n_orders)],
    )


@pytest.mark.parametrize(
    ("job", "keys"),
    [
        (category_sales, {"producto_id"}),
        (sales_facts, {"producto_id", "usuario_id"}),
        (monthly_reach, {"producto_id"}),
        (lambda shop: ticket_quantiles(shop, [50]), {"usuario_id"}),
        (
            lambda shop: flag_parent_exists(
                shop.orders, ORDERS, {"usuarios": shop.users}
            ),
            {"_child"},
        ),
    ],
    ids=["category report", "sales facts", "reach", "ticket quantiles", "foreign keys"],
)
def test_joins_on_skewed_product_or_user_keys_are_split(spark, job, keys):
    dim_ids = spark.range(200)
    fact_ids = spark.range(0, 8_000, numPartitions=4)
    skewed_key_expr = "IF(id < 200, id, 1)"
    order_exprs = [
        "current_date() AS fecha_pedido",
        "'Entregado' AS estado",
        "id AS total",
    ]
    line_exprs = ["id AS detalle_id", "1 AS cantidad", "id AS subtotal"]
    tables = {
        "categorias": dim_ids.selectExpr("id AS categoria_id", "string(id) AS nombre"),
        "productos": dim_ids.selectExpr(
            "id producto_id", "id % 2 categoria_id", "'Cosa' nombre", "1 proveedor_id"
        ),
        "usuarios": dim_ids.selectExpr(
            "id AS usuario_id", "'Perú' AS pais", "'Lima' AS ciudad", "'Otro' AS genero"
        ),
        "pedidos": fact_ids.selectExpr(
            "id AS pedido_id", f"{skewed_key_expr} AS usuario_id", *order_exprs
        ),
        "detalle_pedido": fact_ids.selectExpr(
            "id AS pedido_id", f"{skewed_key_expr} AS producto_id", *line_exprs
        ),
    }
    with setting(spark, NO_BROADCAST_CONF | TINY_PARTITIONS_CONF | NO_COALESCE_CONF):
        result = job(DataFrameShop(tables))
        assert result.collect()
    assert keys <= set(re.findall(r"skew=true\) \[(\w+)#", get_executed_plan(result)))
