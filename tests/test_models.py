"""Evaluate models on holdout data and check that it does not leak into training."""

import random
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    timestamp_at,
    call,
    connect_duckdb,
    make_df,
    incoming,
    line,
    order,
    product,
    collect_rows,
    make_shop_tables,
    user,
)
from trastienda.plans.models import queries
from trastienda.plans.models.anomalies import unusual_orders
from trastienda.plans.models.call_reasons import call_reasons, reasons_by_month
from trastienda.plans.models.catalogue import suggest_categories
from trastienda.plans.models.customers import estimate_ages, segments
from trastienda.plans.models.forecast import revenue_forecast
from trastienda.plans.models.propensity import cancellation_risk, repeat_purchase
from trastienda.plans.models.recommendations import (
    AFFINITY_BOOST,
    PRIOR_PURCHASES,
    recommend,
)
from trastienda.sources.dataset import Dataset, DataFrameShop

CUTOFF = date(2024, 7, 1)


@pytest.fixture
def judge(spark, data_root):
    """Return a function that runs a query on the largest dataset, then SQL over its ``result`` and the input tables."""

    def evaluate(query, sql):
        data_dir = str(data_root / "sf0.1")
        return (
            connect_duckdb(data_dir, result=query(spark, data_dir).toArrow())
            .sql(sql)
            .fetchall()
        )

    return evaluate


def area_under_curve(predictions):
    positives, negatives = (
        np.sort([score for score, label in predictions if label == target])
        for target in (True, False)
    )
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.sum() / (2 * len(positives) * len(negatives))


def test_cancellation_model_meets_auc_threshold(judge):
    closed_orders_sql = "FROM result JOIN pedidos USING (pedido_id) WHERE estado IN ('Cancelado', 'Entregado')"
    predictions = judge(
        queries.predict_order_cancellation,
        f"SELECT p_cancel, estado = 'Cancelado' {closed_orders_sql}",
    )
    assert area_under_curve(predictions) >= 0.62


def test_repeat_purchase_model_meets_auc_threshold(judge):
    repeat_buyers_sql = "SELECT usuario_id FROM pedidos WHERE fecha_pedido - DATE '2024-10-01' BETWEEN 0 AND 89"
    predictions = judge(
        queries.predict_repeat_purchase,
        f"SELECT p_repeat, usuario_id IN ({repeat_buyers_sql}) FROM result",
    )
    assert area_under_curve(predictions) >= 0.78


def test_segments_form_compact_clusters(judge):
    rows = judge(
        queries.segment_customers,
        "SELECT segment, idle_days, total_pedidos, gasto_total FROM result",
    )
    labels, points = np.array([row[0] for row in rows]), np.log1p(
        np.array([row[1:] for row in rows], float).clip(0)
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    distances = np.array(
        [
            ((points - points[labels == k].mean(axis=0)) ** 2).sum(axis=1)
            for k in range(5)
        ]
    )
    assert (distances.argmin(axis=0) == labels).mean() >= 0.95
    assert np.choose(labels, distances).sum() <= 0.35 * (points**2).sum()


def test_age_imputation_outperforms_median_baseline(judge):
    median_sql = (
        "SELECT median(edad) FROM usuarios WHERE fecha_registro < DATE '2024-01-01'"
    )
    relative_mae_sql = f"SELECT avg(abs(edad - estimated_edad)) / avg(abs(edad - ({median_sql}))) FROM result"
    assert judge(queries.impute_customer_age, relative_mae_sql)[0][0] <= 0.85


def test_revenue_forecast_meets_wape_threshold(judge):
    wape_sql = "SELECT sum(abs(forecast - actual)) / sum(actual) FROM result"
    assert judge(queries.forecast_category_revenue, wape_sql)[0][0] <= 0.2


def test_category_suggestions_meet_accuracy_threshold(judge):
    accuracy_sql = """SELECT avg(CAST(given_categoria_id = suggested_categoria_id AS INTEGER)) FROM result
        WHERE given_categoria_id IN (SELECT categoria_id FROM productos)"""
    assert judge(queries.infer_product_category, accuracy_sql)[0][0] >= 0.85


def test_recommendation_hit_rate_meets_popularity_baseline(judge):
    hits_sql = """
        WITH bought AS (
            SELECT DISTINCT usuario_id, producto_id, fecha_pedido >= DATE '2024-10-01' AS later
            FROM pedidos JOIN detalle_pedido USING (pedido_id)
        ), popular AS (
            SELECT producto_id, count(*) AS n FROM bought JOIN productos USING (producto_id)
            WHERE activo AND NOT later GROUP BY ALL ORDER BY n DESC LIMIT 300
        ), plain AS (
            FROM (FROM (SELECT DISTINCT usuario_id FROM result), popular)
            ANTI JOIN (FROM bought WHERE NOT later) USING (usuario_id, producto_id)
            QUALIFY row_number() OVER (PARTITION BY usuario_id ORDER BY n DESC) <= 10
        )
        SELECT
            (SELECT count(DISTINCT usuario_id) FROM result JOIN bought USING (usuario_id, producto_id) WHERE later),
            (SELECT count(DISTINCT usuario_id) FROM plain JOIN bought USING (usuario_id, producto_id) WHERE later)"""
    [(model_hits, baseline_hits)] = judge(queries.recommend_products, hits_sql)
    assert model_hits >= baseline_hits


@pytest.mark.parametrize(
    "max_broadcast_rows", [35, 1_000], ids=["heads broadcast", "whole lists broadcast"]
)
def test_recommendations_match_brute_force_top_k(spark, max_broadcast_rows):
    rng = random.Random(1)
    category_by_product = {key: key % 4 for key in range(40)}
    active_ids = {key for key in category_by_product if key % 7}
    purchases = {
        buyer: {int(45 * rng.random() ** 2) for _ in range(rng.randint(1, 15))}
        for buyer in range(30)
    }
    purchases |= {30: set(range(38)), 31: set(category_by_product), 32: {44}}
    shop = make_shop_tables(
        spark,
        productos=[
            product(key, category_id, activo=key in active_ids)
            for key, category_id in category_by_product.items()
        ],
        pedidos=[
            *(order(buyer, buyer) for buyer in purchases),
            order(99, 0, str(CUTOFF)),
        ],
        detalle_pedido=[
            line(0, 99, 39),
            *(line(1, buyer, key) for buyer, keys in purchases.items() for key in keys),
        ],
    )

    buyer_counts = Counter(key for keys in purchases.values() for key in keys)
    expected = []
    for buyer, keys in purchases.items():
        category_counts = Counter(category_by_product.get(key) for key in keys)
        boost = {
            category_id: 1 + AFFINITY_BOOST * n / (len(keys) + PRIOR_PURCHASES)
            for category_id, n in category_counts.items()
        }
        ranked = sorted(
            (-(1 + buyer_counts[key]) * boost.get(category_by_product[key], 1.0), key)
            for key in active_ids - keys
        )
        expected += [
            (buyer, rank, key, -score)
            for rank, (score, key) in enumerate(ranked[:5], 1)
        ]
    assert_same_rows(recommend(shop, CUTOFF, 5, max_broadcast_rows), expected)


@pytest.mark.parametrize(
    ("model", "table", "column", "scrambled"),
    [
        (
            lambda shop: cancellation_risk(shop, CUTOFF),
            "pedidos",
            "estado",
            "'Cancelado'",
        ),
        (lambda shop: repeat_purchase(shop, CUTOFF, 90), "pedidos", "usuario_id", "2"),
        (
            lambda shop: estimate_ages(shop, CUTOFF).drop("edad"),
            "usuarios",
            "edad",
            "99",
        ),
    ],
    ids=["cancellation", "repeat purchase", "age"],
)
def test_post_cutoff_data_does_not_leak_into_scores(
    spark, odd_dir, model, table, column, scrambled
):
    dataset = Dataset(spark, odd_dir)
    date_col = "fecha_registro" if table == "usuarios" else "fecha_pedido"
    modified_df = dataset.table(table).withColumn(
        column, F.expr(f"IF({date_col} >= DATE'{CUTOFF}', {scrambled}, {column})")
    )
    scores = collect_rows(model(dataset))
    assert scores and all(row[-1] is not None for row in scores)
    assert_same_rows(
        model(DataFrameShop({table: modified_df}, otherwise=dataset)), scores
    )


def test_models_handle_single_training_example(spark):
    shop = make_shop_tables(
        spark,
        usuarios=[user(1, edad=30), user(2)],
        pedidos=[order(1, 1), order(2, 2, "2024-08-01")],
        detalle_pedido=[line(1, 1, 1), line(2, 2, 1)],
    )
    assert cancellation_risk(shop, CUTOFF).first().p_cancel == 0
    assert estimate_ages(shop, CUTOFF).first().estimated_edad == pytest.approx(30)
    assert collect_rows(
        segments(make_shop_tables(spark, usuarios=[user(1)], pedidos=[order(1, 1)]), 5)
    ) == [(1, 0, 1, 10, 0)]


def test_forecast_applies_seasonality_to_current_level(spark):
    months = [date(year, month, 1) for year in (2023, 2024) for month in range(1, 13)]
    seasonal_rows = [
        ("Libros", month, (month.year - 2022) * (300 if month.month == 8 else 100))
        for month in months
    ]
    edge_cases = [
        ("Nueva", date(2024, 6, 1), 40),
        ("Futura", CUTOFF, 5),
        ("Devuelta", date(2024, 6, 1), -5),
    ]
    forecast = revenue_forecast(
        make_df(
            spark,
            "categoria string, mes date, ingresos int",
            seasonal_rows + edge_cases,
        ),
        CUTOFF,
        2,
    )
    assert_same_rows(
        forecast.selectExpr(
            "categoria", "month(mes)", "history_months", "actual", "forecast"
        ),
        [
            ("Libros", 7, 18, 200, 200.0),
            ("Libros", 8, 18, 600, 600.0),
            ("Nueva", 7, 1, 0, 40.0),
            ("Nueva", 8, 1, 0, 120.0),
            ("Devuelta", 7, 1, 0, 0.0),
            ("Devuelta", 8, 1, 0, 0.0),
        ],
    )


def test_category_suggestion_uses_text_and_ignores_given_category(spark):
    stored_df = make_df(
        spark,
        "productos",
        [product(1, 10, nombre="Balón azul"), product(2, -20, nombre="Novela azul")],
    )
    unnamed_product = product(None, None, nombre=None, descripcion="balón")
    batch = [product(1, 10), product(3, 10, nombre="NOVELA roja"), unnamed_product]
    suggestions = suggest_categories(
        stored_df, make_df(spark, "productos_lote", map(incoming, range(3), batch))
    )
    assert_same_rows(
        suggestions.select("seq", "suggested_categoria_id"), [(1, -20), (2, 10)]
    )


def test_order_anomalies_use_per_customer_baseline(spark):
    small_orders = [order(key, 1, amount=str(10 + key % 3)) for key in range(200)]
    large_orders = [order(key, 2, amount=str(5000 + key)) for key in range(200, 400)]
    shop = make_shop_tables(
        spark,
        pedidos=[
            *small_orders,
            *large_orders,
            order(900, 1, amount="5200"),
            order(901, 3, amount="5200"),
        ],
    )
    anomalies = unusual_orders(shop, 3.5).selectExpr(
        "pedido_id", "reason", "deviation > 0"
    )
    assert collect_rows(anomalies) == [(900, "amount", True)]


# Synthetic complaints covering three common topics and one rare topic.
COMPLAINTS = [
    ["paquete perdido", "entrega tardía", "repartidor ausente"],
    ["cobro doble", "factura errónea", "tarjeta rechazada"],
    ["pantalla rota", "motor ruidoso", "pieza suelta"],
    ["batería hinchada", "humo blanco"],
]


def get_caller_topic(user_id):
    return 3 if user_id <= 4 else user_id % 3


def make_synthetic_calls(opening):
    rng = random.Random(1)
    calls = [
        call(0, 0),
        call(0, 1, "Agente: Hola.\nAgente: ¿Motivo?\nCliente: paquete perdido"),
    ]
    calls.append(call(0, 2, "Cliente: Muchas gracias."))
    for user_id in range(1, 1001):
        complaint = ". ".join(rng.sample(COMPLAINTS[get_caller_topic(user_id)], 2))
        small_talk = rng.sample(
            ["Muchas gracias.", "Adiós.", "Vivo en Santa Marta Alta del Valle Verde."],
            2,
        )
        transcript = "\nAgente: ¿Algo más?\nCliente: ".join(
            [f"{opening}\nCliente: {complaint}", *small_talk]
        )
        calls.append(call(user_id, 0, transcript, timestamp_at(0, -(user_id % 2))))
    return calls


@pytest.mark.parametrize(
    "opening", ["Agente: Hola.", "Agente: Hola.\nAgente: ¿En qué puedo ayudarle?"]
)
def test_call_reasons_recovers_topics_regardless_of_transcript_position(spark, opening):
    calls = make_synthetic_calls(opening)
    rows = sorted(call_reasons(make_df(spark, "llamadas", calls * 2)).collect())
    assert len(rows) == len(calls)
    assert [row[:2] for row in rows if row.reason_id is None] == [(0, 0), (0, 2)]
    assert "paquete" in rows[1].keywords
    assignments = {
        (get_caller_topic(row.usuario_id), row.reason_id, row.keywords)
        for row in rows[3:]
    }
    assert {
        topic_id: set(keywords.split(", ")) for topic_id, _, keywords in assignments
    } == {
        topic_id: set(" ".join(phrases).split())
        for topic_id, phrases in enumerate(COMPLAINTS)
    }
    assert sorted(reason for _, reason, _ in assignments) == [0, 1, 2, 3]


def test_each_call_is_counted_once_in_its_utc_month(spark):
    counts = (
        reasons_by_month(
            make_df(spark, "llamadas", make_synthetic_calls("Agente: ¿Diga?") * 2)
        )
        .drop("keywords")
        .collect()
    )
    february = date(2025, 2, 1)
    march = date(2025, 3, 1)
    expected = {
        (reason, month, 2 if reason == 3 else 166)
        for reason in range(4)
        for month in (february, march)
    }
    assert set(map(tuple, counts)) == {*expected, (0, None, 1), (None, None, 2)}


def test_age_model_category_features_do_not_collide(spark):
    ages = {1: 20, 129: 70, 0: 35, 999: 55}
    buyers = list(enumerate(list(ages) * 11))
    shop = make_shop_tables(
        spark,
        productos=[product(product_id, product_id) for product_id in (1, 129, 0)],
        usuarios=[
            user(key, edad=ages[product_id] if key >= len(ages) else None)
            for key, product_id in buyers
        ],
        pedidos=[order(key, key) for key, _ in buyers],
        detalle_pedido=[line(key, key, product_id) for key, product_id in buyers],
    )
    estimates = [
        row.estimated_edad for row in sorted(estimate_ages(shop, CUTOFF).collect())
    ]
    assert estimates == pytest.approx(list(ages.values()), abs=1)


@pytest.mark.parametrize("complaints", [["paquete"], ["paquete", "paquete roto"]])
def test_near_duplicate_calls_are_assigned_a_reason(spark, complaints):
    calls = [
        call(key, 0, f"Cliente: {complaint}")
        for key, complaint in enumerate(complaints * 5)
    ]
    reason_counts = (
        call_reasons(make_df(spark, "llamadas", calls)).groupBy("reason_id").count()
    )
    assert_same_rows(reason_counts, [(reason, 5) for reason in range(len(complaints))])
