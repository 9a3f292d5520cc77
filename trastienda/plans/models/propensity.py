"""Propensity models for order cancellation and repeat purchases."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.runtime import materialize_counted
from trastienda.schema import CANCELLED, DELIVERED
from trastienda.sources.dataset import Shop

# Features as SQL expressions. Numbers are used as is, strings and booleans are categorical, and nulls are ignored.
_ORDER_FEATURES = {
    "size": "ln(1 + greatest(total, 0))",
    "shipping": "double(costo_envio)",
    "free_shipping": "costo_envio = 0",
    "discounted": "descuento > 0",
    "with_coupon": "cupon_id IS NOT NULL",
    "shipped": "direccion_envio_id IS NOT NULL",
    "branch": "string(sucursal_id)",
    "account_state": "estado_cuenta",
    "account_age": "ln(1 + greatest(datediff(fecha_pedido, fecha_registro), 0))",
}
_CUSTOMER_FEATURES = {
    "recency": "ln(idle_days)",
    "frequency": "ln(past_orders)",
    "tenure": "ln(tenure_days)",
    "last_quarter": "ln(1 + quarter_orders)",
    "last_year": "ln(1 + year_orders)",
    "overdue": "ln(1 + idle_days * past_orders / tenure_days)",
}


def cancellation_risk(shop: Shop, cutoff: date) -> DataFrame:
    """Predict ``p_cancel`` for orders on or after ``cutoff``, training on earlier delivered or cancelled orders."""
    orders = shop.orders.join(shop.users, "usuario_id", "left")
    closed_orders = orders.filter(
        f"fecha_pedido < DATE'{cutoff}' AND estado IN ('{CANCELLED}', '{DELIVERED}')"
    )
    predictions = _predict_probability(
        closed_orders.withColumn("label", F.expr(f"estado = '{CANCELLED}'")),
        orders.filter(f"fecha_pedido >= DATE'{cutoff}'"),
        _ORDER_FEATURES,
    )
    return predictions.selectExpr(
        "pedido_id", "usuario_id", "fecha_pedido", "chance AS p_cancel"
    )


def repeat_purchase(shop: Shop, cutoff: date, horizon_days: int) -> DataFrame:
    """Predict ``p_repeat``, the probability that each existing customer orders in the ``horizon_days`` from ``cutoff``.

    The model is trained on features as of one horizon earlier, so that the labels are known by the cutoff.
    """
    orders = shop.orders.filter(f"fecha_pedido < DATE'{cutoff}'")
    train_df, scoring_df = (
        _labeled_customer_history(orders, as_of_date).join(
            shop.users.select("usuario_id"), "usuario_id"
        )
        for as_of_date in (cutoff - timedelta(horizon_days), cutoff)
    )
    predictions = _predict_probability(train_df, scoring_df, _CUSTOMER_FEATURES)
    return predictions.selectExpr(
        "usuario_id", "past_orders", "ultimo_pedido", "chance AS p_repeat"
    )


def _labeled_customer_history(orders: DataFrame, as_of_date: date) -> DataFrame:
    """Aggregate each customer's orders before ``as_of_date``; ``label`` is whether they have one on or after it."""
    return (
        orders.withColumn(
            "days_before", F.expr(f"datediff(DATE'{as_of_date}', fecha_pedido)")
        )
        .groupBy("usuario_id")
        .agg(
            F.expr("count_if(days_before > 0) AS past_orders"),
            F.expr("count_if(days_before BETWEEN 1 AND 90) AS quarter_orders"),
            F.expr("count_if(days_before BETWEEN 1 AND 365) AS year_orders"),
            F.expr("max(fecha_pedido) FILTER (WHERE days_before > 0) AS ultimo_pedido"),
            F.expr("min(days_before) FILTER (WHERE days_before > 0) AS idle_days"),
            F.expr("max(days_before) AS tenure_days"),
            F.expr("min(days_before) <= 0 AS label"),
        )
        .filter("past_orders > 0")
    )


def _predict_probability(
    train_df: DataFrame, scoring_df: DataFrame, features: Mapping[str, str]
) -> DataFrame:
    """Fit a logistic regression and add the probability of a true ``label`` to ``scoring_df`` as ``chance``.

    The probability defaults to 0.5 if ``train_df`` is empty. Feature hashing avoids collecting a vocabulary and
    needs no special handling for unseen values.
    """
    feature_exprs = [f"{expression} AS {name}" for name, expression in features.items()]
    train_df, n_train_rows = materialize_counted(
        train_df.selectExpr("double(label) AS label", *feature_exprs)
    )
    if not n_train_rows:
        return scoring_df.withColumn("chance", F.lit(0.5))
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=1 << 14
    )
    model = LogisticRegression(
        family="binomial", regParam=0.005, maxIter=50, tol=1e-4
    ).fit(hasher.transform(train_df))
    predictions = model.transform(
        hasher.transform(scoring_df.selectExpr("*", *feature_exprs))
    )
    return predictions.withColumn("chance", vector_to_array(F.col("probability"))[1])
