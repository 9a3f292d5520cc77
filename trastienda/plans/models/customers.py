"""Customer segmentation and age estimation from purchase history."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.operators.ordered import ScanMeasures, scan_in_order
from trastienda.plans.models.scaling import with_standard_scores
from trastienda.plans.reports.sales import customer_value
from trastienda.runtime import materialize, materialize_counted
from trastienda.sources.dataset import Shop

# Smoothing term: category shares shrink towards zero unless a customer has far more order lines than this.
_PRIOR_LINES = 4

# Default estimate when there are no known ages to train on.
_FALLBACK_AGE = 40.0


def segments(shop: Shop, k: int, seed: int = 1) -> DataFrame:
    """Cluster customers with k-means on log-transformed, standardised recency, frequency and spend (RFM)."""
    customers = materialize(
        customer_value(shop).select(
            "usuario_id", "ultimo_pedido", "total_pedidos", "gasto_total"
        )
    )
    max_date = F.lit(customers.selectExpr("max(ultimo_pedido)").first()[0]).cast("date")
    measures = ["idle_days", "total_pedidos", "gasto_total"]
    customers = customers.withColumn(
        "idle_days", F.datediff(max_date, "ultimo_pedido")
    ).select("usuario_id", *measures)

    log_exprs = {f"{name}_score": f"ln(1 + greatest({name}, 0))" for name in measures}
    feature_df = with_standard_scores(customers, log_exprs).withColumn(
        "features", array_to_vector(F.array(*log_exprs))
    )
    # Spark's k-means fails unless at least two points differ.
    if feature_df.filter(" OR ".join(f"{score} <> 0" for score in log_exprs)).isEmpty():
        return customers.withColumn("segment", F.lit(0))
    model = KMeans(k=k, seed=seed, maxIter=40, tol=0.01, predictionCol="segment").fit(
        feature_df
    )
    return model.transform(feature_df).select(*customers.columns, "segment")


def estimate_ages(shop: Shop, cutoff: date) -> DataFrame:
    """Estimate an age from 0 to 120 for each buyer whose age is null or who registered on or after ``cutoff``.

    A ridge regression on category purchase shares is trained on the remaining buyers. Known ages of recently
    registered buyers are held out from training, so they can be used to evaluate the estimates.
    """
    # Each category gets its own feature index, starting at 1. Index 0 is reserved for unknown products.
    categories = shop.products.select("categoria_id").distinct()
    indexed_categories = scan_in_order(
        categories, [], ["categoria_id"], ScanMeasures(running={"slot": "1"})
    )
    category_index, n_categories = materialize_counted(indexed_categories)
    category_counts = (
        shop.lines.join(shop.orders, "pedido_id")
        .join(shop.products.join(category_index, "categoria_id"), "producto_id", "left")
        .groupBy("usuario_id", F.expr("int(coalesce(slot, 0)) AS slot"))
        .agg(F.expr("count(*) AS n"))
        .groupBy("usuario_id")
        .agg(
            F.expr("map_from_entries(collect_list(struct(slot, n))) AS mix"),
            F.expr("sum(n) AS n_lines"),
        )
    )
    buyers = materialize(
        category_counts.join(shop.users, "usuario_id").selectExpr(
            "usuario_id",
            "edad",
            "mix",
            "n_lines",
            f"edad IS NOT NULL AND fecha_registro < DATE'{cutoff}' AS teaches",
        )
    )
    shares_expr = f"transform(sequence(0, {n_categories}), i -> coalesce(mix[i], 0) / (n_lines + {_PRIOR_LINES}))"
    buyers = buyers.withColumn("features", array_to_vector(F.expr(shares_expr)))
    train_df = buyers.filter("teaches")
    scoring_df = buyers.filter("NOT teaches")
    if train_df.isEmpty():
        predictions = scoring_df.withColumn("prediction", F.lit(_FALLBACK_AGE))
    else:
        predictions = (
            LinearRegression(labelCol="edad", regParam=0.1)
            .fit(train_df)
            .transform(scoring_df)
        )
    return predictions.selectExpr(
        "usuario_id", "edad", "least(greatest(prediction, 0D), 120D) AS estimated_edad"
    )
