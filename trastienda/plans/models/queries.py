"""Model queries over a dataset's tables. Where there is a cutoff, data on or after it is excluded from training."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trastienda.plans.models import (
    anomalies,
    call_reasons,
    catalogue,
    customers,
    forecast,
    propensity,
    recommendations,
)
from trastienda.plans.reports.sales import category_sales
from trastienda.schema import PRODUCTS
from trastienda.sources.dataset import Dataset


def predict_order_cancellation(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Predict the cancellation probability of each order placed on or after the cutoff."""
    return propensity.cancellation_risk(Dataset(spark, data_dir), cutoff)


def predict_repeat_purchase(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2024, 10, 1),
    horizon_days: int = 90,
) -> DataFrame:
    """Predict the probability that each customer orders again in the ``horizon_days`` from the cutoff."""
    return propensity.repeat_purchase(Dataset(spark, data_dir), cutoff, horizon_days)


def segment_customers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Cluster customers into ``k`` segments by recency, frequency and spend."""
    return customers.segments(Dataset(spark, data_dir), k)


def impute_customer_age(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 1, 1)
) -> DataFrame:
    """Impute missing ages from purchases, also scoring buyers registered on or after the cutoff as a holdout set."""
    return customers.estimate_ages(Dataset(spark, data_dir), cutoff)


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 10, 1), n: int = 10
) -> DataFrame:
    """Recommend the top ``n`` active products that each customer has not bought yet."""
    return recommendations.recommend(Dataset(spark, data_dir), cutoff, n)


def forecast_category_revenue(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2024, 10, 1),
    months: int = 3,
) -> DataFrame:
    """Forecast each category's delivered revenue for ``months`` months from the cutoff, alongside the actuals."""
    return forecast.revenue_forecast(
        category_sales(Dataset(spark, data_dir)), cutoff, months
    )


def infer_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for each new product in the batch, which can be used to repair orphan products."""
    dataset = Dataset(spark, data_dir)
    return catalogue.suggest_categories(dataset.products, dataset.batch(PRODUCTS))


def discover_call_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover call reasons from the transcripts and count calls per reason and month."""
    return call_reasons.reasons_by_month(Dataset(spark, data_dir).calls)


def flag_unusual_orders(
    spark: SparkSession, data_dir: str, threshold: float = 3.5
) -> DataFrame:
    """Return orders that are outliers for their customer and warrant manual review."""
    return anomalies.unusual_orders(Dataset(spark, data_dir), threshold)
