"""Analytics jobs over a dataset's stored tables."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from trastienda.plans.analytics import amounts, customers, identity, products, sales
from trastienda.schema import USERS
from trastienda.sources.dataset import Dataset


def reconcile_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose amounts are inconsistent with their lines or with each other."""
    return amounts.find_unreconciled_orders(Dataset(spark, data_dir))


def audit_line_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines that distort revenue: incorrect subtotals and duplicates."""
    return amounts.find_suspect_lines(Dataset(spark, data_dir).lines)


def category_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly revenue per category, with growth, prior-year revenue and running totals."""
    return sales.revenue_trend(Dataset(spark, data_dir))


def sales_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly buyers, orders and spend by city, by country and overall."""
    return sales.by_geography(Dataset(spark, data_dir))


def category_sales_by_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category sales by gender and age group."""
    return sales.by_demographic(Dataset(spark, data_dir))


def branch_monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts, cancellations, and mean and median order value per branch and month."""
    return sales.branch_scorecard(Dataset(spark, data_dir).orders)


def category_supplier_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, cost and margin of delivered sales per category and supplier."""
    return products.supplier_margin(Dataset(spark, data_dir))


def top_products_per_category(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Return the top ``n`` products by revenue per category and month."""
    return products.top_per_category(Dataset(spark, data_dir), n)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by delivered revenue and assign their ABC classes."""
    return products.abc_classes(Dataset(spark, data_dir))


def products_bought_together(
    spark: SparkSession, data_dir: str, min_baskets: int = 5
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` delivered orders, with their lift."""
    return products.frequent_pairs(
        products.delivered_baskets(Dataset(spark, data_dir)), min_baskets
    )


def frequent_product_sets(
    spark: SparkSession,
    data_dir: str,
    min_support: Fraction = Fraction(1, 1000),
    min_baskets: int = 5,
) -> DataFrame:
    """Return frequent itemsets in delivered orders as candidates for product bundles."""
    return products.frequent_itemsets(
        products.delivered_baskets(Dataset(spark, data_dir)), min_support, min_baskets
    )


def product_copurchase_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score products by PageRank centrality in the co-purchase graph."""
    return products.copurchase_rank(
        products.delivered_baskets(Dataset(spark, data_dir)), iterations, damping
    )


def top_customers_by_country(
    spark: SparkSession, data_dir: str, n: int = 100
) -> DataFrame:
    """Return the top ``n`` customers by spend per country, with their share of its spend and main category."""
    return customers.top_by_country(Dataset(spark, data_dir), n)


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, num_buckets: int = 5
) -> DataFrame:
    """Score each customer from 1 to ``num_buckets`` on recency, frequency and spend."""
    return customers.rfm_scores(Dataset(spark, data_dir), num_buckets)


def signup_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active users and spend by monthly sign-up cohort and months since sign-up."""
    return customers.cohort_activity(Dataset(spark, data_dir))


def customer_order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's per-customer sequence number, days since the previous order and cumulative spend."""
    return customers.order_sequence(Dataset(spark, data_dir).orders)


def coupon_performance(
    spark: SparkSession, data_dir: str, reorder_days: int = 90
) -> DataFrame:
    """Return cost, customer acquisition and retention metrics per coupon."""
    return customers.coupon_metrics(Dataset(spark, data_dir).orders, reorder_days)


def calls_matched_to_orders(
    spark: SparkSession, data_dir: str, max_days: int = 30
) -> DataFrame:
    """Match each support call to the caller's most recent order to identify which orders generate calls."""
    data = Dataset(spark, data_dir)
    return customers.calls_with_latest_order(data.calls, data.orders, max_days)


def similar_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate accounts by fuzzy matching names within each city."""
    return identity.similar_names(Dataset(spark, data_dir).users)


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stored and incoming accounts linked directly or transitively by a shared email or phone number."""
    data = Dataset(spark, data_dir)
    columns = ["usuario_id", "email", "telefono"]
    return identity.contact_groups(
        data.users.select(columns).union(data.batch(USERS).select(columns))
    )
