"""Approximate queries over a dataset's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trastienda.plans.estimates import sketches
from trastienda.runtime import new_folder
from trastienda.schema import LINES
from trastienda.sources.dataset import Dataset
from trastienda.sources.tables import save_table


def approx_category_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct buyers and orders per category and period, saving the monthly sketches as ``monthly_reach``."""
    monthly = sketches.monthly_reach(Dataset(spark, data_dir))
    return sketches.reach_by_period(
        save_table(monthly, output_dir or new_folder(spark, "reach"), "monthly_reach")
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers over the trailing 7, 30 and 365 days for each day with orders."""
    return sketches.active_customers(
        Dataset(spark, data_dir).orders, spans=(7, 30, 365)
    )


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of order totals per month and country."""
    return sketches.ticket_quantiles(Dataset(spark, data_dir), percents=(50, 90, 99))


def approx_best_sellers(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Estimate which products appear on at least ``min_share`` of all stored and incoming order lines."""
    data = Dataset(spark, data_dir)
    lines = data.lines.select("producto_id").union(
        data.batch(LINES).select("producto_id")
    )
    return sketches.best_sellers(lines, min_share)
