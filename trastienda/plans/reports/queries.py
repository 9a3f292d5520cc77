"""Standard report jobs over a dataset's stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trastienda.plans.loading.verdicts import validate_in_load_order
from trastienda.plans.reports.sales import sales_facts
from trastienda.plans.reports.saved import (
    MaterializedCustomerSummary,
    MaterializedMonthlyOrders,
    MaterializedReport,
)
from trastienda.runtime import run_in_parallel, new_folder
from trastienda.sources.dataset import Dataset
from trastienda.sources.tables import save_table


def sales_fact_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``sales_facts``, one denormalised row per order line, partitioned by month, and read it back."""
    # Rebalance to write few files per month while splitting any month that is too large for one task.
    facts = sales_facts(Dataset(spark, data_dir)).hint("rebalance", "mes")
    return save_table(
        facts,
        output_dir or new_folder(spark, "facts"),
        "sales_facts",
        partition_by="mes",
    )
