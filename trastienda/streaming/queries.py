"""Entry points that replay full dataset tables through each streaming job, restarting it between deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from trastienda.runtime import new_folder
from trastienda.schema import LINES, ORDERS
from trastienda.sources.dataset import Dataset
from trastienda.streaming.calls import CallEpisodes, ProfileEnrichment
from trastienda.streaming.orders import OrderLoading, UnmatchedLines
from trastienda.streaming.replay import split_into_deliveries, replay
from trastienda.streaming.reports import CategorySales, MonthlyOrderStatus
from trastienda.streaming.responses import FetchHealth, LineIngestion

# Calls have no arrival order, so use a hash to distribute them evenly across deliveries.
_CALL_ARRIVAL = "hash(usuario_id, seq)"


def stream_ingest_order_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest order lines from a stream of API responses and quarantine failed responses."""
    job = LineIngestion(spark, output_dir or new_folder(spark, "stream"))
    return replay(
        job, split_into_deliveries(Dataset(spark, data_dir).responses, "respuesta_id")
    )


def stream_fetch_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the requests, failures and response times of a running extraction, per hour and resource."""
    job = FetchHealth(spark, output_dir or new_folder(spark, "stream"))
    return replay(
        job, split_into_deliveries(Dataset(spark, data_dir).responses, "respuesta_id")
    )


def stream_enrich_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich existing customer profiles from a stream of call transcripts."""
    dataset = Dataset(spark, data_dir)
    job = ProfileEnrichment(spark, output_dir or new_folder(spark, "stream"), dataset)
    return replay(job, split_into_deliveries(dataset.calls, _CALL_ARRIVAL))


def stream_call_episodes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each customer's calls into episodes to identify repeat callers."""
    job = CallEpisodes(spark, output_dir or new_folder(spark, "stream"))
    return replay(
        job,
        split_into_deliveries(
            Dataset(spark, data_dir).calls.drop("transcripcion"), _CALL_ARRIVAL
        ),
    )


def stream_monthly_order_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update monthly order counts as orders arrive and change status."""
    job = MonthlyOrderStatus(spark, output_dir or new_folder(spark, "stream"))
    return replay(
        job, split_into_deliveries(Dataset(spark, data_dir).batch(ORDERS), "seq")
    )


def stream_sales_by_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep the category report live from separate streams of orders and lines."""
    dataset = Dataset(spark, data_dir)
    job = CategorySales(spark, output_dir or new_folder(spark, "stream"), dataset)
    return replay(
        job,
        split_into_deliveries(dataset.batch(ORDERS), "seq"),
        split_into_deliveries(dataset.batch(LINES), "seq"),
    )


def stream_unmatched_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag each order line whose parent order was not fetched within an hour of the line."""
    dataset = Dataset(spark, data_dir)
    job = UnmatchedLines(spark, output_dir or new_folder(spark, "stream"))
    return replay(
        job,
        split_into_deliveries(dataset.batch(ORDERS), "seq"),
        split_into_deliveries(dataset.batch(LINES), "seq"),
    )
