"""Replay stored tables through a streaming job for backfills or testing."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from trastienda.runtime import run_in_parallel
from trastienda.streaming.job import StreamJob

NUM_DELIVERIES = 3


def split_into_deliveries(
    df: DataFrame, arrival_expr: str, num_deliveries: int = NUM_DELIVERIES
) -> list[DataFrame]:
    """Split ``df`` into ``num_deliveries`` consecutive ranges of the integer SQL expression ``arrival_expr``."""
    min_value, max_value = df.selectExpr(
        f"coalesce(min({arrival_expr}), 0)", f"coalesce(max({arrival_expr}), 0)"
    ).first()
    bounds = [
        min_value + (max_value + 1 - min_value) * i // num_deliveries
        for i in range(num_deliveries + 1)
    ]
    return [
        df.filter(f"{arrival_expr} BETWEEN {start} AND {end - 1}")
        for start, end in zip(bounds, bounds[1:])
    ]


def replay(job: StreamJob, *inputs: Sequence[DataFrame]) -> DataFrame:
    """Write each delivery to the job's input directories as Parquet, process it, and return the final result.

    The job starts and stops once per delivery, so each subsequent run resumes from its checkpoint.
    """
    input_dirs = [f"{job.folder}/inbox/{i}" for i in range(len(inputs))]
    for delivery in zip(*inputs, strict=True):
        run_in_parallel(
            job.spark,
            (
                partial(df.write.parquet, path, "append")
                for df, path in zip(delivery, input_dirs)
            ),
        )
        streams = (
            job.spark.readStream.schema(df.schema).parquet(path)
            for df, path in zip(delivery, input_dirs)
        )
        job.start(*streams).awaitTermination()
    return job.read()
