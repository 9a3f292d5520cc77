"""Shared support for streaming jobs: checkpointing and exactly-once micro-batch processing."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by ``keys``, however late the duplicates arrive. Keys must not be null.

    Spark's streaming deduplication shuffles all duplicates of a record to one task. Each Arrow batch is therefore
    deduplicated first, to limit the skew caused by hot keys.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(~batch.select(keys).to_pandas().duplicated()))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )


class StreamJob(ABC):
    """Base class for jobs that incrementally update tables under ``folder`` from one or more streams.

    After a failure, Spark replays the last micro-batch under the same label. Jobs pass that label to every write
    to make it idempotent, and read their own tables at the snapshot preceding that label.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the input streams."""

    @abstractmethod
    def apply(self, batch: DataFrame, label: str) -> None:
        """Update the job's tables with one non-empty micro-batch from :meth:`prepare`."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process all available data and stop, or keep running at trigger interval ``every``, e.g. ``"1 minute"``."""
        return (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(self._handle)
            .start()
        )

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        # count() evaluates the whole batch even if all writes are skipped, as stateful operators require.
        try:
            if batch.persist().count():
                self.apply(batch, f"batch-{batch_id}")
        finally:
            batch.unpersist()
