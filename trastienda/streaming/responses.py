"""Streaming jobs for API responses. Each deduplicates by response ID so that a response is counted only once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.functions.dates import utc_hour
from trastienda.runtime import run_in_parallel
from trastienda.schema import LINES
from trastienda.sources.responses import (
    BAD_BODY,
    FAILURES_SCHEMA,
    HTTP_ERROR,
    NO_ANSWER,
    NO_LIST,
    failures,
    parse_responses,
    read_records,
    record_schema,
)
from trastienda.sources.tables import KeyedTable, Table
from trastienda.streaming.job import StreamJob, deduplicate_stream


class LineIngestion(StreamJob):
    """Appends order lines from valid responses to a table and quarantines failed order line responses."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        lineage_fields = "respuesta_id bigint, posicion int, solicitado_en timestamp"
        self._lines = Table(
            spark, f"{folder}/{LINES.name}", f"{lineage_fields}, {LINES.schema}"
        )
        self.failed = Table(spark, f"{folder}/failed_requests", FAILURES_SCHEMA)

    def prepare(self, responses: DataFrame) -> DataFrame:
        parsed = parse_responses(
            responses.filter(f"recurso = '{LINES.name}'"), record_schema(LINES.columns)
        )
        return deduplicate_stream(parsed, ["respuesta_id"])

    def apply(self, batch: DataFrame, batch_label: str) -> None:
        lines = read_records(batch, LINES.columns, carry=["solicitado_en"])
        run_in_parallel(
            self.spark,
            [
                lambda: self._lines.append(lines, batch_label),
                lambda: self.failed.append(failures(batch), batch_label),
            ],
        )

    def read(self) -> DataFrame:
        return self._lines.read()


class FetchHealth(StreamJob):
    """Aggregates requests, failures and latency per UTC hour and resource. Late rows update their event-time hour."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = (
            "hour_start timestamp, recurso string, n_requests bigint, n_timeouts bigint, n_http_errors bigint, "
            "n_bad_bodies bigint, mean_ms double, max_ms int"
        )
        self._hours = KeyedTable(
            spark, f"{folder}/fetch_health", schema, ["hour_start", "recurso"]
        )

    def prepare(self, responses: DataFrame) -> DataFrame:
        # Classify responses and drop their bodies first to reduce shuffle size.
        classified = parse_responses(responses, record_schema()).select(
            "respuesta_id",
            utc_hour("solicitado_en").alias("hour_start"),
            "recurso",
            "outcome",
            "duracion_ms",
        )
        return (
            deduplicate_stream(classified, ["respuesta_id"])
            .groupBy("hour_start", "recurso")
            .agg(
                F.expr("count(*) AS n_requests"),
                F.expr(f"count_if(outcome = '{NO_ANSWER}') AS n_timeouts"),
                F.expr(f"count_if(outcome = '{HTTP_ERROR}') AS n_http_errors"),
                F.expr(
                    f"count_if(outcome IN ('{BAD_BODY}', '{NO_LIST}')) AS n_bad_bodies"
                ),
                F.expr("avg(duracion_ms) AS mean_ms"),
                F.expr("max(duracion_ms) AS max_ms"),
            )
        )

    def apply(self, batch: DataFrame, batch_label: str) -> None:
        self._hours.upsert(batch, batch_label)

    def read(self) -> DataFrame:
        return self._hours.read()
