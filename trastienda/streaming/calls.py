"""Streaming jobs for support calls, which may arrive out of order and with duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.functions.dates import DAY_MICROS, utc_date
from trastienda.operators.joins import BatchKeyFilter
from trastienda.operators.selection import first_per_key
from trastienda.operators.transcripts import extract_profiles
from trastienda.plans.profiles.users import CALL_FIELD_COLUMNS, clean, incomplete
from trastienda.sources.dataset import Shop
from trastienda.sources.tables import KeyedTable
from trastienda.streaming.job import StreamJob, deduplicate_stream


class ProfileEnrichment(StreamJob):
    """Fills the missing optional fields of incomplete user profiles from each user's first call.

    Existing values are preserved; values extracted from the call are cleaned. If an earlier call arrives late, it
    replaces all previously extracted values.
    """

    _FIELDS = {
        "telefono": "string",
        "ciudad": "string",
        "edad": "int",
        "genero": "string",
    }

    def __init__(self, spark: SparkSession, folder: str, shop: Shop) -> None:
        super().__init__(spark, folder)
        fields_ddl = ", ".join(
            f"{name} {dtype}" for name, dtype in self._FIELDS.items()
        )
        self._shop = shop
        self._profiles = KeyedTable(
            spark,
            f"{folder}/completed_profiles",
            f"usuario_id bigint, call_seq int, {fields_ddl}",
            ["usuario_id"],
        )

    def prepare(self, calls: DataFrame) -> DataFrame:
        return calls.selectExpr("usuario_id", "seq AS call_seq", "transcripcion")

    def apply(self, batch: DataFrame, label: str) -> None:
        user_filter = BatchKeyFilter(batch, "usuario_id")
        users = user_filter.select_from(incomplete(self._shop.users))
        applied_calls = self._profiles.read(user_filter, before=label).selectExpr(
            "usuario_id", "call_seq AS used_seq"
        )
        earlier_calls = (
            first_per_key(batch, ["usuario_id"], ["call_seq"])
            .join(
                users.selectExpr(
                    "usuario_id", f"struct({', '.join(self._FIELDS)}) AS stored"
                ),
                "usuario_id",
            )
            .join(applied_calls, "usuario_id", "left")
            .filter("used_seq IS NULL OR call_seq < used_seq")
        )
        extracted_df = extract_profiles(earlier_calls).withColumnsRenamed(
            {CALL_FIELD_COLUMNS[name]: name for name in self._FIELDS}
        )
        fill_exprs = (
            f"coalesce(stored.{name}, {name}) AS {name}" for name in self._FIELDS
        )
        self._profiles.upsert(
            clean(extracted_df).selectExpr("usuario_id", "call_seq", *fill_exprs), label
        )

    def read(self) -> DataFrame:
        return self._profiles.read()


class CallEpisodes(StreamJob):
    """Sessionizes each user's calls into episodes with at most 24 hours between consecutive calls.

    A late call may extend an episode or merge two. Calls on the same UTC day always share an episode, so they are
    pre-aggregated to one row per user and day, which bounds the row count regardless of call volume.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = "usuario_id bigint, first_call timestamp, last_call timestamp, n_calls bigint"
        self._episodes = KeyedTable(
            spark, f"{folder}/call_episodes", schema, ["usuario_id"]
        )

    def prepare(self, calls: DataFrame) -> DataFrame:
        dated_calls = calls.filter("fecha_llamada IS NOT NULL").select(
            "usuario_id", "seq", "fecha_llamada"
        )
        return deduplicate_stream(dated_calls, ["usuario_id", "seq"])

    def apply(self, batch: DataFrame, label: str) -> None:
        agg_exprs = [
            F.expr("min(first_call) AS first_call"),
            F.expr("max(last_call) AS last_call"),
            F.expr("sum(n_calls) AS n_calls"),
        ]
        daily_calls = (
            batch.selectExpr(
                "usuario_id",
                "fecha_llamada AS first_call",
                "fecha_llamada AS last_call",
                "1 AS n_calls",
            )
            .groupBy("usuario_id", utc_date("first_call").alias("day"))
            .agg(*agg_exprs)
        )
        window = "PARTITION BY usuario_id ORDER BY first_call, last_call"
        prev_end = f"max(unix_micros(last_call)) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        episodes = (
            self._episodes.read(BatchKeyFilter(batch, "usuario_id"), before=label)
            .unionByName(daily_calls.drop("day"))
            .selectExpr(
                "*",
                f"unix_micros(first_call) - {prev_end} > {DAY_MICROS} AS starts_anew",
            )
            .selectExpr("*", f"count_if(starts_anew) OVER ({window}) AS episode")
            .groupBy("usuario_id", "episode")
            .agg(*agg_exprs)
        )
        self._episodes.upsert(episodes, label)

    def read(self) -> DataFrame:
        return self._episodes.read()
