"""Shared helpers for document keys, intermediate tables and joining operator results back to the input."""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trastienda.runtime import IntermediateTables, ensure_parallelism, using_settings

KEY = ["doc", "variant"]
KEY_SCHEMA = "doc bigint, variant bigint"
WHITE_SPACE = " \t\n\x0b\x0c\r"
NULL_ID = 2**63 - 1

_JOB_SETTINGS = {
    # Each step is materialized to shared storage, so its shuffle files can be deleted to free disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split join partitions skewed by a very frequent line or passage, even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "documents"))


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"Pass the folder that holds {name}, or name it in TOKENIZER_DIR."
        )
    return Path(folder, name)


@contextmanager
def job(docs: DataFrame) -> Iterator[IntermediateTables]:
    """Apply the Spark settings for a multi-pass operator and clean up its intermediate tables and shuffle files."""
    with using_settings(
        docs.sparkSession, _JOB_SETTINGS
    ), IntermediateTables() as intermediates:
        yield intermediates


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_key() -> list[Column]:
    """Return the key columns: ``doc`` orders documents, and ``variant`` distinguishes texts that share an id.

    Much of the corpus may share one id, for example when a source has no ids, so ``variant`` is a 64-bit hash.
    """
    return [
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID)).alias("doc"),
        F.xxhash64(text_or_empty()).alias("variant"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(*document_key(), text_or_empty().alias("text"))


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it for every array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def unique_column_name(docs: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``docs``."""
    existing_names = {column.lower() for column in docs.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns. The explode prevents downstream filters from recomputing the struct."""
    name = unique_column_name(docs, "result")
    docs = docs.withColumn(name, F.explode(F.array(struct_col)))
    return docs.withColumns(
        {field: F.col(name)[field] for field in docs.schema[name].dataType.names}
    ).drop(name)


def with_document_key(docs: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add the :func:`document_key` columns and return the DataFrame along with the key column names."""
    key_cols = [unique_column_name(docs, name) for name in KEY]
    return docs.withColumns(dict(zip(key_cols, document_key()))), key_cols


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for joining a table with one small row per document to the texts.

    The table is never broadcast because it grows with the corpus and its compressed size understates its arrays. A
    hash join avoids sorting the texts.
    """
    return df.hint("shuffle_hash")


def join_findings(
    docs: DataFrame, findings: DataFrame, build_result: Callable[[Column], Column]
) -> DataFrame:
    """Left-join ``findings`` and add the fields of ``build_result(row)``; ``row`` is null for unmatched documents."""
    keyed, key_cols = with_document_key(docs)
    name = unique_column_name(docs, "found")
    joined = keyed.join(
        hint_shuffle_join(findings.select(*KEY, F.struct("*")).toDF(*key_cols, name)),
        key_cols,
        "left",
    )
    return with_struct_fields(joined.drop(*key_cols), build_result(F.col(name))).drop(
        name
    )


def is_sampled(hash_col: Column, fraction: Column | float) -> Column:
    """Check whether a 64-bit hash falls within the sampling fraction. Unlike ``rand``, this is stable on retries."""
    return hash_col / 2.0**64 + 0.5 <= fraction


def balanced_sample(
    df: DataFrame, label_col: str, size: int, max_labels: int
) -> DataFrame:
    """Sample up to about ``size`` distinct rows, stratified evenly by ``label_col``, and add a ``draw`` hash column."""
    df = df.filter(F.col(label_col).isNotNull()).withColumn("draw", F.xxhash64("*"))
    counts = df.groupBy(label_col).count().limit(max_labels + 1).collect()
    if len(counts) > max_labels:
        raise ValueError(f"Column {label_col} has more than {max_labels} values.")
    fraction = F.lit(0.0)
    if counts:
        fraction = F.create_map(
            *(F.lit(x) for label, n in counts for x in (label, size / len(counts) / n))
        )[F.col(label_col)]
    return df.filter(is_sampled(F.col("draw"), fraction)).dropDuplicates(["draw"])


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent half-open ``(start, end)`` intervals into a sorted ``spans`` array per document."""
    window = Window.partitionBy(*KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        spans.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("after_gap").over(cumulative_window))
        .groupBy(*KEY, "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(*KEY)
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def total_length(spans: Column) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def or_empty(values: Column) -> Column:
    return F.coalesce(values, F.array())
