"""Prepare raw documents for training: filter, deduplicate, decontaminate and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the dataset directory, and processes the full output of
the previous stage. All stages except the last preserve their input columns, regardless of name. Null and empty texts
fail the quality rules, null ids sort last, and duplicate rows are removed during near-deduplication. Empty input
produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.llm.corpus import job, read_documents, read_table
from trastienda.llm.decontamination import flag_contamination
from trastienda.llm.line_dedup import drop_repeated_lines
from trastienda.llm.near_dedup import drop_near_duplicates
from trastienda.llm.pieces import encode_pieces
from trastienda.llm.quality import apply_quality_rules
from trastienda.runtime import build_session, materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return _apply_preserving_columns(
        docs, lambda df: apply_quality_rules(df).filter("kept")
    )


def strip_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines found in ten or more documents, keeping the first, and drop documents this leaves blank."""

    def deduplicate_lines(df: DataFrame) -> DataFrame:
        deduped_df = drop_repeated_lines(df, min_documents=10, keep_first=True)
        return deduped_df.filter((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S"))

    cleaned_df = _apply_preserving_columns(docs, deduplicate_lines)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with an item in the dataset's ``benchmark`` table."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return _apply_preserving_columns(
        docs, lambda df: flag_contamination(df, benchmark_df).filter("NOT contaminated")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``round_trip`` (whether decoding restores the text)."""
    return encode_pieces(docs, verify=True).drop("text")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", strip_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's ``documents`` table, materializing each result to shared storage."""
    docs = read_documents(spark, sf_dir)
    *filter_stages, (_, final_stage) = STAGES
    with job(docs) as steps:
        for _, stage in filter_stages:
            docs, previous_docs = steps.save(stage(spark, docs, sf_dir)), docs
            steps.release(previous_docs)
        return materialize(final_stage(spark, docs, sf_dir))


def _apply_preserving_columns(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``operator`` to filter rows or update ``text``, protecting the other columns from name collisions."""
    result = operator(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("others"))
    )
    return result.select(
        [
            name if name == "text" else F.col("others")[name].alias(name)
            for name in docs.columns
        ]
    )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
