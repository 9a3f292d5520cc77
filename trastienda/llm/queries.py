"""Predefined queries that run the corpus operators on a dataset's ``documents``. Each takes ``(spark, data_dir)``.

The queries return per-document counts, flags and hashes. Call the operators directly to get the transformed text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.llm import measures
from trastienda.llm.corpus import read_documents, read_table, text_or_empty
from trastienda.llm.decontamination import flag_contamination
from trastienda.llm.language import identify_language, train_language_model
from trastienda.llm.line_dedup import drop_repeated_lines
from trastienda.llm.near_dedup import group_near_duplicates
from trastienda.llm.pieces import encode_pieces
from trastienda.llm.quality import REPETITIVE, TOO_SHORT, apply_quality_rules
from trastienda.llm.substring_dedup import remove_repeated_passages
from trastienda.llm.toxicity import score_toxicity, train_toxicity_model


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents; return line counts and a hash of the remaining text."""
    cleaned = drop_repeated_lines(read_documents(spark, data_dir), min_documents=10)
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", _sha256(text_or_empty()).alias("kept_sha256")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages found in earlier documents; return word counts and a hash of the remaining words."""
    cleaned = remove_repeated_passages(read_documents(spark, data_dir), min_words=50)
    normalized_text = F.trim(
        F.regexp_replace(text_or_empty(), r"\s{2,}|[\x09-\x0D]", " ")
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text).alias("kept_sha256")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it is too short or repetitive, and whether it passes all rules."""
    report = (
        measures.n_words,
        measures.word_chars,
        measures.n_symbols,
        measures.n_dup_lines,
        measures.n_repeat_words,
    )
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = TOO_SHORT.rejects(n_words) | REPETITIVE.rejects(
        n_repeat_words, n_words
    )
    flagged = apply_quality_rules(read_documents(spark, data_dir), report=report)
    return flagged.select(
        "doc_id",
        *(measure.__name__ for measure in report),
        base_failed.alias("base_failed"),
        "kept",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with ``benchmark``, and hash the matching item ids."""
    flagged = flag_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return flagged.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        _sha256(F.array_join(item_ids, ",")).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs whose five-word shingles have Jaccard similarity >= 0.85."""
    grouped = group_near_duplicates(
        read_documents(spark, data_dir), threshold=0.85, shingle_words=5
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def sentence_pieces(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode to the original text."""
    encoded = encode_pieces(read_documents(spark, data_dir), model_file, verify=True)
    return encoded.select("doc_id", "n_tokens", "token_ids", "round_trip")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A third of ``labels`` is held out from training for evaluation."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(1, of=3)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model, threshold=0.7).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A fifth of the documents is held out from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(0, of=5)
    model = train_language_model(docs.filter(~held_out))
    return identify_language(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check fold membership deterministically, using the CRC-32 of ``doc_id`` as a string. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)
