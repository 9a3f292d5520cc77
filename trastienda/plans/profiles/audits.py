"""Completeness and data quality audits of customer profiles, before and after enrichment and cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.functions.contacts import GENDER_SPELLINGS, NORMALIZERS
from trastienda.operators.completeness import fill_missing, missing_names
from trastienda.operators.joins import skew_join
from trastienda.operators.transcripts import extract_profiles
from trastienda.plans.profiles.users import (
    CALL_FIELD_COLUMNS,
    attach_profiles,
    clean,
    first_calls,
    incomplete,
)
from trastienda.schema import PROFILE_FIELDS


def incomplete_users_with_first_call(users: DataFrame, calls: DataFrame) -> DataFrame:
    """Return each incomplete user row with its null fields, the user's call count and their first call."""
    incomplete_df = incomplete(users).select(
        "seq", "usuario_id", missing_names(PROFILE_FIELDS).alias("missing_fields")
    )
    counts = calls.groupBy("usuario_id").agg(F.expr("count(DISTINCT seq) AS n_calls"))
    return skew_join(
        incomplete_df,
        first_calls(calls, incomplete_df).join(counts, "usuario_id"),
        "usuario_id",
    ).selectExpr(
        "seq",
        "usuario_id",
        "missing_fields",
        "coalesce(n_calls, 0) AS n_calls",
        "call_seq",
        "transcripcion",
    )


def yield_per_field(users: DataFrame, calls: DataFrame) -> DataFrame:
    """Count each profile field's missing values by enrichment outcome, and the nulls remaining after cleaning."""
    outcome_exprs = (
        f"""CASE WHEN {field} IS NOT NULL THEN NULL WHEN {call_column} IS NOT NULL THEN 'filled'
            WHEN call_seq IS NULL THEN 'no_call' ELSE 'not_found' END AS {field}_gap"""
        for field, call_column in CALL_FIELD_COLUMNS.items()
    )
    count_exprs = (f"""struct(
            count({field}_gap) AS n_missing,
            count_if({field}_gap = 'filled') AS n_filled,
            count_if({field}_gap = 'no_call') AS n_no_call,
            count_if({field}_gap = 'not_found') AS n_not_found,
            count_if({field} IS NULL) AS n_null_after
        ) AS {field}""" for field in PROFILE_FIELDS)
    cleaned_df = clean(
        fill_missing(
            attach_profiles(users, calls).selectExpr("*", *outcome_exprs),
            CALL_FIELD_COLUMNS,
        )
    )
    return (
        cleaned_df.selectExpr(*count_exprs)
        .unpivot([], None, "campo", "counts")
        .select("campo", "counts.*")
    )


def conflicts_with_calls(users: DataFrame, calls: DataFrame) -> DataFrame:
    """Return a row per user and field where the normalised stored and first-call values are non-empty and differ."""
    value_pairs = []
    for field, call_column in CALL_FIELD_COLUMNS.items():
        normalize = NORMALIZERS.get(field, lambda name: F.col(name).cast("string"))
        value_pairs.append(
            F.struct(
                F.lit(field).alias("campo"),
                normalize(field).alias("stored_value"),
                normalize(call_column).alias("call_value"),
            )
        )
    return (
        users.join(extract_profiles(first_calls(calls, users)), "usuario_id")
        .select("usuario_id", F.inline(F.array(*value_pairs)))
        .filter(
            "stored_value <> '' AND call_value <> '' AND stored_value <> call_value"
        )
    )


def contact_quality(users: DataFrame) -> DataFrame:
    """Count rows per country whose phone, email or gender is missing or still unusable after cleaning."""
    cleaned_df = clean(
        users.selectExpr(
            "usuario_id", "pais", "email", "genero", "telefono", "telefono AS raw_phone"
        )
    )
    shared_emails = (
        cleaned_df.groupBy("email")
        .agg(F.expr("min(usuario_id) < max(usuario_id) AND email <> '' AS is_shared"))
        .filter("is_shared")
    )
    return (
        skew_join(cleaned_df, shared_emails, "email")
        .groupBy("pais")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count_if(raw_phone IS NULL) AS phone_missing"),
            F.expr(
                "count_if(raw_phone IS NOT NULL AND telefono IS NULL) AS phone_rejected"
            ),
            F.expr("count_if(coalesce(email, '') = '') AS email_missing"),
            F.expr("count_if(is_shared) AS email_shared"),
            F.count_if(~F.col("genero").isin(*GENDER_SPELLINGS)).alias(
                "gender_unmapped"
            ),
        )
    )
