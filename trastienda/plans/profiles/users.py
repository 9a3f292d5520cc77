"""Enrich user profiles from each user's first call, and clean them.

Enrichment runs before cleaning and only fills nulls, so a blank name or an invalid phone number is never
replaced with a value from a call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.functions.contacts import NORMALIZERS
from trastienda.operators.completeness import any_missing, fill_missing
from trastienda.operators.joins import skew_join
from trastienda.operators.selection import first_per_key
from trastienda.operators.transcripts import CALL_FIELD_SUFFIX, extract_profiles
from trastienda.schema import PROFILE_FIELDS

# Maps each profile field to the column holding the value extracted from a call.
CALL_FIELD_COLUMNS = {field: field + CALL_FIELD_SUFFIX for field in PROFILE_FIELDS}


def incomplete(users: DataFrame) -> DataFrame:
    """Return the rows with a null in any profile field."""
    return users.filter(any_missing(PROFILE_FIELDS))


def first_calls(calls: DataFrame, users: DataFrame) -> DataFrame:
    """Return ``call_seq`` and ``transcripcion`` of the first call (lowest ``seq``) for each user who has one.

    The first call is used even if its transcript is empty and a later one is not.
    """
    transcripts = calls.selectExpr("usuario_id", "seq AS call_seq", "transcripcion")
    user_ids = users.select("usuario_id").distinct()
    return first_per_key(transcripts, ["usuario_id"], ["call_seq"]).join(
        user_ids, "usuario_id", "left_semi"
    )


def attach_profiles(users: DataFrame, calls: DataFrame) -> DataFrame:
    """Add ``call_seq`` and the ``CALL_FIELD_COLUMNS`` from the first call. Only incomplete users' calls are parsed."""
    return skew_join(
        users, extract_profiles(first_calls(calls, incomplete(users))), "usuario_id"
    )


def enrich(users: DataFrame, calls: DataFrame) -> DataFrame:
    """Fill null profile fields from the user's first call, returning one output row per input row.

    Adds ``was_incomplete``, ``had_call`` (always false for rows that were already complete) and ``n_filled``.
    """
    filled_count_sql = " + ".join(
        f"int({field} IS NULL AND {call_col} IS NOT NULL)"
        for field, call_col in CALL_FIELD_COLUMNS.items()
    )
    audit_columns = {
        "was_incomplete": any_missing(PROFILE_FIELDS),
        "had_call": any_missing(PROFILE_FIELDS) & F.expr("call_seq IS NOT NULL"),
        "n_filled": F.expr(filled_count_sql),
    }
    return fill_missing(
        attach_profiles(users, calls).withColumns(audit_columns), CALL_FIELD_COLUMNS
    ).selectExpr(*users.columns, *audit_columns)


def still_incomplete(enriched: DataFrame) -> DataFrame:
    """List users who still have null profile fields. ``email`` and ``ciudad`` are checked but not returned."""
    return incomplete(enriched).select(
        "seq", "usuario_id", "nombre", "apellido", "telefono", "edad", "genero"
    )


def clean(users: DataFrame) -> DataFrame:
    """Normalise the profile text columns present in ``users``, without filling nulls or dropping rows."""
    existing_columns = set(users.columns)
    return users.withColumns(
        {
            field: normalize(field)
            for field, normalize in NORMALIZERS.items()
            if field in existing_columns
        }
    )


def consolidate(calls: DataFrame) -> DataFrame:
    """Build one profile per caller, taking each field from the earliest call where it is non-null."""
    profiles = extract_profiles(
        calls.select("usuario_id", "seq", "transcripcion")
    ).distinct()
    seq_exprs = {
        field: f"IF({call_col} IS NULL, NULL, seq)"
        for field, call_col in CALL_FIELD_COLUMNS.items()
    }
    min_seqs_sql = ", ".join(f"min({seq_expr})" for seq_expr in seq_exprs.values())
    return profiles.groupBy("usuario_id").agg(
        F.expr("count(*) AS n_calls"),
        *(
            F.expr(f"min_by({call_col}, {seq_exprs[field]}) AS {field}")
            for field, call_col in CALL_FIELD_COLUMNS.items()
        ),
        F.expr(
            f"size(array_distinct(array_compact(array({min_seqs_sql})))) AS calls_used"
        ),
    )
