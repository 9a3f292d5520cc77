"""Profile jobs over a dataset's incoming users, stored users and calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trastienda.operators.completeness import null_profile
from trastienda.operators.transcripts import classify_lines, extract_profiles
from trastienda.plans.profiles import audits, users
from trastienda.runtime import (
    run_in_parallel,
    materialize,
    new_folder,
    ensure_parallelism,
)
from trastienda.schema import PROFILE_FIELDS, USERS
from trastienda.sources.dataset import Dataset
from trastienda.sources.staging import round_trip_csv
from trastienda.sources.tables import save_table

_CALL_KEY = ["usuario_id", "seq"]


def extract_call_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the customer's name, email, phone, city, age and gender from each call transcript."""
    # Deduplicate after extraction so the shuffle moves small profiles instead of full transcripts.
    profiles = extract_profiles(
        ensure_parallelism(
            Dataset(spark, data_dir).calls.select(*_CALL_KEY, "transcripcion")
        )
    )
    return profiles.selectExpr(
        *_CALL_KEY, *users.CALL_FIELD_COLUMNS.values()
    ).distinct()


def classify_customer_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer line with the agent's preceding question and the matched rule, for auditing the rules."""
    return classify_lines(
        Dataset(spark, data_dir).calls.dropDuplicates(_CALL_KEY), _CALL_KEY
    )


def consolidate_call_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per caller, using later calls to fill fields missing from the first."""
    return users.consolidate(ensure_parallelism(Dataset(spark, data_dir).calls))


def user_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the incoming users."""
    return null_profile(Dataset(spark, data_dir).batch(USERS), USERS.names)


def incomplete_users_first_call(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming users with null profile fields, along with the call that would be used to enrich them."""
    dataset = Dataset(spark, data_dir)
    return audits.incomplete_users_with_first_call(dataset.batch(USERS), dataset.calls)


def enrich_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each incoming user's null profile fields from their first call."""
    dataset = Dataset(spark, data_dir)
    return users.enrich(dataset.batch(USERS), dataset.calls).selectExpr(
        "seq", "usuario_id", *PROFILE_FIELDS, "n_filled"
    )


def still_incomplete_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming users who still have null profile fields after enrichment."""
    dataset = Dataset(spark, data_dir)
    return users.still_incomplete(users.enrich(dataset.batch(USERS), dataset.calls))


def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise whitespace, emails, phones, gender labels, names and cities in the incoming users."""
    return users.clean(Dataset(spark, data_dir).batch(USERS)).selectExpr(
        "seq",
        "usuario_id",
        "nombre",
        "apellido",
        "email",
        "telefono",
        "ciudad",
        "genero",
    )


def prepare_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich and clean the incoming users, stage them as CSV, and read the staged data back.

    Writes ``usuarios``, plus ``still_incomplete`` for users with null profile fields after enrichment.
    """
    dataset, output_dir = Dataset(spark, data_dir), output_dir or new_folder(
        spark, "users"
    )
    enriched = materialize(
        users.enrich(dataset.batch(USERS), dataset.calls).selectExpr(
            "seq", *USERS.names
        )
    )
    staged, _ = run_in_parallel(
        spark,
        [
            lambda: round_trip_csv(users.clean(enriched), output_dir, USERS.name),
            lambda: save_table(
                users.still_incomplete(enriched), output_dir, "still_incomplete"
            ),
        ],
    )
    return staged


def enrichment_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per profile field, how many nulls are filled from calls and why the rest remain null."""
    dataset = Dataset(spark, data_dir)
    return audits.yield_per_field(dataset.batch(USERS), dataset.calls)


def call_record_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored customer details that conflict with the values extracted from the customer's first call."""
    dataset = Dataset(spark, data_dir)
    return audits.conflicts_with_calls(dataset.users, dataset.calls)


def contact_quality_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per country, the incoming phones, emails and gender labels that cleaning cannot fix."""
    return audits.contact_quality(Dataset(spark, data_dir).batch(USERS))
