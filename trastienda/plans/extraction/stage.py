"""Extract an API response log into five staging tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from trastienda.operators.completeness import null_profile
from trastienda.operators.selection import stage_counts
from trastienda.plans.extraction.fetched import ARRIVAL_SEQ_EXPR, FetchedResponses
from trastienda.plans.profiles.users import clean, enrich, incomplete, still_incomplete
from trastienda.runtime import run_in_parallel, materialize
from trastienda.schema import CATEGORIES, LINES, ORDERS, PRODUCTS, USERS
from trastienda.sources.staging import Staging
from trastienda.sources.tables import save_table


def extract(log: DataFrame, staging: Staging) -> DataFrame:
    """Stage all five tables, with users enriched from their calls and cleaned, and return row counts per stage.

    Failed requests do not stop the job. They are written under ``reports`` in the staging folder, along with a null
    profile of the user columns and the users that remain incomplete. A rerun overwrites the staged files.
    """
    fetched = FetchedResponses(log)
    raw_users = _with_arrival_seq(fetched.users())
    users = materialize(enrich(raw_users, fetched.first_calls()))
    orders = fetched.orders()
    batches = {
        CATEGORIES.name: _with_arrival_seq(fetched.records(CATEGORIES)),
        PRODUCTS.name: _with_arrival_seq(fetched.records(PRODUCTS)),
        USERS.name: clean(users),
        ORDERS.name: _with_arrival_seq(orders),
        LINES.name: _with_arrival_seq(fetched.lines(orders)),
    }
    reports = {
        "failed_requests": fetched.failures(),
        "user_nulls": null_profile(raw_users, USERS.names),
        "still_incomplete": still_incomplete(users),
    }
    save_reports = (
        partial(save_table, report, f"{staging.folder}/reports", name)
        for name, report in reports.items()
    )
    run_in_parallel(log.sparkSession, [partial(staging.write, batches), *save_reports])

    user_stages = {
        "incomplete": users.filter("was_incomplete"),
        "with_call": users.filter("had_call"),
        "still_incomplete": incomplete(users),
    }
    return stage_counts(staging.batches() | user_stages)


def _with_arrival_seq(records: DataFrame) -> DataFrame:
    return records.selectExpr(
        f"{ARRIVAL_SEQ_EXPR} AS seq", "* EXCEPT (respuesta_id, posicion)"
    )
