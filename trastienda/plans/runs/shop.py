"""Warehouse bootstrap and refresh pipelines. Either can be rerun to complete an interrupted run."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from trastienda.plans.extraction.stage import extract
from trastienda.plans.loading.load import audit, load
from trastienda.plans.loading.warehouse import Warehouse
from trastienda.plans.profiles.users import clean, enrich
from trastienda.plans.reports.views import register_views
from trastienda.runtime import run_in_parallel
from trastienda.schema import USERS
from trastienda.sources.staging import Staging


@dataclass(frozen=True)
class RunResult:
    """Row counts per table and load outcome, the orphan audit, and the three reports keyed by view name."""

    loaded: DataFrame
    orphans: DataFrame
    reports: Mapping[str, DataFrame]


def refresh(
    response_log: DataFrame, staging: Staging, warehouse: Warehouse
) -> RunResult:
    """Extract records from an API response log, load them incrementally and refresh the report views."""
    run_in_parallel(
        warehouse.spark,
        [lambda: extract(response_log, staging), warehouse.create_if_absent],
    )
    return _load_and_report(staging, warehouse)


def bootstrap(
    batches: Mapping[str, DataFrame],
    calls: DataFrame,
    staging: Staging,
    warehouse: Warehouse,
) -> RunResult:
    """Build a warehouse from raw batches, first enriching the users from ``calls`` and cleaning them.

    Raises:
        RuntimeError: If the warehouse contains orphan rows after the load.
    """
    prepared_batches = {
        **batches,
        USERS.name: clean(enrich(batches[USERS.name], calls)),
    }
    run_in_parallel(
        warehouse.spark,
        [lambda: staging.write(prepared_batches), warehouse.create_if_absent],
    )
    result = _load_and_report(staging, warehouse)
    if violated_foreign_keys := [
        row.edge for row in result.orphans.filter("NOT ok").collect()
    ]:
        raise RuntimeError(
            f"The new warehouse has rows without a parent in {', '.join(violated_foreign_keys)}."
        )
    return result


def _load_and_report(staging: Staging, warehouse: Warehouse) -> RunResult:
    load_counts = load(warehouse, staging.batches())
    return RunResult(load_counts, audit(warehouse), register_views(warehouse))
