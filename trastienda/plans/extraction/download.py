"""Download all of the shop's records from a source.

Users, products and categories are paginated from page 0 up to the first page that is empty on its first attempt.
Orders are requested for each fetched user, calls for each user with an incomplete profile, and lines for each
fetched order. A request is complete once it has a usable response; failed requests are retried later.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import count, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.operators.selection import union_batches
from trastienda.plans.extraction.fetched import ARRIVAL_SEQ_EXPR, CALLS, RESOURCES
from trastienda.plans.profiles.users import incomplete
from trastienda.runtime import IntermediateTables, materialize, new_folder
from trastienda.schema import CATEGORIES, LINES, ORDERS, PRODUCTS, USERS
from trastienda.sources.dataset import RESPONSES_SCHEMA
from trastienda.sources.remote import Source
from trastienda.sources.responses import (
    NO_LIST,
    OK,
    parse_responses,
    read_records,
    record_schema,
)
from trastienda.sources.staging import SEQ_TYPE
from trastienda.sources.tables import Table

PAGINATED_RESOURCES = (USERS.name, PRODUCTS.name, CATEGORIES.name)
MAX_ATTEMPTS = 3

# Pages are fetched in parallel. Each run requests this many, or half the number requested so far if that is larger.
_INITIAL_PAGE_COUNT = 16
# Treat the source as down after this many consecutive failed pages, since pagination might otherwise never end.
_MAX_FAILED_PAGES = 1_000

# Attempts set respuesta_id; required requests set needed_at. Either may come from a page beyond the last page.
_LEDGER_SCHEMA = (
    "recurso string, clave string, respuesta_id bigint, estado_http int, n_records int, "
    f"needed_at {SEQ_TYPE}, page_of string, page bigint"
)


def response_log(spark: SparkSession, folder: str) -> Table:
    """Return the table in which a :class:`Download` logs every response."""
    return Table(spark, folder, RESPONSES_SCHEMA)


class Download:
    """A resumable download that uses ``log`` as its only checkpoint and skips requests already completed there.

    ``last_pages`` sets the last page for resources that never return an empty one, such as random samples of users.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        log: Table,
        last_pages: Mapping[str, int] | None = None,
    ) -> None:
        self._spark = spark
        self._source = source
        self._log = log
        self._last_pages = dict(last_pages or {})
        # Track attempts and required requests without response bodies, so each run parses only its own responses.
        self._ledger = Table(spark, new_folder(spark, "ledger"), _LEDGER_SCHEMA)
        self._next_pages = dict.fromkeys(PAGINATED_RESOURCES, 0)
        self._last_id = 0
        self._version = log.version()
        if self._version:
            self._take_in(log.read())

    def run(self, max_runs: int | None = None) -> None:
        """Attempt each pending request once per run, until it succeeds or has failed ``MAX_ATTEMPTS`` times."""
        for _ in islice(count(), max_runs):
            with IntermediateTables() as intermediates:
                requests, n_requests = intermediates.save_counted(self._open_requests())
                if not n_requests:
                    return
                responses = self._source.fetch(requests).withColumn(
                    "respuesta_id", F.col("number")
                )
                logged_responses = self._log.append(responses, based_on=self._version)
            self._version += 1
            if self._take_in(logged_responses) >= _MAX_FAILED_PAGES:
                raise ConnectionError(
                    f"The source has failed {_MAX_FAILED_PAGES} pages in a row."
                )

    def requests(self) -> DataFrame:
        """Return each required request with its ``attempts``, ``last_status`` and, if it succeeded, ``n_records``."""
        return self._progress().drop("needed_at")

    def responses(self) -> DataFrame:
        """Return the logged responses, excluding prefetched pages beyond the last page."""
        return self._log.read().filter(
            self._within_ends("recurso", "try_cast(clave AS bigint)")
        )

    def _progress(self) -> DataFrame:
        return (
            self._ledger.read()
            .filter(self._within_ends("page_of", "page"))
            .groupBy("recurso", "clave")
            .agg(
                F.expr("int(count(respuesta_id)) AS attempts"),
                F.expr("max_by(estado_http, respuesta_id) AS last_status"),
                F.expr("max(n_records) AS n_records"),
                F.expr("coalesce(min(needed_at), min(page)) AS needed_at"),
            )
        )

    def _within_ends(self, resource: str, page: str) -> Column:
        out_of_range = [
            f"{resource} = '{name}' AND {page} > {last}"
            for name, last in self._last_pages.items()
        ]
        return F.expr(f"({' OR '.join(out_of_range) or 'false'}) IS NOT TRUE")

    def _open_requests(self) -> DataFrame:
        """Return the next run's requests, each with its ``attempt`` and a ``number`` assigned in discovery order."""
        requests = [
            self._progress().filter(f"n_records IS NULL AND attempts < {MAX_ATTEMPTS}")
        ]
        for resource, start in self._next_pages.items():
            end = start + max(_INITIAL_PAGE_COUNT, start // 2)
            pages = self._spark.range(
                start, max(start, min(end, self._last_pages.get(resource, end) + 1))
            )
            requests.append(
                pages.selectExpr(
                    f"'{resource}' AS recurso", "string(id) AS clave", "id AS needed_at"
                )
            )
        return (
            union_batches(requests)
            .orderBy("recurso", "needed_at")
            .selectExpr(
                "recurso",
                "clave",
                "coalesce(attempts, 0) + 1 AS attempt",
                f"monotonically_increasing_id() + {self._last_id + 1} AS number",
            )
        )

    def _take_in(self, responses: DataFrame) -> int:
        """Append responses to the ledger and update the pagination state.

        Returns the highest count of trailing failed pages among resources whose last page is still unknown.
        """
        with IntermediateTables() as intermediates:
            parsed = parse_responses(
                responses, record_schema([*USERS.columns, ORDERS.columns[0]])
            )
            self._ledger.append(
                _attempts_and_required_requests(intermediates.save(parsed))
            )

        resource_stats = (
            self._ledger.read()
            .filter("respuesta_id IS NOT NULL")
            .groupBy("recurso", "page")
            .agg(
                F.expr("count(*) AS attempts"),
                F.expr("max(n_records) AS n"),
                F.expr("max(respuesta_id) AS id"),
            )
            .groupBy("recurso")
            .agg(
                F.expr("max(id) AS last_id"),
                F.expr("max(page) AS asked"),
                F.expr(
                    "coalesce(max(page) FILTER (WHERE n IS NOT NULL), -1) AS answered"
                ),
                F.expr("min(page) FILTER (WHERE attempts = 1 AND n = 0) AS empty"),
            )
        )
        consecutive_failures = 0
        for (
            resource,
            last_id,
            last_requested_page,
            last_successful_page,
            empty_page,
        ) in resource_stats.collect():
            self._last_id = max(self._last_id, last_id)
            if empty_page is not None:
                self._last_pages[resource] = min(
                    empty_page, self._last_pages.get(resource, empty_page)
                )
            if last_requested_page is not None:
                self._next_pages[resource] = last_requested_page + 1
                if resource not in self._last_pages:
                    consecutive_failures = max(
                        consecutive_failures, last_requested_page - last_successful_page
                    )
        return consecutive_failures


def _attempts_and_required_requests(parsed: DataFrame) -> DataFrame:
    page = F.when(
        F.col("recurso").isin(*PAGINATED_RESOURCES), F.expr("try_cast(clave AS bigint)")
    )
    parsed = parsed.withColumns({"page_of": F.col("recurso"), "page": page})
    lineage_cols = ["page_of", "page"]
    users = read_records(
        parsed.filter(f"recurso = '{USERS.name}'"), USERS.columns, lineage_cols
    )
    orders = read_records(
        parsed.filter(f"recurso = '{ORDERS.name}'"), ORDERS.columns[:1], lineage_cols
    )
    specs = (
        (ORDERS.name, users, USERS.key),
        (CALLS, incomplete(users), USERS.key),
        (LINES.name, orders, ORDERS.key),
    )
    required_requests = (
        parents.filter(f"{key} IS NOT NULL").selectExpr(
            f"'{resource}' AS recurso",
            f"string({key}) AS clave",
            f"{ARRIVAL_SEQ_EXPR} AS needed_at",
            *lineage_cols,
        )
        for resource, parents, key in specs
    )
    return union_batches(
        [
            parsed.withColumn("n_records", F.array_size("data")).drop("data"),
            *required_requests,
        ]
    )


def fetch_by_key(
    source: Source, resource: str, parents: DataFrame, key: str
) -> DataFrame:
    """Request ``resource`` once per distinct ``key`` of ``parents``, and return each key with its parsed response.

    A well-formed response without a list means that the key has no records, so its ``outcome`` is ``ok``.
    ``n_records`` is null for failed requests.
    """
    keys = parents.select(key).filter(f"{key} IS NOT NULL").distinct()
    raw = source.fetch(
        keys.selectExpr(
            key, f"'{resource}' AS recurso", f"string({key}) AS clave", "1 AS attempt"
        )
    )
    parsed = materialize(
        parse_responses(raw, record_schema(RESOURCES[resource])).replace(
            NO_LIST, OK, "outcome"
        )
    )
    return parsed.selectExpr(
        "*", f"IF(outcome = '{OK}', coalesce(array_size(data), 0), NULL) AS n_records"
    )
