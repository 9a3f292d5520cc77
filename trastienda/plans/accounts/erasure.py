"""Erase customers' personal data from all tables while preserving their sales records.

``erased_ids`` is a table of distinct ``usuario_id`` values; customers are matched on that id only. Every step is
idempotent.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.operators.joins import skew_join
from trastienda.operators.selection import union_batches
from trastienda.plans.extraction.fetched import CALLS, FetchedResponses
from trastienda.schema import USERS

ERASED_NAME = "Borrado"
ERASED_DOMAIN = "borrado.invalid"


def anonymize_users(users: DataFrame, erased_ids: DataFrame) -> DataFrame:
    """Return all users, redacting erased users' PII. Their rows are kept so that their orders are not orphaned."""
    redactions = {
        "nombre": F.lit(ERASED_NAME),
        "apellido": F.lit(ERASED_NAME),
        "email": F.expr(f"usuario_id || '@{ERASED_DOMAIN}'"),
        **dict.fromkeys(["telefono", "ciudad", "edad", "genero"], F.lit(None)),
    }
    return (
        users.join(
            erased_ids.withColumn("is_erased", F.lit(True)), "usuario_id", "left"
        )
        .withColumns(
            {
                name: F.when(F.col("is_erased"), value).otherwise(F.col(name))
                for name, value in redactions.items()
            }
        )
        .select(users.columns)
    )


def drop_erased_users(df: DataFrame, erased_ids: DataFrame) -> DataFrame:
    return df.join(erased_ids, "usuario_id", "left_anti").select(df.columns)


def purge_response_log(log: DataFrame, erased_ids: DataFrame) -> DataFrame:
    """Remove erased users' calls and user records from the response log.

    An unreadable page of users could contain an erased user, so its body is set to null. Readable pages are
    rewritten only if they contain an erased user.
    """
    fetched = FetchedResponses(log, [USERS.name])
    positions = (
        fetched.users()
        .join(erased_ids, "usuario_id")
        .groupBy("respuesta_id")
        .agg(F.collect_set("posicion"))
    )
    unreadable = fetched.failures().selectExpr("respuesta_id", "true AS is_unreadable")
    affected = union_batches([positions.toDF("respuesta_id", "places"), unreadable])
    redacted_body = _remove_json_records(
        F.expr("IF(places IS NULL, NULL, cuerpo)"), F.col("places")
    )
    user_pages = skew_join(
        log.filter(f"recurso = '{USERS.name}'"), affected, "respuesta_id"
    ).withColumn(
        "cuerpo",
        F.when(F.col("is_unreadable").isNull(), F.coalesce(redacted_body, "cuerpo")),
    )
    calls = log.filter(f"recurso = '{CALLS}'").join(
        erased_ids.selectExpr("string(usuario_id) clave"), "clave", "left_anti"
    )
    other_responses = log.filter(
        f"(recurso IN ('{USERS.name}', '{CALLS}')) IS NOT TRUE"
    )
    return union_batches([user_pages, calls, other_responses]).select(log.columns)


def _remove_json_records(bodies: Column, positions: Column) -> Column:
    """Drop elements at ``positions`` from the ``data`` array of valid JSON objects, keeping other values verbatim."""
    separator_pattern = re.compile(r"[\s,:]*")

    def iter_json_items(body: str, offset: int) -> Iterator[tuple[object, int, int]]:
        """Yield ``(item, start, end)`` for each key and value in the JSON object or array starting at ``offset``."""
        decoder = json.JSONDecoder(parse_int=str)
        end = offset + 1
        while body[start := separator_pattern.match(body, end).end()] not in "]}":
            value, end = decoder.raw_decode(body, start)
            yield value, start, end

    def remove_records(body: str, drop_indices: set[int]) -> str:
        members = iter_json_items(body, body.index("{"))
        *_, (start, end) = (
            value[1:] for key, value in zip(members, members) if key[0] == "data"
        )
        retained = (
            body[lo:hi]
            for i, (_, lo, hi) in enumerate(iter_json_items(body, start))
            if i not in drop_indices
        )
        return f"{body[:start]}[{', '.join(retained)}]{body[end:]}"

    def remove_records_batch(bodies: pa.Array, positions: pa.Array) -> pa.Array:
        rows = zip(bodies.to_pylist(), positions.to_pylist())
        return pa.array(
            [
                body and remove_records(body, set(drop_indices))
                for body, drop_indices in rows
            ],
            pa.string(),
        )

    return F.arrow_udf(remove_records_batch, "string")(bodies, positions)
