"""Parse records from logged API responses, whose bodies should be ``{"data": [record, ...]}``.

Bodies are parsed strictly into Spark's variant type and then cast to a declared schema. Unlike ``from_json``, this
preserves decimal precision, distinguishes missing fields from nulls, and keeps one bad element from failing its array.

The variant parser rejects some valid JSON, such as duplicate keys or very large strings, and converts numbers with an
exponent or too many digits to doubles. The few bodies that may be affected fall back to an exact parser in Python.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import DataType, StructType, VariantType

from trastienda.functions.conversion import parse_cell_sql
from trastienda.schema import ColumnSpec

OK = "ok"
NO_ANSWER = "no_answer"
HTTP_ERROR = "http_error"
BAD_BODY = "bad_body"
NO_LIST = "no_list"

FAILURES_SCHEMA = "respuesta_id bigint, recurso string, clave string, solicitado_en timestamp, estado_http int, outcome string"

_LOOKS_LIKE_JSON_OBJECT = r"cuerpo RLIKE r'(?s)\A\s*\{.*\}\s*\z'"
_HAS_INEXACT_NUMBER = r"cuerpo RLIKE r':\s*+-?+(?:[0-9.]{39}|[0-9.]++[eE])'"

# Each JSON field holds its value as text, plus a short placeholder value of the same JSON type.
_MEMBER_TYPE = pa.struct({"text": pa.string(), "of_its_kind": pa.string()})
_FALLBACK_PARSE_TYPE = pa.struct(
    {"is_object": pa.bool_(), "data": pa.list_(pa.map_(pa.string(), _MEMBER_TYPE))}
)


def record_schema(columns: Iterable[ColumnSpec] = (), defaults: bool = False) -> str:
    """Return the struct type for parsing records, for use with :func:`read_records` and the same ``defaults``.

    Fields are read as strings, whether or not they are quoted. Fields that may take a default remain variants,
    which are null only if the field is missing.
    """
    field_types = {
        column.name: "variant" if defaults and column.default else "string"
        for column in columns
    }
    return "struct<{}>".format(
        ", ".join(f"{name}: {dtype}" for name, dtype in field_types.items())
    )


def parse_responses(responses: DataFrame, record_type: str) -> DataFrame:
    """Replace ``cuerpo`` with ``outcome`` and, for valid responses, ``data``, an array of ``record_type``.

    ``outcome`` is the first that applies: ``no_answer`` for a null status, ``http_error`` for a status of 400 or
    above, ``bad_body`` if the body is not a single complete JSON object, ``no_list`` if its ``data`` field is not
    an array, and otherwise ``ok``. Also supports streaming DataFrames.
    """
    passthrough_cols = [name for name in responses.columns if name != "cuerpo"]
    # The parser stops after the first complete value and ignores trailing content. To detect that, wrap the body in
    # an array followed by its own hash, which the body cannot contain, and check that the hash is the second element.
    wrapped_sql = (
        """try_parse_json('[' || cuerpo || ',"' || _digest || '"]') AS _json"""
    )
    is_object = r"try_variant_get(_json, '$[1]', 'string') = _digest AND cuerpo RLIKE r'\A\s*\{' AS _is_object"
    variant_df = (
        responses.withColumn("cuerpo", F.expr("IF(estado_http < 400, cuerpo, NULL)"))
        .selectExpr("*", "sha1(cuerpo) AS _digest")
        .selectExpr("*", wrapped_sql)
        .selectExpr(
            *responses.columns,
            is_object,
            f"try_variant_get(_json, '$[0].data', 'array<{record_type}>') AS _data",
        )
    )
    fallback_body = F.expr(
        f"IF(IF(_is_object, {_HAS_INEXACT_NUMBER}, {_LOOKS_LIKE_JSON_OBJECT}), cuerpo, NULL)"
    )
    data_sql = f"""CASE
        WHEN _exact.is_object THEN transform(_exact.data, members -> {_fallback_record_expr(record_type)})
        WHEN _is_object THEN _data
    END AS data"""
    outcome_sql = f"""CASE
        WHEN estado_http IS NULL THEN '{NO_ANSWER}'
        WHEN estado_http >= 400 THEN '{HTTP_ERROR}'
        WHEN (_is_object OR _exact.is_object) IS NOT TRUE THEN '{BAD_BODY}'
        WHEN data IS NULL THEN '{NO_LIST}'
        ELSE '{OK}'
    END AS outcome"""
    parsed_df = variant_df.withColumn("_exact", _fallback_parse(fallback_body))
    return parsed_df.selectExpr("*", data_sql).selectExpr(
        *passthrough_cols, outcome_sql, "data"
    )


def _fallback_parse(bodies: Column) -> Column:
    """Parse non-null bodies in Python into an ``is_object`` flag and record fields, preserving numeric literals."""

    class NumberLiteral(str):
        pass

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def clean_utf8(text: str) -> str:
        return text.encode(errors="replace").decode()

    def to_field(value: object) -> dict:
        text = (
            value
            if isinstance(value, str)
            else json.dumps(value, ensure_ascii=False, separators=(",", ":"))
        )
        type_placeholder = (
            "0" if isinstance(value, NumberLiteral) else json.dumps(type(value)())
        )
        return {
            "text": None if value is None else clean_utf8(text),
            "of_its_kind": type_placeholder,
        }

    def to_field_map(record: object) -> dict | None:
        return (
            {clean_utf8(name): to_field(value) for name, value in record.items()}
            if type(record) is dict
            else None
        )

    def parse_body(body: str | None) -> dict:
        try:
            envelope = body and json.loads(
                body,
                parse_int=NumberLiteral,
                parse_float=NumberLiteral,
                parse_constant=reject_constant,
            )
        except (ValueError, RecursionError):
            envelope = None
        if not isinstance(envelope, dict):
            return {"is_object": False}
        records = envelope.get("data")
        return {
            "is_object": True,
            "data": (
                list(map(to_field_map, records)) if isinstance(records, list) else None
            ),
        }

    def parse_batch(batch: pa.Array) -> pa.Array:
        return pa.array(map(parse_body, batch.to_pylist()), _FALLBACK_PARSE_TYPE)

    return F.arrow_udf(parse_batch, from_arrow_type(_FALLBACK_PARSE_TYPE))(bodies)


def _fallback_record_expr(record_type: str) -> str:
    """Build SQL that converts the fallback ``members`` to ``record_type``: a struct, or a map of type placeholders."""
    target_type = DataType.fromDDL(f"record {record_type}")["record"].dataType
    if not isinstance(target_type, StructType):
        return "transform_values(members, (name, member) -> parse_json(member.of_its_kind))"
    field_exprs = []
    for field in target_type:
        member = f"members['{field.name}']"
        as_variant = f"coalesce(CAST({member}.text AS variant), parse_json({member}.of_its_kind))"
        field_exprs.append(
            f"{as_variant if field.dataType == VariantType() else f'{member}.text'} AS {field.name}"
        )
    return f"IF(members IS NULL, NULL, struct({', '.join(field_exprs)}))"


def failures(responses: DataFrame) -> DataFrame:
    """Return the parsed responses that failed, with the failure reason in ``outcome``."""
    return responses.where(f"outcome <> '{OK}'").selectExpr(
        "respuesta_id", "recurso", "clave", "solicitado_en", "estado_http", "outcome"
    )


def read_records(
    responses: DataFrame,
    columns: Sequence[ColumnSpec],
    carry: Sequence[str] = (),
    defaults: bool = False,
) -> DataFrame:
    """Explode parsed responses into records: ``respuesta_id``, zero-based ``posicion``, ``carry`` and ``columns``.

    Strings are left unchanged, even if empty. Other fields are cast whether or not they are quoted, and are null
    if missing, null or unparseable. With ``defaults``, a missing field takes its column's default instead, and
    ``n_defaulted`` counts the defaults applied.
    """
    default_cols = [column for column in columns if defaults and column.default]
    select_exprs = []
    for column in columns:
        text_sql = f"CAST(record.{column.name} AS string)"
        value_sql = (
            text_sql if column.type == "string" else parse_cell_sql(text_sql, column)
        )
        if column in default_cols:
            value_sql = f"IF(record.{column.name} IS NULL, CAST({column.default} AS {column.type}), {value_sql})"
        select_exprs.append(f"{value_sql} AS {column.name}")
    if defaults:
        default_count_sql = " + ".join(
            f"int(record.{column.name} IS NULL)" for column in default_cols
        )
        select_exprs.append(f"{default_count_sql or 0} AS n_defaulted")

    records = responses.selectExpr(
        "respuesta_id", *carry, "posexplode(data) AS (posicion, record)"
    )
    return records.selectExpr("respuesta_id", "posicion", *carry, *select_exprs)
