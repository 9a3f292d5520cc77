"""Response parsing tests. All response bodies, including the malformed ones, are synthetic."""

from decimal import Decimal

from tests.support import make_df, response, collect_rows
from trastienda.schema import MONEY, ColumnSpec
from trastienda.sources.responses import parse_responses, read_records, record_schema

OUTCOME_CASES = [
    (None, '{"data": []}', "no_answer"),
    (400, '{"data": []}', "http_error"),
    (200, ' {"data": []}\n', "ok"),
    (304, '{"total": 1, "data": [{"a": 1, "a": 2}]}', "ok"),
    *(
        (200, body, "no_list")
        for body in [
            "{}",
            '{"data": null}',
            '{"data": {}}',
            '{"data": "[]"}',
            '{"Data": []}',
        ]
    ),
    *(
        (200, body, "bad_body")
        for body in [None, "", "null", "[]", '"{}"', "<html>", '{"data": [{"a": 1}']
    ),
    *(
        (200, '{"data": []}' + suffix, "bad_body")
        for suffix in [" x", "{}", ",{}", "]", ',"end of body"] x}']
    ),
    *(
        (200, body, "bad_body")
        for body in [
            "{'data': []}",
            '{"data": [NaN]}',
            '{"data": [01]}',
            '{"data": [1,]}',
        ]
    ),
]

COLUMNS = [
    ColumnSpec("id", "bigint"),
    ColumnSpec("fee", MONEY, default="0"),
    ColumnSpec("note", "string"),
]
BODY = r"""{"data": [
    {"note": "", "id": 9007199254740993, "fee": 12345678.905},
    {"id": " 7.9 ", "fee": null, "note": "ñ😀", "extra": {"id": 1}},
    {"id": [1], "fee": "n/d"},
    {"ID": 5},
    "not a record"
]}"""


def records(spark, **options):
    log = make_df(spark, "respuestas_api", [response(1, "x", None, BODY)])
    parsed_df = parse_responses(log, record_schema(COLUMNS, **options))
    return collect_rows(
        read_records(parsed_df, COLUMNS, **options)
        .orderBy("posicion")
        .drop("respuesta_id", "posicion")
    )


def test_parse_responses_classifies_outcomes(spark):
    log = [
        response(i, "x", None, body, status)
        for i, (status, body, _) in enumerate(OUTCOME_CASES)
    ]
    parsed_df = parse_responses(
        make_df(spark, "respuestas_api", log), record_schema()
    ).orderBy("respuesta_id")
    assert collect_rows(parsed_df.selectExpr("outcome", "data IS NOT NULL")) == [
        (outcome, outcome == "ok") for *_, outcome in OUTCOME_CASES
    ]


def test_read_records_preserves_precision_and_nulls_only_invalid_values(spark):
    assert records(spark) == [
        (9007199254740993, Decimal("12345678.91"), ""),
        (7, None, "ñ😀"),
        (None, None, None),
        (None, None, None),
        (None, None, None),
    ]


def test_defaults_apply_only_to_missing_fields(spark):
    fees = [
        (fee, n_defaulted) for _, fee, _, n_defaulted in records(spark, defaults=True)
    ]
    assert fees == [(Decimal("12345678.91"), 0), (None, 0), (None, 0), (0, 1), (0, 1)]


def test_json_rejected_or_rounded_by_fast_parser_is_parsed_exactly(spark):
    edge_cases = [
        '"x": 1, "x": 2',
        f'"x": {"9" * 1200}',
        f'"x": "{"y" * 21_000_000}"',
        '"x": 1e3',
    ]
    bodies = [BODY.replace('"ID": 5', edge_case) for edge_case in edge_cases]
    bodies.append(
        f'{{"data": [{{"id": 1e3, "fee": 3.4E+1}}, {{"id": {"9" * 1200}, "fee": 0.00{"4" + "9" * 50}}}]}}'
    )
    log = make_df(
        spark,
        "respuestas_api",
        [response(i, "x", None, body) for i, body in enumerate(bodies)],
    )
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"

    records_df = read_records(
        parse_responses(log, record_schema(COLUMNS, defaults=True)),
        COLUMNS,
        defaults=True,
    )
    expected_numeric_rows = [(None, None, None, 0), (None, 0, None, 0)]
    assert [row[2:] for row in sorted(collect_rows(records_df))] == records(
        spark, defaults=True
    ) * 4 + expected_numeric_rows
