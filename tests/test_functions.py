import random
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, collect_rows
from trastienda.functions.contacts import (
    normalize_email,
    normalize_gender,
    normalize_name,
    normalize_phone,
)
from trastienda.functions.dates import month_bucket, utc_date, utc_hour
from trastienda.functions.money import mean_money, round_money, safe_ratio
from trastienda.functions.text import collapse_whitespace, full_name, strip, title_case

# Synthetic contact details.
CASES = {
    collapse_whitespace: {
        " a \t b\n": "a b",
        "  ": "",
        "a\u00a0\u3000b\x1f": "a b",
        "a\u200bb": "a\u200bb",
    },
    normalize_email: {" A@Example.TEST ": "a@example.test", "Nope": "nope", "": ""},
    normalize_gender: {
        "f": "Femenino",
        " Hombre\n": "Masculino",
        "No  binario": "Otro",
        "femenino": "femenino",
        "MUJER": "MUJER",
    },
    normalize_phone: {
        "+57 300-555-0142": "573005550142",
        "012345678": "012345678",
        "555 0142x89": "5550142",
        "555 0142 Ext. 7\n": "5550142",
        "555 0142 extension7 X3": "5550142",
        "555 0142 x 7": "55501427",
        "555 0142 extensión 7": "55501427",
        "5550142.0": "55501420",
        " ": None,
        "123456": None,
        "1" * 16: None,
    },
    normalize_name: {
        "jean-luc  o'neil": "Jean-Luc O'Neil",
        "DE LA CRUZ": "De La Cruz",
        "e\u0301ric": "E\u0301Ric",
    },
}


def apply_to_values(spark, function, values, data_type="string"):
    return [
        row[0]
        for row in collect_rows(
            make_df(spark, f"value {data_type}", zip(values)).select(function("value"))
        )
    ]


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_cleaning_functions_normalize_values(spark, function):
    cases = {**CASES[function], None: None}
    assert apply_to_values(spark, function, cases) == list(cases.values())


@pytest.mark.parametrize(
    ("function", "in_python"),
    [
        (title_case, str.title),
        (strip, str.strip),
        (collapse_whitespace, lambda text: " ".join(text.split())),
    ],
)
def test_text_functions_match_python_on_random_text(spark, function, in_python):
    rng = random.Random(1)
    alphabet = "aAzZñÑéÉßǆﬁİıªжЖ中😀𐐀𐐨1'-_. \t\n\x1c\x85\u00a0\u2028\u3000\u200b\u0301"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(3000)]
    assert apply_to_values(spark, function, texts) == [
        in_python(text) for text in texts
    ]


def test_full_name_requires_both_names(spark):
    names = make_df(
        spark, "given string, family string", [("Ana", "Ruiz"), ("Ana", None)]
    )
    assert collect_rows(names.select(full_name("given", "family"))) == [
        ("Ana Ruiz",),
        (None,),
    ]


def test_round_money_rounds_half_away_from_zero(spark):
    amounts = [Decimal("0.125"), Decimal("-0.125"), Decimal("0.124")]
    assert apply_to_values(spark, round_money, amounts, "decimal(9,3)") == [
        Decimal("0.13"),
        Decimal("-0.13"),
        Decimal("0.12"),
    ]


def test_mean_money_avoids_double_rounding(spark):
    sums = [
        (Decimal("20.01"), 2),
        (Decimal("-20.01"), 2),
        (Decimal("4999999999.99"), 10**12),
        (Decimal(1), 0),
    ]
    means = make_df(spark, "total decimal(38,2), n bigint", sums).select(
        mean_money(F.col("total"), F.col("n"))
    )
    assert collect_rows(means) == [
        (Decimal("10.01"),),
        (Decimal("-10.01"),),
        (Decimal("0.00"),),
        (None,),
    ]


def test_safe_ratio_returns_null_for_non_positive_denominator(spark):
    df = make_df(spark, "part int, whole int", [(1, 4), (1, 0), (1, -4)])
    assert collect_rows(df.select(safe_ratio(F.col("part"), F.col("whole")))) == [
        (0.25,),
        (None,),
        (None,),
    ]


def test_calendar_buckets(spark):
    timestamp = datetime(1969, 12, 31, 0, 59, 59, 999999, timezone.utc)
    assert apply_to_values(spark, utc_date, [timestamp, None], "timestamp") == [
        date(1969, 12, 31),
        None,
    ]
    assert apply_to_values(spark, utc_hour, [timestamp], "timestamp") == [
        datetime(1969, 12, 31, tzinfo=timezone.utc)
    ]
    assert apply_to_values(spark, month_bucket, [date(2024, 2, 29)], "date") == [
        date(2024, 2, 1)
    ]
