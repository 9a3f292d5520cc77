"""Tests for transcript parsing and profile enrichment. All transcripts are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, call, make_df, incoming, collect_rows, user
from trastienda.functions import call_rules
from trastienda.functions.call_rules import ExtractionRule
from trastienda.operators.transcripts import (
    CALL_FIELD_SUFFIX,
    classify_lines,
    extract_profiles,
)
from trastienda.plans.profiles.users import clean, enrich

LARGE_COUNT = 50_000

PROFILE_CASES = [
    ("Cliente: Mi número es +57 (300) 555-01.42", {"telefono": "+573005550142"}),
    ("Cliente: Es el 300 555 0142.", {"telefono": "3005550142"}),
    ("Cliente: Mi número es el 300 555 0142", {}),
    ("Cliente: Pues mi teléfono es 3005550142", {}),
    ("Cliente: Mi pedido es 12345678", {"telefono": "12345678"}),
    ("Cliente: El fijo es Cliente: 555 0142", {"telefono": "5550142"}),
    ("Cliente: Es 555+0142 y tengo 30 años", {"edad": 30}),
    ("Cliente: Tengo 34 años y soy mujer", {"edad": 34}),
    ("Cliente: Tengo ٣٤ años", {"edad": 34}),
    ("Cliente: TENGO 34 AÑOS", {}),
    ("Cliente: Tengo 20 años\r\nCliente: Tengo 021 años", {"edad": 21}),
    ("Cliente: Soy MUJER", {"genero": "Mujer"}),
    ("Cliente: NO BINARIO", {"genero": "No binario"}),
    ("Cliente: no-binario", {"genero": "Otro"}),
    ("Cliente: Quiero otro color", {"genero": "Otro"}),
    ("Cliente: Hombre\nCliente: F", {}),
    ("Cliente: F\nCliente: Hombre", {"genero": "Hombre"}),
    ("Cliente: Me llamo Ana María Ruiz", {"nombre": "Ana", "apellido": "María Ruiz"}),
    ("Cliente: Me llamo Ana", {}),
    ("Cliente: Soy de Cali", {"nombre": "de", "apellido": "Cali"}),
    ("Cliente: Mi correo es Ana.Ruiz@Example.test", {"email": "ana.ruiz@example.test"}),
    ("Cliente: Apunte a@b@correo.test", {"email": "b@correo.test"}),
    ("Cliente: Mi correo es m.ruiz@example.test", {}),
    ("Cliente: Vivo en san josé.", {"ciudad": "San José"}),
    ("Cliente: Vivo en Cali desde enero", {"ciudad": "Cali Desde Enero"}),
    ("Cliente: Vivo en México", {"ciudad": "México"}),
    ("Agente: Tengo 50 años\n Cliente: Tengo 20 años\ncliente: Tengo 21 años", {}),
    ("\u00a0\n Cliente: Tengo 20 años", {"edad": 20}),
    ("", {}),
    (None, {}),
    (
        "Cliente: Soy Ana" + " Sol" * LARGE_COUNT,
        {"nombre": "Ana", "apellido": " ".join(["Sol"] * LARGE_COUNT)},
    ),
    (
        "Cliente: Vivo en" + " la" * LARGE_COUNT,
        {"ciudad": " ".join(["La"] * LARGE_COUNT)},
    ),
    (
        "Cliente: " + "xy" * LARGE_COUNT + " " * LARGE_COUNT + "a@b.test",
        {"email": "a@b.test"},
    ),
]


@pytest.fixture(scope="module")
def extracted(spark):
    calls_df = make_df(
        spark,
        "id int, transcripcion string",
        enumerate(text for text, _ in PROFILE_CASES),
    )
    return {
        profile.pop("id"): profile
        for profile in extract_profiles(calls_df).toArrow().to_pylist()
    }


@pytest.mark.parametrize(
    "case",
    range(len(PROFILE_CASES)),
    ids=[ascii(text)[:50] for text, _ in PROFILE_CASES],
)
def test_extracts_profile_fields(extracted, case):
    actual = {
        name.removesuffix(CALL_FIELD_SUFFIX): value
        for name, value in extracted[case].items()
        if value is not None
    }
    assert actual == PROFILE_CASES[case][1]


def test_optimized_patterns_match_reference_patterns(spark):
    reference_patterns = {
        call_rules.PHONE_PATTERN: r"(?i)(?:número es|teléfono es|es el|es)\s*([+\d\s.()-]+)",
        call_rules.AGE_PATTERN: r"[Tt]engo\s+(\d{1,3})\s+años",
        call_rules.GENDER_PATTERN: r"(?i)\b(femenino|masculino|mujer|hombre|no binario|otro)\b",
        call_rules.GENDER_ALIAS_PATTERN: r"(?i)\b(f|m|nobinario|no-binario)\b",
        call_rules.NAME_PATTERN: r"(?i)(?:me llamo|soy|con|habla)\s+([a-záéíóúñ]{2,}(?: [a-záéíóúñ]{2,})+)",
        call_rules.EMAIL_PATTERN: r"([a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,})",
        call_rules.CITY_PATTERN: r"(?i)(?:soy de|vivo en|ciudad es|resido en)\s+([a-záéíóúñ]{2,}(?:\s+[a-záéíóúñ]+)*)",
    }
    tokens = "NÚMERO ES,es el,eſ,Tengo,7 años,٣4,555,+(1),MUJER,no binario,NO-BINARIO,f,M,ſoy,con,Habla,VIVO EN,soy de"
    tokens = [
        *tokens.split(","),
        "İñigo",
        "ıa",
        "Güe",
        "y",
        "a.b",
        "@x.es",
        "@",
        "²",
        "_",
        "😀",
        "𝐚",
    ]
    separators = [
        "",
        "",
        " ",
        " ",
        " ",
        "  ",
        "\t",
        "\r",
        "\x1d",
        "\u00a0",
        "\u200b",
        "\u0301",
        "-",
        ".",
    ]
    rng = random.Random(1)
    lines = [
        "".join(rng.choice(tokens) + rng.choice(separators) for _ in range(8))
        for _ in range(20_000)
    ]

    captures_df = make_df(spark, "line string", zip(lines)).select(
        "line", *(F.regexp_extract("line", p, 1) for p in reference_patterns)
    )
    expected = [
        (
            line,
            *(
                (re.findall(pattern, line) or [""])[0]
                for pattern in reference_patterns.values()
            ),
        )
        for line in lines
    ]
    assert all(any(column) for column in zip(*expected))
    assert_same_rows(captures_df, expected)


def test_supports_custom_extraction_rules(spark):
    rules = [
        ExtractionRule(
            "order", r"pedido (\d+)", lambda capture: {"pedido": capture.cast("bigint")}
        )
    ]
    calls_df = make_df(
        spark,
        "transcripcion string",
        [("Cliente: El pedido 7\nCliente: Digo, el pedido 8",)],
    )
    assert extract_profiles(calls_df, rules=rules).first().asDict() == {
        "pedido_llamada": 8
    }


def test_classified_lines_include_latest_agent_question(spark):
    transcript = "Cliente: Hola\nAgente: ¿Edad?\n\nCliente: Eh\nCliente: Tengo 9 años"
    calls_df = make_df(spark, "llamadas", [call(1, 0, transcript)])
    assert_same_rows(
        classify_lines(calls_df, ["usuario_id"]),
        [
            (1, 1, "Cliente: Hola", None, None),
            (1, 4, "Cliente: Eh", "Agente: ¿Edad?", None),
            (1, 5, "Cliente: Tengo 9 años", "Agente: ¿Edad?", 2),
        ],
    )


def test_enrichment_fills_only_nulls_using_first_call(spark):
    users = [
        incoming(1, user(1, telefono="12", ciudad=None)),
        incoming(2, user(2)),
        incoming(3, user(None)),
    ]
    calls = [
        call(1, 5, "Cliente: Es el 555 0142\nCliente: Vivo en la paz\nCliente: Mujer"),
        call(1, 6, "Cliente: Tengo 99 años"),
        call(2, 0, None),
        call(2, 1, "Cliente: Tengo 40 años"),
    ]
    cleaned_df = clean(
        enrich(
            make_df(spark, "usuarios_lote", users),
            make_df(spark, "llamadas", calls * 2),
        )
    )
    assert collect_rows(
        cleaned_df.orderBy("seq").select(
            "telefono", "ciudad", "edad", "genero", "had_call", "n_filled"
        )
    ) == [
        (None, "La Paz", None, "Femenino", True, 2),
        (None, None, None, None, True, 0),
        (None, None, None, None, False, 0),
    ]
