"""Headers, lines and personal names. The names and the garbled text are made up for the tests."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from perdiem.functions.delimited import field_count, fields, split_header
from perdiem.functions.names import comparable_name, file_year, safe_name, safe_name_of
from tests.support import evaluate_expression

LINES = {
    "a;b": ["a", "b"],
    '"a;b";"c"': ["a;b", "c"],
    '"say \\"hi\\"; go";x': ['say "hi"; go', "x"],
    ';"";': ["", "", ""],
    ' a ;" b "': [" a ", " b "],
    '5" disk;b': ['5" disk', "b"],
    '"Período\x85";b': ["Período\x85", "b"],
}


@pytest.mark.parametrize(
    ("header", "name"),
    [
        ("Número da Proposta (PCDP)", "numero_da_proposta_pcdp"),
        ("Período - Data de início", "periodo_data_de_inicio"),
        ("  Data da emissão/compra ", "data_da_emissao_compra"),
        ("Nº__do\xa0ofício", "no_do_oficio"),
        ("Straße", "strae"),
        ("(?)", ""),
    ],
)
def test_safe_name_normalizes_headers(header, name):
    assert safe_name(header) == name


@settings(database=None)
@given(st.text())
def test_safe_name_is_ascii_snake_case_and_idempotent(header):
    name = safe_name(header)
    assert re.fullmatch(r"([a-z0-9]+(_[a-z0-9]+)*)?", name)
    assert safe_name(name) == name


def test_spark_and_python_normalize_latin1_headers_identically(spark):
    headers = [f"A{chr(code_point)}b {chr(code_point)}" for code_point in range(256)]
    assert evaluate_expression(spark, safe_name_of, headers) == list(
        map(safe_name, headers)
    )


def test_spark_and_python_split_lines_identically(spark):
    expected = list(LINES.values())
    assert list(map(split_header, LINES)) == expected
    assert evaluate_expression(spark, fields, list(LINES)) == expected
    assert evaluate_expression(spark, field_count, list(LINES)) == list(
        map(len, expected)
    )


def test_long_quoted_field_is_parsed_intact(spark):
    text = 'ida; \\"volta\\" ' * 20_000
    assert evaluate_expression(spark, fields, [f'1;"{text}";2']) == [
        ["1", text.replace('\\"', '"'), "2"]
    ]


def test_file_year_is_extracted_from_basename_only(spark):
    paths = [
        "2020/2019_Viagem.csv",
        "2017_Viagem.csv",
        "2020_a/b_Viagem.csv",
        "a/20201_Viagem.csv",
    ]
    assert evaluate_expression(spark, file_year, paths) == ["2019", "2017", "", ""]


def test_name_variants_normalize_to_same_value(spark):
    variants = ["JOÃO D'ÁVILA", " joao  d avila ", "João d'Ávila"]
    variants.append(variants[0].encode().decode("latin-1"))
    assert set(evaluate_expression(spark, comparable_name, variants)) == {
        "joao d avila"
    }
