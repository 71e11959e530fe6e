"""Reading Brazilian dates, times, amounts and flags. The bad values are made up for the tests."""

from __future__ import annotations

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from perdiem.functions import parsing
from perdiem.functions.money import round_cents
from tests.support import evaluate_expression

SESSION_CONFIGS = [
    {"spark.sql.ansi.enabled": "true"},
    {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.legacy.timeParserPolicy": "LEGACY",
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    },
]


@pytest.fixture(params=SESSION_CONFIGS, ids=["ansi", "legacy"])
def check(request, spark, configure):
    configure(request.param)

    def assert_parses(parser, valid: dict, invalid: list) -> None:
        cases = {**valid, **dict.fromkeys([*invalid, "", " ", "Sem informação", None])}
        assert (
            dict(zip(cases, evaluate_expression(spark, parser, list(cases)))) == cases
        )

    return assert_parses


def test_parse_amount(check):
    valid = {
        "1.234,56": 1234.56,
        "1234,56": 1234.56,
        "-1.234,56": -1234.56,
        " 12,5 ": 12.5,
        "10,500": 10.5,
        "1.5": 15.0,
        "0,00": 0.0,
        "1e3": 1000.0,
    }
    invalid = [
        "-",
        ",",
        "R$ 1,00",
        "1,2,3",
        "(30,00)",
        "1 000",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
    ]
    check(parsing.parse_amount, valid, invalid)


def test_parse_date(check):
    valid = {
        "31/12/2020": date(2020, 12, 31),
        "29/02/2020": date(2020, 2, 29),
        "05/10/1582": date(1582, 10, 5),
    }
    out_of_range = [
        "31/02/2020",
        "29/02/2021",
        "00/01/2020",
        "01/13/2020",
        "01/01/0000",
    ]
    malformed = [
        "1/2/2020",
        "2020-12-31",
        "07/08/19",
        " 01/02/2020",
        "01/02/2020\n",
        "1 /02/2020",
    ]
    check(parsing.parse_date, valid, out_of_range + malformed)


def test_parse_time_returns_utc_timestamp_on_epoch_date(check):
    valid = {"00:00": 0, "13:45": 49_500, "23:59": 86_340}
    invalid = ["24:00", "25:00", "10:61", "9:05", "13:45:10", "12h30"]
    check(lambda col: F.unix_seconds(parsing.parse_time(col)), valid, invalid)


def test_parse_flag(check):
    valid = {"SIM": True, "sim ": True, "NÃO": False, " Não": False, "nao": False}
    check(parsing.parse_flag, valid, ["S", "N", "true", "NÃO"])


def test_parse_ordinal(check):
    valid = {"1": 1, "02": 2, " 10 ": 10, "999999999": 999_999_999}
    check(parsing.parse_ordinal, valid, ["1A", "-1", "+1", "1.0", "1234567890", "\t1"])


def test_parse_amount_normalizes_negative_zero(spark):
    assert str(evaluate_expression(spark, parsing.parse_amount, ["-0,00"])) == "[0.0]"


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.integers(-(10**14), 10**14), min_size=40))
def test_formatted_amounts_round_trip(spark, cents):
    amounts = [value / 100 for value in cents]
    formatted = [
        f"{amount:,.2f}".translate(str.maketrans(",.", ".,")) for amount in amounts
    ]
    assert evaluate_expression(spark, parsing.parse_amount, formatted) == amounts


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.dates(), min_size=40))
def test_formatted_dates_round_trip(spark, dates):
    formatted = [f"{value.day:02}/{value.month:02}/{value.year:04}" for value in dates]
    assert evaluate_expression(spark, parsing.parse_date, formatted) == dates


def test_round_cents_tolerates_floating_point_error(spark):
    amounts = [0.1 + 0.2, 1.005, -1.005, 2.675, 0.004, -0.004, 1e12 + 0.25]
    rounded = evaluate_expression(spark, round_cents, amounts, "double")
    assert rounded == [0.3, 1.01, -1.01, 2.68, 0.0, 0.0, 1e12 + 0.25]
