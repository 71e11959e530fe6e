"""Parsers for strings in Brazilian formats. Invalid input returns null instead of raising.

Results are independent of the session's ANSI mode, time zone and date parser policy.
"""

from __future__ import annotations

import math
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from perdiem.schema import ColumnType

# Boolean literals used in the source files.
TRUE_VALUES = ("SIM",)
FALSE_VALUES = ("NAO", "NÃO")

# Patterns for dd/MM/yyyy, HH:mm and the characters allowed in a number.
DATE_PATTERN = r"^\d\d/\d\d/(?!0000)\d{4}\z"
TIME_PATTERN = r"^([01]\d|2[0-3]):[0-5]\d\z"
NUMBER_PATTERN = r"^[-+0-9.,eE\s]++\z"

# Nearly all amounts take one of two fast paths: they are zero, or too short to overflow.
_ZERO = "0,00"
_SHORT_NUMBER_PATTERN = r"^[-+0-9., ]{1,300}+\z"


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in strict ``dd/MM/yyyy`` format."""
    iso_date = F.concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return F.when(text.rlike(DATE_PATTERN), iso_date).try_cast("date")


def parse_time(text: Column) -> Column:
    """Parse a time in strict ``HH:mm`` format as a timestamp on 1970-01-01 UTC."""
    minutes = text.substr(1, 2).try_cast("int") * 60 + text.substr(4, 2).try_cast("int")
    return F.when(text.rlike(TIME_PATTERN), F.timestamp_seconds(minutes * 60))


def parse_amount(text: Column) -> Column:
    """Parse a finite number with ``.`` as thousands separator and ``,`` as decimal separator."""
    number = F.replace(F.replace(text, F.lit(".")), F.lit(","), F.lit(".")).try_cast(
        "double"
    )
    is_finite = text.rlike(NUMBER_PATTERN) & (F.abs(number) < math.inf)
    # Adding 0.0 turns -0.0 into 0.0.
    return F.when(text == _ZERO, 0.0).when(
        text.rlike(_SHORT_NUMBER_PATTERN) | is_finite, number + 0.0
    )


def parse_flag(text: Column) -> Column:
    """Parse a yes/no flag as a boolean, ignoring case and surrounding spaces."""
    normalized = F.upper(F.trim(text))
    return F.when(normalized.isin(*FALSE_VALUES), False).when(
        normalized.isin(*TRUE_VALUES), True
    )


def parse_ordinal(text: Column) -> Column:
    """Parse one to nine digits, with optional surrounding spaces, as an integer."""
    return F.when(text.rlike(r"^ *\d{1,9} *\z"), text).try_cast("int")


_PARSERS = {
    ColumnType.DATE: parse_date,
    ColumnType.TIME: parse_time,
    ColumnType.AMOUNT: parse_amount,
    ColumnType.FLAG: parse_flag,
}


@cache
def parsed_column(name: str, kind: ColumnType) -> Column:
    """Parse the named string column as a date, time, amount or flag, keeping its name.

    Expressions are cached because building one takes hundreds of JVM calls.
    """
    return _PARSERS[kind](F.col(name)).alias(name)
