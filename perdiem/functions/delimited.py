"""The CSV dialect of the source files, and expressions for parsing their lines."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The publisher's CSV dialect. Fields may be double-quoted, with embedded quotes escaped as \".
ENCODING = "ISO-8859-1"
SEPARATOR = ";"

# Matches a separator and the following field. An unclosed quote extends to the end of the line.
_FIELD_PATTERN = rf'(?s){SEPARATOR}((?:"(?:[^"\\]++|\\.)*+"?)?[^{SEPARATOR}]*+)'
_QUOTED_PATTERN = r'(?s)^"(.*)"(?!.)'
_NON_BLANK_PATTERN = r"[^\x00-\x20]"


def split_header(line: str) -> list[str]:
    """Return the unquoted fields of a line, or an empty list if it is blank."""
    if not re.search(_NON_BLANK_PATTERN, line):
        return []
    return [
        field[1:-1].replace('\\"', '"') if re.match(_QUOTED_PATTERN, field) else field
        for field in re.findall(_FIELD_PATTERN, SEPARATOR + line)
    ]


def is_blank(line: Column) -> Column:
    """Check whether a line has only spaces and control characters. Readers skip such lines."""
    return ~line.rlike(_NON_BLANK_PATTERN)


def _split_raw_fields(line: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(F.lit(SEPARATOR), line), F.lit(_FIELD_PATTERN), 1
    )


def field_count(line: Column) -> Column:
    """Count the fields in a line, including empty ones."""
    return F.size(_split_raw_fields(line))


def fields(line: Column) -> Column:
    """Split a line into an array of unquoted, untrimmed fields."""

    def unquote(field: Column) -> Column:
        unquoted = F.replace(
            F.regexp_extract(field, _QUOTED_PATTERN, 1), F.lit('\\"'), F.lit('"')
        )
        return F.when(field.rlike(_QUOTED_PATTERN), unquoted).otherwise(field)

    return F.transform(_split_raw_fields(line), unquote)
