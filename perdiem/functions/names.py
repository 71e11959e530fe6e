"""Normalization of column headers, file names and personal names."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_PATTERN = "[a-z0-9]+"

# UTF-8 text incorrectly decoded as ISO-8859-1 contains only ASCII and these two-byte sequences.
_MOJIBAKE_PATTERN = r"^(?:[\x00-\x7F]++|[\xC2\xC3][\x80-\xBF])*+\z"


def _to_ascii(text: str) -> str:
    return "".join(
        char for char in unicodedata.normalize("NFKD", text) if char.isascii()
    )


_LATIN1_TO_ASCII = {chr(code): _to_ascii(chr(code)) for code in range(0x80, 0x100)}


def safe_name(header: str) -> str:
    """Normalize a header to ASCII snake_case."""
    return "_".join(re.findall(_WORD_PATTERN, _to_ascii(header).lower()))


def strip_accents(text: Column) -> Column:
    """Replace each ISO-8859-1 character with the ASCII part of its NFKD form, which may be empty."""
    translations = {
        char: folded for char, folded in _LATIN1_TO_ASCII.items() if len(folded) == 1
    }
    chars_to_drop = [char for char, folded in _LATIN1_TO_ASCII.items() if not folded]
    for char, folded in _LATIN1_TO_ASCII.items():
        if len(folded) > 1:
            text = F.replace(text, F.lit(char), F.lit(folded))
    return F.translate(
        text, "".join([*translations, *chars_to_drop]), "".join(translations.values())
    )


def safe_name_of(header: Column) -> Column:
    """Apply :func:`safe_name` to a column of ISO-8859-1 text."""
    words = F.regexp_extract_all(
        F.lower(strip_accents(header)), F.lit(_WORD_PATTERN), 0
    )
    return F.array_join(words, "_")


def file_year(path: Column) -> Column:
    """Extract the year from a file name's ``YYYY_`` prefix, or return ``''`` if there is none."""
    return F.regexp_extract(F.substring_index(path, "/", -1), r"^(\d{4})_", 1)


def comparable_name(name: Column) -> Column:
    """Normalize a name's case, accents, encoding and punctuation for matching."""
    repaired = F.when(
        name.rlike(_MOJIBAKE_PATTERN), F.encode(name, "ISO-8859-1").cast("string")
    )
    folded = F.lower(
        strip_accents(F.regexp_replace(F.coalesce(repaired, name), r"\p{M}", ""))
    )
    return F.trim(F.regexp_replace(folded, r"[^\p{L}\p{N}]+", " "))
