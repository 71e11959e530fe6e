"""Compact surrogate keys for long values in sorts, shuffles and streaming state."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SORT_KEY = "_sort_key"

# Epoch values make dates and timestamps independent of the session time zone.
_NUMERIC_CONVERTERS = {"date": F.unix_date, "timestamp": F.unix_micros}


def sort_key(df: DataFrame, key: str) -> Column:
    """Return an eight-byte sort prefix to put before ``key`` in a sort-based aggregation or join.

    The prefix does not change the result. Spark sorts by the first eight bytes of the first key
    and fetches full rows only to break ties, and structs and zero-padded ids always tie there.
    String ids use their last characters rather than a hash, since rows in id order compress better.
    """
    is_string = dict(df.dtypes)[key] == "string"
    return (F.substring(key, -8, 8) if is_string else F.xxhash64(key)).alias(SORT_KEY)


def with_sort_key(df: DataFrame, key: str) -> DataFrame:
    return df.select("*", sort_key(df, key))


def literal_array(values: Iterable[object]) -> Column:
    """Build a constant string array without per-element JVM calls. Values cannot contain commas."""
    return F.split(F.lit(",".join(map(str, values))), ",")


def binary_search_floor(bounds: Column, size: int, value: Column) -> Column:
    """Binary search ``size`` sorted bounds for the index of the last one <= ``value``, or 0."""
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(size.bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda idx, step: F.when(
            F.get(bounds, idx + step) <= value, idx + step
        ).otherwise(idx),
    )


def hash_columns(
    df: DataFrame, columns: Iterable[str], optional: Iterable[str] = ()
) -> Column:
    """Return a SHA-256 row hash over the full values of ``columns``.

    Strings are length-prefixed to keep value boundaries and nulls unambiguous. The ``optional``
    string columns are also hashed, but a null value gives the same digest as a missing column.
    """

    def serialize(value: Column) -> Column:
        return F.coalesce(value.cast("string"), F.lit(""))

    dtypes, parts = dict(df.dtypes), []
    for name in sorted(columns):
        if dtypes[name] == "string":
            parts += [serialize(F.octet_length(name)), F.col(name)]
        else:
            parts.append(serialize(_NUMERIC_CONVERTERS.get(dtypes[name], F.col)(name)))
    for name in sorted(optional):
        parts.append(
            F.concat(
                F.lit(f"{name}="), serialize(F.octet_length(name)), F.lit(":"), name
            )
        )
    # Make the hash non-nullable so Spark does not recompute it for a join's null check.
    return F.coalesce(F.unhex(F.sha2(F.concat_ws(":", *parts), 256)), F.lit(b""))
