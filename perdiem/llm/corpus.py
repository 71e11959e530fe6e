"""Shared input columns for corpus operators, and helpers to isolate pass-through columns."""

from __future__ import annotations

import string
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perdiem.llm import arrays

ROW_COLUMN = "row"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def doc_id() -> Column:
    return F.col("doc_id").cast("long")


def text() -> Column:
    """Return the ``text`` column, with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(doc_id().alias("doc_id"), text().alias("text"))


def pack_columns(docs_df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest all input columns in one struct and add ``extra_columns`` without name collisions."""
    aliased_columns = [column.alias(name) for name, column in extra_columns.items()]
    return docs_df.select(F.struct("*").alias(ROW_COLUMN), *aliased_columns)


def unpack_columns(packed_df: DataFrame) -> DataFrame:
    """Reverse ``pack_columns``, returning only the original columns."""
    return packed_df.select(f"{ROW_COLUMN}.*")


def lower_ascii(value: Column) -> Column:
    """Lowercase only A-Z, using the much faster built-in ``lower`` for pure ASCII strings."""
    translated = F.translate(value, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(value) == F.length(value), F.lower(value)).otherwise(
        translated
    )


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, texts: Column
) -> Column:
    """Apply a vectorized function to whole texts, slicing batches to bound memory usage."""

    def apply_in_slices(values: pa.Array) -> pa.Array:
        batches = arrays.slice_batches([pa.record_batch({"text": values})])
        return pa.concat_arrays([func(batch["text"]) for batch in batches])

    return F.arrow_udf(apply_in_slices, return_type)(F.coalesce(texts, F.lit("")))
