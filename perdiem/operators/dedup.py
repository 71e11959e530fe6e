"""Deduplication operators. All comparisons are null-safe."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perdiem.functions.keys import hash_columns, sort_key
from perdiem.operators.sieve import BloomFilter
from perdiem.workspace import ScratchDirectory

TEXT_DIGEST = "text_digest"
RECORD_KEY = "record_key"


def with_record_key(
    df: DataFrame, columns: Sequence[str], optional: Sequence[str] = ()
) -> DataFrame:
    """Add ``record_key``, a 32-byte hash used in place of the columns in shuffles and state.

    A stored key stays valid if one of the ``optional`` columns is later added to the schema.
    """
    return df.withColumn(RECORD_KEY, hash_columns(df, columns, optional))


def deduplicate(df: DataFrame, provenance_cols: Sequence[str]) -> DataFrame:
    """Deduplicate on all columns except ``provenance_cols``, keeping the minimum provenance.

    Duplicates are combined before the shuffle, and the result is deterministic across task retries.
    """
    data_cols = [name for name in df.columns if name not in provenance_cols]
    grouped = df.groupBy(sort_key(df, data_cols[0]), *data_cols)
    deduplicated_df = grouped.agg(F.min(F.struct(*provenance_cols)).alias("_first"))
    return deduplicated_df.select(*data_cols, "_first.*").select(*df.columns)


def deduplicate_stored(
    df: DataFrame, provenance_cols: Sequence[str], scratch: ScratchDirectory
) -> DataFrame:
    """Like :func:`deduplicate`, for data that is cheaper to scan three times than to shuffle.

    Only hashes are shuffled for the full input. Rows with duplicate hashes are then compared by value.
    """
    data_cols = [name for name in df.columns if name not in provenance_cols]
    candidates_df, unique_df = BloomFilter(scratch, df, data_cols, repeated=True).split(
        df
    )
    return unique_df.union(deduplicate(candidates_df, provenance_cols))


def deduplicate_within_batches(keyed_df: DataFrame) -> DataFrame:
    """Keep one row per ``record_key`` in each Arrow batch, without a shuffle and without state.

    Streaming ``dropDuplicates`` has no map-side aggregation, so it would otherwise send every
    duplicate of a record to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch[RECORD_KEY]
            yield batch.take(pc.index_in(pc.unique(keys), value_set=keys))

    return keyed_df.mapInArrow(deduplicate_batches, keyed_df.schema)


def narrowed(df: DataFrame, keep_text: Sequence[str]) -> DataFrame:
    """Replace string columns not in ``keep_text`` with one digest, keeping distinct rows distinct.

    Every column still counts towards deduplication, but unneeded text is not shuffled.
    """
    hashed_cols = [
        name for name, dtype in df.dtypes if dtype == "string" and name not in keep_text
    ]
    retained_cols = [name for name in df.columns if name not in hashed_cols]
    return df.select(hash_columns(df, hashed_cols).alias(TEXT_DIGEST), *retained_cols)


def find_new_records(
    df: DataFrame, existing_df: DataFrame, ignore: Sequence[str] = ()
) -> DataFrame:
    """Return the rows not in ``existing_df``, comparing all columns except ``ignore``.

    Columns missing from either side are treated as null. Only the record keys of ``existing_df``
    are shuffled.
    """
    df, existing_df = (
        df.unionByName(existing_df.limit(0), allowMissingColumns=True),
        existing_df.unionByName(df.limit(0), allowMissingColumns=True),
    )
    data_cols = [name for name in df.columns if name not in ignore]
    existing_keys = with_record_key(existing_df, data_cols).select(RECORD_KEY)
    return (
        with_record_key(df, data_cols)
        .join(existing_keys, RECORD_KEY, "left_anti")
        .drop(RECORD_KEY)
    )


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], first: Sequence[str] = ()
) -> DataFrame:
    """Return the maximum row per key, comparing ``first`` and then the other columns in order."""
    other_cols = [name for name in df.columns if name not in (*keys, *first)]
    grouped = df.groupBy(sort_key(df, keys[0]), *keys)
    max_df = grouped.agg(F.max(F.struct(*first, *other_cols)).alias("_best"))
    return max_df.select(*keys, "_best.*").select(*df.columns)
