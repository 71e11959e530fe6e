"""Skew-resistant joins. Wrap a composite or nullable join key in a struct."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perdiem.functions.keys import SORT_KEY
from perdiem.operators.frames import repeat_rows

BROADCAST_BYTES_SETTING = "spark.perdiem.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
HOT_KEY_ROWS_SETTING = "spark.perdiem.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

_SAMPLED_ROWS_PER_HOT_KEY = 100
_HOT_KEYS_PER_PARTITION = 10
_COPIES = "_copies"
_BYTES_PER_FIELD = 16


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the keys too frequent for one task, grouped by number of salt buckets."""

    by_salts: Mapping[int, Sequence[int]] = field(default_factory=dict)

    def salts(self, key: str) -> Column:
        """Return the number of salt buckets for each row's key."""
        when_clauses = (
            f"WHEN xxhash64(`{key}`) IN ({', '.join(map(str, hashes))}) THEN {num_salts}"
            for num_salts, hashes in self.by_salts.items()
        )
        return F.expr(f"CASE {' '.join(when_clauses)} ELSE 1 END")


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is salted."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def find_hot_keys(
    df: DataFrame,
    key: str,
    max_rows_per_key: int | None = None,
    limit: int | None = None,
) -> HotKeys:
    """Estimate from a sample which keys, including null, have more than ``limit`` rows.

    The estimate only affects partitioning, never join results. A larger cluster has more partitions
    and gets more keys salted: any unsalted key is within the limit, or under a tenth of an average
    partition. No job is run if the known upper bound ``max_rows_per_key`` is within the limit.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    limit = limit or get_hot_key_threshold(df.sparkSession)
    if max_rows_per_key is not None and max_rows_per_key <= limit:
        return HotKeys()
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / limit)
    hot_key_counts = (
        df.select(key)
        .sample(fraction, seed=0)
        .groupBy(F.xxhash64(key).alias("key_hash"))
        .agg((F.count("*") / fraction).alias("rows"))
        .filter(F.col("rows") > limit)
        .orderBy(F.desc("rows"))
        .take(_HOT_KEYS_PER_PARTITION * num_partitions)
    )
    by_salts = defaultdict(list)
    for key_hash, row_count in hot_key_counts:
        by_salts[2 ** math.ceil(math.log2(4 * row_count / limit))].append(key_hash)
    return HotKeys(by_salts)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    hot_keys: HotKeys,
    how: str = "inner",
    repeats: bool = False,
) -> DataFrame:
    """Inner- or left-join ``df`` to ``lookup_df``, salting the keys that are hot in ``df``.

    A hot key's rows are spread across tasks and its lookup rows are replicated to each. The salt is
    a hash of the row, so partitioning is deterministic across task retries. Duplicate rows therefore
    share a salt: set ``repeats`` to collapse hot-key duplicates for the join and restore them after.
    If both sides have a ``sort_key`` column, it is used as the leading join key and then dropped.
    """
    sort_keys = _shared_sort_key(df, lookup_df)
    if not hot_keys.by_salts:
        return df.join(lookup_df, [*sort_keys, key], how).drop(*sort_keys)
    num_salts = hot_keys.salts(key)
    if repeats:
        hot_counts = (
            df.filter(num_salts > 1)
            .groupBy(*df.columns)
            .agg(F.count("*").alias(_COPIES))
        )
        hot_joined_df = repeat_rows(
            salted_join(hot_counts, lookup_df, key, hot_keys, how), _COPIES
        )
        return salted_join(
            df.filter(num_salts == 1), lookup_df, key, HotKeys(), how
        ).union(hot_joined_df)
    df, lookup_df = _with_salt(df, lookup_df, num_salts, "_salt")
    return df.join(lookup_df, [*sort_keys, key, "_salt"], how).drop(*sort_keys, "_salt")


def tiled_join(left: DataFrame, right: DataFrame, key: str, limit: int) -> DataFrame:
    """Inner-join two DataFrames of distinct rows, either of which may be skewed.

    A key is salted on each side where it has more than ``limit`` rows, splitting its pairs into
    tiles processed by different tasks. A ``sort_key`` is handled as in :func:`salted_join`.
    """
    left_hot_keys, right_hot_keys = (
        find_hot_keys(df, key, limit=limit) for df in (left, right)
    )
    sort_keys = _shared_sort_key(left, right)
    salt_cols = []
    if left_hot_keys.by_salts:
        left, right = _with_salt(left, right, left_hot_keys.salts(key), "_left_salt")
        salt_cols.append("_left_salt")
    if right_hot_keys.by_salts:
        right, left = _with_salt(right, left, right_hot_keys.salts(key), "_right_salt")
        salt_cols.append("_right_salt")
    return left.join(right, [*sort_keys, key, *salt_cols]).drop(*sort_keys, *salt_cols)


def _shared_sort_key(left: DataFrame, right: DataFrame) -> list[str]:
    return [SORT_KEY] if SORT_KEY in left.columns and SORT_KEY in right.columns else []


def _with_salt(
    skewed_df: DataFrame, replicated_df: DataFrame, num_salts: Column, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    return (
        skewed_df.withColumn(salt_col, F.pmod(F.hash(*skewed_df.columns), num_salts)),
        replicated_df.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
        ),
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table, in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(df: DataFrame) -> bool:
    """Scan a materialised DataFrame and return whether it is within the broadcast threshold."""
    threshold = get_broadcast_threshold(df.sparkSession)
    row_bytes = F.octet_length(F.struct("*").cast("string")) + _BYTES_PER_FIELD * len(
        df.columns
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    key_census: DataFrame | None = None,
    repeats: bool = False,
) -> DataFrame:
    """Join ``df`` to a materialised and usually small ``lookup_df`` with one row per key.

    The lookup table is measured first and broadcast if it fits, which avoids shuffling ``df``.
    Otherwise the join is salted, using the key frequencies in ``key_census`` (default: ``df``).
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), key, how)
    hot_keys = find_hot_keys(df if key_census is None else key_census, key)
    return salted_join(
        df, lookup_df, key, hot_keys, how, repeats and not df.isStreaming
    )
