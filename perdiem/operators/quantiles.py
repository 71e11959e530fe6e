"""Exact ranks and percentiles, computed without collecting a group into one task.

Spark's ``percentile`` holds all distinct values of a group in one task's memory, and a ranking
window sorts a whole group in one task. These operators count equal values first and assign them to
narrow, ordered buckets. Only the bucket sizes are summed per group; values are sorted within
their own bucket.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# A bucket's width is 0.8% of its values' magnitude. Amounts up to a million use 1,800 buckets, and
# the one around 10,000.00 holds about 7,800 distinct amounts in cents, regardless of row count.
_BUCKETS_PER_LOG_UNIT = 128

# After two splits by this factor, a bucket spans about 20,000 doubles of magnitude 1 or more.
_SUB_BUCKETS_PER_SPLIT = 1 << 16
_MAX_SPLIT_ROUNDS = 2


def _bucket(num_splits: int) -> Column:
    buckets_per_log_unit = _BUCKETS_PER_LOG_UNIT * _SUB_BUCKETS_PER_SPLIT**num_splits
    scaled = F.signum("value") * F.log1p(F.abs("value")) * buckets_per_log_unit
    # Make the column non-nullable so Spark adds no null filter to one consumer of the shared shuffle.
    return F.coalesce(F.floor(scaled), F.lit(0))


def _count_values(rows: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    return (
        rows.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, F.col(value_col).alias("value"))
        .agg(F.count("*").alias("copies"))
        .select(
            F.struct(*keys).alias("group"),
            _bucket(0).alias("bucket"),
            "value",
            "copies",
        )
    )


def _exclusive_cumsum(value_col: str, window: WindowSpec) -> Column:
    return F.sum(value_col).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col(value_col)


def _compute_bucket_offsets(counts: DataFrame) -> DataFrame:
    group_window = Window.partitionBy("group")
    return (
        counts.groupBy("group", "bucket")
        .agg(F.sum("copies").alias("bucket_size"))
        .withColumns(
            {
                "bucket_start": _exclusive_cumsum(
                    "bucket_size", group_window.orderBy("bucket")
                ),
                "size": F.sum("bucket_size").over(group_window),
            }
        )
    )


def _split_buckets(
    counts: DataFrame, buckets: DataFrame, sub_bucket: Column
) -> DataFrame:
    """Split each bucket into sub-buckets and compute their offsets."""
    bucket_window = Window.partitionBy("group", "bucket").orderBy("part")
    return (
        counts.groupBy("group", "bucket", sub_bucket.alias("part"))
        .agg(F.sum("copies").alias("part_size"))
        .join(buckets, ["group", "bucket"])
        .withColumn(
            "bucket_start",
            F.col("bucket_start") + _exclusive_cumsum("part_size", bucket_window),
        )
        .selectExpr(
            "group",
            "part AS bucket",
            "part_size AS bucket_size",
            "bucket_start",
            "size",
        )
    )


def _place_values(counts: DataFrame, buckets: DataFrame) -> DataFrame:
    bucket_window = Window.partitionBy("group", "bucket").orderBy("value")
    start = F.col("bucket_start") + _exclusive_cumsum("copies", bucket_window)
    return counts.join(buckets, ["group", "bucket"]).select(
        "group", "value", "copies", start.alias("start"), "size"
    )


def _in_range(position: Column, start: str, length: str) -> Column:
    return (position >= F.col(start)) & (position < F.col(start) + F.col(length))


def rank_distinct_values(
    rows: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's distinct non-null values with their exact ascending rank.

    For each ``value``, ``copies`` is its count, ``start`` is the 0-based position of its first
    occurrence, and ``size`` is the total number of non-null values in its group.
    """
    counts = _count_values(rows, keys, value_col)
    ranked_df = _place_values(counts, _compute_bucket_offsets(counts))
    return ranked_df.select("group.*", "value", "copies", "start", "size")


def exact_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    levels: Mapping[str, float],
    in_cents: bool = True,
) -> DataFrame:
    """Return one row per group, including null keys, with a column for each named percentile.

    Level p interpolates linearly at position p * (n - 1) of the n sorted non-null values. The
    position uses integer arithmetic, so a percentile that falls on a value is exactly that value.
    Values that are not ``in_cents``, such as ratios, may all be distinct yet share a bucket, so
    their buckets are split further before sorting.
    """
    positions, percentiles = [], []
    for name, level in levels.items():
        if not 0 <= level <= 1:
            raise ValueError(f"Percentile level {level} is not between 0 and 1.")
        numerator, denominator = Fraction(level).limit_denominator().as_integer_ratio()
        remainder = (F.col("size") - 1) * numerator % denominator
        lower_pos = F.expr(f"(size - 1) * {numerator} DIV {denominator}")
        upper_pos = lower_pos + (remainder > 0).cast("int")
        low, high = (
            F.max(F.when(_in_range(position, "start", "copies"), F.col("value")))
            for position in (lower_pos, upper_pos)
        )
        positions += [lower_pos, upper_pos]
        percentiles.append(
            (low + (high - low) * F.max(remainder / denominator)).alias(name)
        )

    counts = _count_values(rows, keys, value_col)
    contains_percentile = reduce(
        or_, (_in_range(p, "bucket_start", "bucket_size") for p in positions)
    )
    buckets = _compute_bucket_offsets(counts).filter(contains_percentile)
    for split_round in range(0 if in_cents else _MAX_SPLIT_ROUNDS):
        buckets = _split_buckets(counts, buckets, _bucket(split_round + 1)).filter(
            contains_percentile
        )
        counts = counts.withColumn("bucket", _bucket(split_round + 1))
    ranked_df = _place_values(counts, buckets)
    return ranked_df.groupBy("group").agg(*percentiles).select("group.*", *levels)
