"""Date interval operators. Both bounds are inclusive, and the end must not precede the start."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perdiem.functions.keys import with_sort_key
from perdiem.operators.joins import get_hot_key_threshold, tiled_join
from perdiem.workspace import truncate_lineage

_BIN_SIZE_DAYS = 8

# Approximate number of pairs that can be compared in the time it takes to shuffle and join one row.
_PAIRS_PER_ROW = 100

# Six words of 61 bits hold one bit for every day of a leap year.
_DAYS_PER_WORD = 61
_WORDS_PER_YEAR = 6


def find_overlapping_pairs(
    periods: DataFrame,
    keys: Sequence[str],
    label_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Return each pair of overlapping periods within a key once. Labels must be unique per key.

    Two periods overlap if and only if one starts during the other, so this binned range join matches
    the date bins a period covers to the bin where another starts. That spreads a hot key across
    bins and keeps the work proportional to the output size. A bin in which many of one key's
    periods start or are active is also split across tasks.
    """

    def get_date_bin(date_col: str) -> Column:
        return F.floor(F.unix_date(date_col) / _BIN_SIZE_DAYS)

    periods = truncate_lineage(periods.select(*keys, label_col, start_col, end_col))
    period = F.struct(
        F.col(start_col).alias("start"), F.col(label_col).alias("label"), F.col(end_col)
    )
    join_key = F.struct(*keys, "cell").alias("slot")

    def bin_periods(bins: Column, alias: str) -> DataFrame:
        binned_df = periods.withColumn("cell", bins)
        return with_sort_key(binned_df.select(join_key, period.alias(alias)), "slot")

    active_df = bin_periods(
        F.explode(F.sequence(get_date_bin(start_col), get_date_bin(end_col))), "earlier"
    )
    starting_df = bin_periods(get_date_bin(start_col), "later")
    hot_key_threshold = math.isqrt(
        _PAIRS_PER_ROW * get_hot_key_threshold(periods.sparkSession)
    )

    earlier, later = F.col("earlier"), F.col("later")
    overlap_end = F.least(earlier[end_col], later[end_col])
    return (
        tiled_join(starting_df, active_df, "slot", hot_key_threshold)
        .filter((earlier < later) & (later["start"] <= earlier[end_col]))
        .select(
            *(F.col("slot")[key].alias(key) for key in keys),
            F.least(earlier["label"], later["label"]).alias("label_a"),
            F.greatest(earlier["label"], later["label"]).alias("label_b"),
            later["start"].alias("overlap_start"),
            (F.datediff(overlap_end, later["start"]) + 1).alias("overlap_days"),
        )
    )


def merge_periods(
    periods: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: int,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Merge each key's periods separated by at most ``max_gap`` days, summing ``sum_cols``.

    Periods with the same start date are aggregated before the shuffle. A key's window then has at
    most one row per date, whereas a session window would sort all its periods in one task.
    """
    agg_exprs = [
        F.max(end_col).alias(end_col),
        *(F.sum(name).alias(name) for name in sum_cols),
    ]
    window = Window.partitionBy(*keys).orderBy(start_col)
    previous_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_period = previous_max_end.isNull() | (
        F.datediff(start_col, previous_max_end) - 1 > max_gap
    )
    return (
        periods.groupBy(*keys, start_col)
        .agg(*agg_exprs)
        .withColumn("_new_start", F.when(is_new_period, F.col(start_col)))
        .withColumn(start_col, F.max("_new_start").over(window))
        .groupBy(*keys, start_col)
        .agg(*agg_exprs)
    )


def days_covered_per_year(
    periods: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Return the distinct ``days`` covered and the ``longest_run`` per key and calendar ``year``.

    Each period is encoded as a bitmask of its days in a year, and the masks are OR-ed together. The
    aggregation state has a fixed size per group and is combined before the only shuffle.
    """
    year = F.col("year")
    yearly_spans = periods.select(
        *keys,
        start_col,
        end_col,
        F.explode(F.sequence(F.year(start_col), F.year(end_col))).alias("year"),
    ).select(
        *keys,
        year,
        F.when(year == F.year(start_col), F.dayofyear(start_col) - 1)
        .otherwise(0)
        .alias("first"),
        F.when(year == F.year(end_col), F.dayofyear(end_col))
        .otherwise(F.dayofyear(F.make_date(year, F.lit(12), F.lit(31))))
        .alias("stop"),
    )

    def get_day_bit(day_col: str, word_index: int) -> Column:
        bit_offset = f"least(greatest({day_col} - {word_index * _DAYS_PER_WORD}, 0), {_DAYS_PER_WORD})"
        return F.expr(f"shiftleft(1L, {bit_offset})")

    words = [
        F.bit_or(get_day_bit("stop", i) - get_day_bit("first", i))
        for i in range(_WORDS_PER_YEAR)
    ]
    bit_string = F.concat(
        *(F.lpad(F.bin(word), _DAYS_PER_WORD, "0") for word in reversed(words))
    )
    return yearly_spans.groupBy(*keys, year).agg(
        sum(map(F.bit_count, words)).alias("days"),
        F.length(F.array_max(F.split(bit_string, "0+"))).alias("longest_run"),
    )
