"""Tests for the generic DataFrame operators against brute-force reference implementations."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import UTC, date, datetime, timedelta
from fractions import Fraction
from itertools import combinations, groupby, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from perdiem.operators import (
    dedup,
    frames,
    intervals,
    joins,
    quantiles,
    sampling,
    zscore,
)
from tests import brute_force
from tests.support import (
    get_executed_plan,
    make_dataframe,
    largest_partition_share,
    max_shuffle_write_rows,
    tuples,
)


def test_deduplicate_keeps_row_with_minimum_lineage(spark):
    rows = [("a", 2, "x"), ("a", 1, "z"), (None, 3, "x"), (None, 3, "w"), ("", 4, "x")]
    df = make_dataframe(spark, "text string, load int, file string", rows)
    deduped_df = dedup.deduplicate(df, ["load", "file"])
    assert tuples(deduped_df) == [(None, 3, "w"), ("", 4, "x"), ("a", 1, "z")]


def test_digest_avoids_null_and_delimiter_collisions(spark):
    values = [None, "", "a", ":", "a:", "1:a", "-1", "-1:", "0:", "\x00", "\x1f"]
    pairs = [(left, right) for left in values for right in values]
    df = make_dataframe(spark, "a string, b string", pairs * 2)
    assert dedup.narrowed(df, []).distinct().count() == len(pairs)


def test_record_keys_distinguish_typed_values_and_ignore_session_time_zone(
    spark, configure
):
    amounts = [None, 0.0, 1.0, 11.0, 1.0000000000000002]
    dates = [None, date(1970, 1, 2)]
    rows = list(
        product(amounts, amounts, dates, [None, datetime(1970, 1, 1, tzinfo=UTC)])
    )
    df = make_dataframe(spark, "a double, b double, day date, time timestamp", rows)
    keys = tuples(dedup.with_record_key(df, df.columns), dedup.RECORD_KEY)
    assert len(set(keys)) == len(rows)
    configure({"spark.sql.session.timeZone": "America/Sao_Paulo"})
    assert tuples(dedup.with_record_key(df, df.columns), dedup.RECORD_KEY) == keys


def test_batch_deduplication_keeps_distinct_records_and_removes_most_duplicates(spark):
    amount = F.when(F.col("id") % 3 > 0, F.col("id"))
    df = spark.range(0, 30_000, numPartitions=2).select(
        F.lit("a").alias("text"), amount.cast("double").alias("amount")
    )
    keyed_df = dedup.with_record_key(df, df.columns)
    counts = Counter(tuples(dedup.deduplicate_within_batches(keyed_df), "amount"))
    assert counts.keys() == set(tuples(df, "amount"))
    assert counts[(None,)] <= 4


def test_find_new_records_handles_different_schemas(spark):
    existing_df = make_dataframe(
        spark, "id string, amount double, load int", [("a", None, 1), (None, 2.0, 1)]
    )
    rows = [("a", None, None, 2), ("a", None, "new", 2), (None, 2.0, None, 2)]
    df = make_dataframe(
        spark, "id string, amount double, remark string, load int", rows
    )
    assert tuples(dedup.find_new_records(df, existing_df, ["load"])) == [
        ("a", None, "new", 2)
    ]


def test_max_row_per_key_preserves_nulls(spark):
    df = make_dataframe(
        spark, "id int, text string, load int", [(1, "z", 1), (1, None, 2), (2, "a", 1)]
    )
    assert tuples(dedup.max_row_per_key(df, ["id"], ["load"])) == [
        (1, None, 2),
        (2, "a", 1),
    ]


def test_repeat_rows_distributes_large_counts_across_partitions(spark):
    counts_df = make_dataframe(
        spark, "key string, copies long", [("hot", 1000), ("one", 1), ("none", 0)]
    )
    repeated_df = frames.repeat_rows(counts_df, "copies", per_task=7)
    assert Counter(tuples(repeated_df)) == {("hot",): 1000, ("one",): 1}
    assert largest_partition_share(repeated_df) < 0.7


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join_and_distributes_hot_keys(
    spark, at_scale, how
):
    keys = ["hot"] * 3000 + [None] * 300 + [f"k{n}" for n in range(100)]
    df = make_dataframe(spark, "n int, key string", list(enumerate(keys)))
    lookup_df = make_dataframe(
        spark, "key string, label int", [("hot", 1), ("k1", 2), (None, 3), ("x", 4)]
    )
    joined_df = joins.salted_join(
        df, lookup_df, "key", joins.find_hot_keys(df, "key"), how
    )
    assert tuples(joined_df) == tuples(df.join(lookup_df, "key", how))
    assert largest_partition_share(joined_df) < 0.4


def test_lookup_join_preaggregates_and_restores_hot_key_duplicates(spark, at_scale):
    unique_rows = [(1, "hot"), (2, "k"), (3, None)]
    df = make_dataframe(spark, "n int, key string", [(0, "hot")] * 3000 + unique_rows)
    lookup_df = make_dataframe(spark, "key string, label int", [("hot", 1), ("k", 2)])
    joined_df = joins.lookup_join(df, lookup_df, "key", "left", repeats=True)
    assert tuples(joined_df) == tuples(df.join(lookup_df, "key", "left"))
    assert max_shuffle_write_rows(spark, joined_df.collect) < 3000


def test_hot_key_count_scales_with_shuffle_partitions(spark, at_scale, configure):
    configure({"spark.sql.shuffle.partitions": 150})
    hot_keys = joins.find_hot_keys(
        spark.range(1_200 * 30).selectExpr("id % 1200 AS key"), "key"
    )
    assert sum(map(len, hot_keys.by_salts.values())) == 1_200


@pytest.mark.parametrize(("text_length", "broadcast"), [(10, True), (5000, False)])
def test_lookup_table_is_broadcast_only_within_size_limit(
    spark, configure, text_length, broadcast
):
    configure(
        {
            joins.BROADCAST_BYTES_SETTING: 4000,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    lookup_df = make_dataframe(spark, "id long, text string", [(1, "x" * text_length)])
    joined_df = joins.lookup_join(spark.range(5), lookup_df, "id")
    assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == broadcast
    assert tuples(joined_df, "id") == [(1,)]


@pytest.fixture(scope="module")
def groups() -> dict[str | None, list[float]]:
    rng = random.Random(1)
    return {
        "long tail": [round(rng.lognormvariate(6, 2), 2) for _ in range(2000)],
        "crowded": [1000 + rng.randrange(50) / 100 for _ in range(500)],
        "both signs": [float(rng.randint(-3, 3)) for _ in range(101)],
        "low": [5.0] * 20 + [-1e9],
        "equal": [0.1] * 30,
        "single": [-7.5],
        None: [1.0] * 30 + [1e15],
    }


@pytest.fixture(scope="module")
def grouped(spark, groups):
    pairs = [(key, value) for key, values in groups.items() for value in values]
    rows = [(n, *pair) for n, pair in enumerate(pairs)]
    return make_dataframe(spark, "n int, key string, amount double", rows)


@pytest.mark.parametrize("in_cents", [True, False])
def test_percentiles_are_exact(grouped, groups, in_cents):
    levels = {"least": 0, "median": 0.5, "p99": 0.99, "greatest": 1}
    percentiles_df = quantiles.exact_percentiles(
        grouped, ["key"], "amount", levels, in_cents
    )
    assert {key: percentiles for key, *percentiles in percentiles_df.collect()} == {
        key: pytest.approx(list(np.quantile(values, list(levels.values()))), rel=1e-12)
        for key, values in groups.items()
    }


def test_percentiles_avoid_full_sort_for_sub_cent_differences(spark, monkeypatch):
    original_place_values = quantiles._place_values
    sorted_row_counts = []

    def spy_place_values(counts, buckets):
        ranked_df = original_place_values(counts, buckets)
        sorted_row_counts.append(ranked_df.count())
        return ranked_df

    monkeypatch.setattr(quantiles, "_place_values", spy_place_values)
    df = spark.range(20_001).selectExpr("'a' AS key", "177 + id / 1e11 AS rate")
    median_df = quantiles.exact_percentiles(
        df, ["key"], "rate", {"median": 0.5}, in_cents=False
    )
    assert tuples(median_df) == [("a", 177 + 10_000 / 1e11)]
    assert max(sorted_row_counts) < 100


def test_ranks_are_exact(grouped, groups):
    ranked_df = quantiles.rank_distinct_values(grouped, ["key"], "amount")
    assert set(tuples(ranked_df)) == {
        (key, value, count, sum(other < value for other in values), len(values))
        for key, values in groups.items()
        for value, count in Counter(values).items()
    }


def test_zscore_outliers_require_non_null_key_and_nonzero_variance(grouped):
    outliers_df = zscore.find_zscore_outliers(grouped, "key", "amount", 3.0)
    assert set(tuples(outliers_df.select("key", F.signum("z_score")))) == {
        ("long tail", 1.0),
        ("low", -1.0),
    }


def test_iterative_outliers_match_brute_force_without_broadcasts(
    at_scale, grouped, groups
):
    expected = [
        (key, *outlier)
        for key, values in groups.items()
        if key is not None
        for outlier in brute_force.find_outliers_iteratively(values, passes=3)
    ]
    outliers_df = zscore.find_zscore_outliers_iteratively(
        grouped, "key", "amount", 3.0, max_passes=3
    )
    assert tuples(outliers_df.drop("n")) == [
        pytest.approx(row) for row in sorted(expected)
    ]


def test_stratified_sample_has_exact_sizes_and_ignores_input_order(grouped, groups):
    def draw_sample(df, seed):
        return tuples(sampling.stratified_sample(df, ["key"], Fraction(1, 10), seed))

    sample = draw_sample(grouped, seed=1)
    assert len(set(sample)) == len(sample)
    assert Counter((key, size) for _, key, _, size in sample) == {
        (key, len(values)): math.ceil(len(values) / 10)
        for key, values in groups.items()
    }
    assert (
        draw_sample(grouped.orderBy(F.desc("amount")).repartition(3), seed=1) == sample
    )
    assert draw_sample(grouped, seed=2) != sample

    long_tail_sample = [amount for _, key, amount, _ in sample if key == "long tail"]
    fraction_below_median = np.mean(
        np.array(long_tail_sample) <= np.median(groups["long tail"])
    )
    assert abs(fraction_below_median - 0.5) < 2 / math.sqrt(len(long_tail_sample))


def test_invalid_arguments_raise_value_error(grouped):
    with pytest.raises(ValueError, match="between 0 and 1"):
        quantiles.exact_percentiles(grouped, ["key"], "amount", {"p99": 99})
    with pytest.raises(ValueError, match="at most 1"):
        sampling.stratified_sample(grouped, ["key"], Fraction(2), seed=0)
    with pytest.raises(ValueError, match="at least 1"):
        zscore.find_zscore_outliers_iteratively(
            grouped, "key", "amount", 3.0, max_passes=0
        )


PERIOD_SCHEMA = "key string, label int, first_day date, last_day date"


@pytest.fixture(scope="module")
def periods() -> list[tuple[str, int, date, date]]:
    rng, periods = random.Random(2), []
    for label in range(150):
        start = date(2019, 11, 1) + timedelta(rng.randrange(500))
        duration = timedelta(rng.choice([0, 0, 1, 2, 7, 8, 9, 30]))
        periods.append((rng.choice("abc"), label, start, start + duration))
    return [
        *periods,
        ("c", 150, date(1969, 12, 30), date(2021, 1, 1)),
        ("a", 151, *periods[0][2:]),
    ]


def test_overlapping_pairs_match_brute_force(spark, periods):
    expected = []
    for (key_a, a, start_a, end_a), (key_b, b, start_b, end_b) in combinations(
        periods, 2
    ):
        overlap_start = max(start_a, start_b)
        overlap_end = min(end_a, end_b)
        if key_a == key_b and overlap_start <= overlap_end:
            expected.append(
                (key_a, a, b, overlap_start, (overlap_end - overlap_start).days + 1)
            )
    df = make_dataframe(spark, PERIOD_SCHEMA, periods)
    overlaps_df = intervals.find_overlapping_pairs(
        df, ["key"], "label", "first_day", "last_day"
    )
    assert tuples(overlaps_df) == sorted(expected)


def test_same_day_overlaps_are_distributed_across_partitions(spark, at_scale):
    day = date(2020, 1, 1)
    df = make_dataframe(
        spark, PERIOD_SCHEMA, [("a", label, day, day) for label in range(300)]
    )
    overlaps_df = intervals.find_overlapping_pairs(
        df, ["key"], "label", "first_day", "last_day"
    )
    assert tuples(overlaps_df, "label_a", "label_b") == list(
        combinations(range(300), 2)
    )
    assert largest_partition_share(overlaps_df) < 0.5


def test_long_interval_overlaps_on_one_day_are_distributed_across_partitions(
    spark, at_scale
):
    days = [date(2020, 1, 1) + timedelta(n) for n in range(330)]
    long_intervals = [("a", label, days[label], days[-1]) for label in range(300)]
    df = make_dataframe(
        spark, PERIOD_SCHEMA, [*long_intervals, ("a", 300, days[-1], days[-1])]
    )
    overlaps_df = intervals.find_overlapping_pairs(
        df, ["key"], "label", "first_day", "last_day"
    )
    assert tuples(overlaps_df, "label_a", "label_b") == list(
        combinations(range(301), 2)
    )
    assert largest_partition_share(overlaps_df.filter("label_b = 300")) < 0.6


def test_tiled_join_emits_each_pair_once_when_both_sides_are_skewed(spark, at_scale):
    left_df = spark.range(90).selectExpr("id AS a", "greatest(id, 70) AS key")
    right_df = spark.range(80).selectExpr("id AS b", "greatest(id, 70) AS key")
    joined_df = joins.tiled_join(left_df, right_df, "key", limit=20)
    assert tuples(joined_df) == tuples(left_df.join(right_df, "key"))
    assert largest_partition_share(joined_df) < 0.4


def test_days_covered_match_brute_force(spark, periods):
    days_by_group = defaultdict(set)
    for key, _, start, end in periods:
        for day in range(start.toordinal(), end.toordinal() + 1):
            days_by_group[key, date.fromordinal(day).year].add(day)

    def get_longest_streak(days: set[int]) -> int:
        streaks = groupby(day - index for index, day in enumerate(sorted(days)))
        return max(len(list(streak)) for _, streak in streaks)

    df = make_dataframe(spark, PERIOD_SCHEMA, periods)
    coverage_df = intervals.days_covered_per_year(df, ["key"], "first_day", "last_day")
    assert tuples(coverage_df) == sorted(
        (*group, len(days), get_longest_streak(days))
        for group, days in days_by_group.items()
    )
