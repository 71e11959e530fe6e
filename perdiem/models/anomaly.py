"""Combine several anomaly signals into one audit score per trip.

Each signal measures a deviation, where 0 is typical. The signals have different scales, and most
are exactly 0 for most trips, which rules out z-scores. Each is instead converted to a surprisal:
-log10 of the fraction of trips that deviate at least as much. Surprisals are additive, so two
1-in-100 deviations weigh as much as one 1-in-10,000 deviation.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perdiem import schema as c
from perdiem.functions.money import zero_if_null
from perdiem.operators.frames import union_all
from perdiem.operators.joins import find_hot_keys, lookup_join, salted_join
from perdiem.plans.fact import is_abroad
from perdiem.workspace import truncate_lineage

SIGNALS = ("cost", "duration", "route", "tickets", "payments", "missing_details")

# Deviations are natural log ratios, bucketed in steps of about 6%.
_STEPS_PER_UNIT = 16

# Keeps a gap of a few reais between two small amounts from looking like a large ratio.
_MATERIALITY_THRESHOLD = 50.0


def _signed_log(amount: Column, scale: float = 1.0) -> Column:
    return F.signum(amount) * F.log1p(F.abs(amount) / scale)


def _log_amount(column: str) -> Column:
    return _signed_log(zero_if_null(column), _MATERIALITY_THRESHOLD)


def _amount_discrepancy(detail_col: str, declared_col: str) -> Column:
    distance = F.abs(_log_amount(detail_col) - _log_amount(declared_col))
    return F.when(F.isnull(detail_col) | F.isnull(declared_col), 0.0).otherwise(
        distance
    )


def _missing_amount_flag(detail_col: str, declared_col: str) -> Column:
    has_null = F.isnull(detail_col) | F.isnull(declared_col)
    return (has_null & (zero_if_null(F.coalesce(detail_col, declared_col)) != 0)).cast(
        "double"
    )


def _with_group_statistic(
    trips: DataFrame, base: DataFrame, key: str, agg_expr: Column
) -> DataFrame:
    group_stats = truncate_lineage(base.groupBy(key).agg(agg_expr))
    return lookup_join(trips, group_stats, key, key_census=base)


def compute_deviations(
    fact: DataFrame, payments: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Compute the deviation signals for every row of the fact table.

    ``cost`` is the deviation from peers by transport mode, duration, international status and year.
    ``duration`` is the deviation from the agency's average, and ``route`` is destination rarity.
    ``tickets`` and ``payments`` are discrepancies between declared amounts and detail totals. If
    one side is non-zero and the other is null, it counts under ``missing_details`` instead.
    """
    log_days = _signed_log(F.col(c.DURATION))
    base = truncate_lineage(
        fact.select(
            c.TRIP_ID,
            c.AGENCY,
            c.YEAR,
            c.VALUE,
            c.TICKET_COST,
            log_days.alias("log_days"),
            F.struct(c.MAIN_MODE, F.floor(3 * log_days), is_abroad(), c.YEAR).alias(
                "peers"
            ),
            F.struct(c.AGENCY).alias("sender"),
            F.struct(c.MAIN_CITY, c.MAIN_STATE).alias("place"),
            # A unique row id gives otherwise identical trips different salts.
            F.monotonically_increasing_id().alias("row"),
        )
    )
    detail_totals = (
        union_all(
            [payments.select(c.TRIP_ID, c.PAID), tickets.select(c.TRIP_ID, c.FARE)]
        )
        .groupBy(c.TRIP_ID)
        .agg(F.sum(c.PAID).alias(c.PAID), F.sum(c.FARE).alias(c.FARE))
    )

    trips = _with_group_statistic(
        base, base, "peers", F.avg(_log_amount(c.VALUE)).alias("usual_cost")
    )
    trips = _with_group_statistic(
        trips, base, "sender", F.avg("log_days").alias("usual_days")
    )
    trips = _with_group_statistic(trips, base, "place", F.count("*").alias("visits"))
    trips = salted_join(
        trips, detail_totals, c.TRIP_ID, find_hot_keys(base, c.TRIP_ID), "left"
    )
    return trips.select(
        c.TRIP_ID,
        c.AGENCY,
        c.YEAR,
        c.VALUE,
        F.abs(_log_amount(c.VALUE) - F.col("usual_cost")).alias("cost"),
        zero_if_null(F.abs(F.col("log_days") - F.col("usual_days"))).alias("duration"),
        F.log(base.count() / F.col("visits")).alias("route"),
        _amount_discrepancy(c.FARE, c.TICKET_COST).alias("tickets"),
        _amount_discrepancy(c.PAID, c.VALUE).alias("payments"),
        (
            _missing_amount_flag(c.FARE, c.TICKET_COST)
            + _missing_amount_flag(c.PAID, c.VALUE)
        ).alias("missing_details"),
    )


def _surprisal(bucket: Column, histogram: Mapping[int, int]) -> Column:
    """Look up a bucket's surprisal in a literal map, whose size is bounded by the log scale."""
    buckets = sorted(histogram, reverse=True)
    tail_counts = list(accumulate(histogram[bucket] for bucket in buckets))
    surprisals = [math.log10(tail_counts[-1] / count) for count in tail_counts]
    return F.map_from_arrays(F.lit(buckets or [0]), F.lit(surprisals or [0.0]))[bucket]


def compute_anomaly_scores(
    fact: DataFrame, payments: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Compute each fact row's per-signal surprisals, their sum, and the ``main_reason``."""
    bucket_cols = {
        name: F.floor(F.col(name) * _STEPS_PER_UNIT).cast("int") for name in SIGNALS
    }
    trips = truncate_lineage(
        compute_deviations(fact, payments, tickets).withColumns(bucket_cols)
    )

    histograms = {name: {} for name in SIGNALS}
    counts_df = (
        trips.unpivot([], list(SIGNALS), "signal", "step")
        .groupBy("signal", "step")
        .count()
    )
    for name, bucket, count in counts_df.collect():
        histograms[name][bucket] = count

    surprisals = {
        f"{name}_surprise": _surprisal(F.col(name), histograms[name])
        for name in SIGNALS
    }
    top_signal = F.greatest(
        *(
            F.struct(
                F.col(f"{name}_surprise").alias("surprise"), F.lit(name).alias("signal")
            )
            for name in SIGNALS
        )
    )
    return (
        trips.withColumns(surprisals)
        .drop(*SIGNALS)
        .withColumn("anomaly_score", sum(map(F.col, surprisals)))
        .withColumn(
            "main_reason", F.when(F.col("anomaly_score") > 0, top_signal["signal"])
        )
    )
