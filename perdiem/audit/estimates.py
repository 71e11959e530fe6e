"""Approximate aggregations that merge fixed-size sketches instead of shuffling raw values."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perdiem import schema as c
from perdiem.audit.outliers import PROFILE_PERCENTILES

# Partial sketches are pre-merged into this many groups so that no single task receives them all.
_MERGE_GROUPS = 256


def estimate_distinct_travelers(
    trips: DataFrame, precision_bits: int = 15
) -> DataFrame:
    """Estimate distinct travellers and spend per traveller for each agency and year.

    The HyperLogLog sketch is nearly exact for small groups. At the default precision its
    standard error is 0.6% and it uses at most 32 KB.
    """
    # Hash first because the sketch would skip '', which counts as a distinct CPF here.
    cpf_hash = F.when(F.col(c.CPF).isNotNull(), F.xxhash64(c.CPF))
    traveler_count = F.hll_sketch_estimate(F.hll_sketch_agg(cpf_hash, precision_bits))
    return (
        trips.groupBy(c.AGENCY, c.YEAR)
        .agg(F.sum(c.VALUE).alias(c.SPEND), traveler_count.alias("approx_travelers"))
        .withColumn("approx_per_capita", F.try_divide(c.SPEND, "approx_travelers"))
    )


def estimate_spend_percentiles(trips: DataFrame, rank_error: float = 1e-4) -> DataFrame:
    """Estimate each agency's trip cost percentiles to within ``rank_error`` of the true rank."""
    probabilities = list(PROFILE_PERCENTILES.values())
    estimates = F.percentile_approx(c.VALUE, probabilities, math.ceil(1 / rank_error))
    return trips.groupBy(c.AGENCY).agg(
        F.count("*").alias(c.TRIP_COUNT),
        *(
            estimates[index].alias(name)
            for index, name in enumerate(PROFILE_PERCENTILES)
        ),
    )


def estimate_frequent_destinations(
    legs: DataFrame, min_support: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find all destinations whose share of legs is at least ``min_support``, with estimated counts.

    Destinations that fall ``tolerance`` or more below that share are never returned. The count
    error of a frequent-items sketch tracking m items is less than 3.5 / m of all rows. The sketch
    is sized for half the tolerance, and the cutoff lies halfway between the two bounds.
    """
    error_margin = tolerance / 2
    top_k = math.ceil(1 / (min_support - tolerance))
    max_items_tracked = math.ceil(3.5 / error_margin)
    destinations = legs.filter(F.col(c.TO_CITY).isNotNull()).select(
        c.TO_CITY, c.TO_STATE
    )
    items = destinations.select(F.to_json(F.struct("*")).alias("place"))
    partial_aggs = [
        F.count("*").alias("legs"),
        F.expr(f"approx_top_k_accumulate(place, {max_items_tracked})").alias("sketch"),
    ]
    sketches = items.groupBy(F.spark_partition_id() % _MERGE_GROUPS).agg(*partial_aggs)
    combine_sql = f"approx_top_k_combine(sketch, {max_items_tracked})"
    return (
        sketches.select("legs", "sketch")
        # Spark fails when combining zero sketches, so always include an empty one.
        .union(items.limit(0).agg(*partial_aggs))
        .agg(
            F.sum("legs").alias("all_legs"),
            F.expr(f"approx_top_k_estimate({combine_sql}, {top_k})").alias("leading"),
        )
        .select("all_legs", F.inline("leading"))
        .filter(F.col("count") >= (min_support - error_margin) * F.col("all_legs"))
        .select(F.from_json("item", destinations.schema).alias("place"), "count")
        .select("place.*", F.col("count").alias("approx_legs"))
    )
