"""Route and itinerary reports, based on all legs and tickets rather than the first of each trip."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perdiem import schema as c
from perdiem.functions.parsing import parse_ordinal
from perdiem.operators.frames import repeat_rows
from perdiem.operators.graph import pagerank
from perdiem.operators.quantiles import rank_distinct_values

ROUTE_COLUMNS = (c.FROM_STATE, c.FROM_CITY, c.TO_STATE, c.TO_CITY)


def leg_number() -> Column:
    """Parse a leg's sequence as a number, so that 2 sorts before 10; null if it is unparseable."""
    return parse_ordinal(F.col(c.SEQUENCE))


def _origin() -> Column:
    return F.struct(
        F.col(c.FROM_CITY).alias("city"), F.col(c.FROM_STATE).alias("state")
    )


def _destination() -> Column:
    return F.struct(F.col(c.TO_CITY).alias("city"), F.col(c.TO_STATE).alias("state"))


def _filter_non_null_cities(df: DataFrame) -> DataFrame:
    return df.filter(F.col(c.FROM_CITY).isNotNull() & F.col(c.TO_CITY).isNotNull())


def filter_priced_tickets(tickets: DataFrame) -> DataFrame:
    """Filter to tickets with a positive fare and non-null cities, and add ``purchase_year``."""
    priced_tickets = _filter_non_null_cities(tickets).filter(F.col(c.FARE) > 0)
    return priced_tickets.withColumn("purchase_year", F.year(c.PURCHASE_DATE))


def route_flows(legs: DataFrame) -> DataFrame:
    """Build the origin-destination matrix of legs, distinct trips and daily allowances."""
    return legs.groupBy(*ROUTE_COLUMNS).agg(
        F.count("*").alias("legs"),
        F.count_distinct(c.TRIP_ID).alias("trips"),
        F.sum(c.ALLOWANCES).alias("total_diarias"),
    )


def compute_fare_benchmark(tickets: DataFrame) -> DataFrame:
    """Compute the exact median fare and the total paid above it per mode, route and purchase year.

    Fares in the upper half of the sort order are at or above the median. Their sum and count give
    the excess in the same aggregation, which avoids joining the median back to the fares.
    """
    group_keys = [c.MODE, *ROUTE_COLUMNS, "purchase_year"]
    ranked_fares = rank_distinct_values(
        filter_priced_tickets(tickets), group_keys, c.FARE
    )

    fare = F.col("value")
    frequency = F.col("copies")
    group_size = F.col("size")
    start_rank = F.col("start")
    lower_median = F.max(F.when(2 * start_rank < group_size, fare))
    upper_median = F.max(F.when(2 * start_rank <= group_size, fare))
    median = (lower_median + upper_median) / 2
    count_above = F.when(2 * start_rank >= group_size, frequency).otherwise(0)
    return ranked_fares.groupBy(*group_keys).agg(
        F.sum(frequency).alias("tickets"),
        median.alias("median_fare"),
        (F.sum(count_above * fare) - F.sum(count_above) * median).alias(
            "excess_over_median"
        ),
    )


def find_itinerary_breaks(legs: DataFrame) -> DataFrame:
    """Find legs that have no predecessor or whose origin matches no predecessor's destination.

    Leg n departs from stop n and arrives at stop n + 1. Departures and arrivals are aggregated per
    stop and location, which avoids a self-join and leaves one row per stop and location even for a
    placeholder trip id.
    """
    sequence_number = F.col("number")
    stop_events = F.stack(
        F.lit(2),
        sequence_number,
        _origin(),
        F.lit(False),
        sequence_number + 1,
        _destination(),
        F.lit(True),
    )
    stops = (
        legs.withColumn("number", leg_number())
        .filter(F.col(c.TRIP_ID).isNotNull() & sequence_number.isNotNull())
        .select(c.TRIP_ID, stop_events.alias("leg_number", "place", "arrives"))
        .filter(F.col("leg_number") >= 2)
        .groupBy(c.TRIP_ID, "leg_number", "place")
        .agg(
            F.count_if(~F.col("arrives")).alias("departures"),
            F.max("arrives").alias("reached"),
        )
    )
    has_predecessor = F.max("reached").over(Window.partitionBy(c.TRIP_ID, "leg_number"))
    breaks = (
        stops.withColumn(
            "problem",
            F.when(has_predecessor, "other_origin").otherwise("missing_previous"),
        )
        .filter(~F.col("reached"))
        .select(
            c.TRIP_ID,
            "leg_number",
            F.col("place.city").alias(c.FROM_CITY),
            F.col("place.state").alias(c.FROM_STATE),
            "problem",
            "departures",
        )
    )
    return repeat_rows(breaks, "departures")


def rank_hubs(
    legs: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Rank cities by PageRank on the route graph, with edges weighted by leg count."""
    edges = _filter_non_null_cities(legs).select(
        _origin().alias("source"),
        _destination().alias("target"),
        F.lit(1).alias("weight"),
    )
    return pagerank(edges.filter("source != target"), damping, iterations).select(
        "node.*", "score"
    )
