"""Like-for-like analysis of spend differences across years and trip types.

All window functions run over yearly aggregates, never over individual trips or tickets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perdiem import schema as c
from perdiem.audit.routes import ROUTE_COLUMNS, filter_priced_tickets
from perdiem.functions.money import zero_if_null, divide_if_positive
from perdiem.plans.fact import is_abroad
from perdiem.plans.metrics import spend_by


def _previous_year_value(metric: Column | str, year_col: str, *keys: str) -> Column:
    return F.max(metric).over(
        Window.partitionBy(*keys).orderBy(year_col).rangeBetween(-1, -1)
    )


def decompose_spend_change(trips: DataFrame) -> DataFrame:
    """Decompose each agency's yearly spend change into trip count, length and daily cost effects.

    The three effects sum to the total change. Only trips with a valid period are included, and a
    year is reported only if the previous year also has such trips.
    """
    valid_trips = trips.filter(F.col(c.DURATION) >= 0)
    yearly_totals = valid_trips.groupBy(c.AGENCY, c.YEAR).agg(
        F.struct(
            F.count("*").alias("trips"),
            F.sum(F.col(c.DURATION) + 1).alias("days"),
            F.sum(c.VALUE).alias("spend"),
        ).alias("now")
    )
    current, previous = F.col("now"), F.col("before")
    spend_at_previous_trip_cost = (
        previous["spend"] * current["trips"] / previous["trips"]
    )
    spend_at_previous_daily_cost = (
        previous["spend"] * current["days"] / previous["days"]
    )
    return (
        yearly_totals.withColumn(
            "before", _previous_year_value(current, c.YEAR, c.AGENCY)
        )
        .filter(previous.isNotNull())
        .select(
            c.AGENCY,
            c.YEAR,
            (current["spend"] - previous["spend"]).alias("spend_change"),
            (spend_at_previous_trip_cost - previous["spend"]).alias("from_trip_count"),
            (spend_at_previous_daily_cost - spend_at_previous_trip_cost).alias(
                "from_trip_length"
            ),
            (current["spend"] - spend_at_previous_daily_cost).alias(
                "from_cost_per_day"
            ),
        )
    )


def compute_fare_index(tickets: DataFrame) -> DataFrame:
    """Compute a chained fare index (base 100) for each transport mode.

    The mean fare is sensitive to route mix, so each year's ``price_ratio`` compares only routes
    also purchased in the previous year. It is the geometric mean of their fare ratios, weighted by
    the ticket count of both years. If no routes match, the index is carried forward.
    """
    year_col = "purchase_year"
    route_keys = (c.MODE, *ROUTE_COLUMNS)
    log_change = F.col("log_fare") - _previous_year_value(
        "log_fare", year_col, *route_keys
    )
    weight = F.col("tickets") + _previous_year_value("tickets", year_col, *route_keys)
    yearly_changes = (
        filter_priced_tickets(tickets)
        .filter(F.col(year_col).isNotNull())
        .groupBy(*route_keys, year_col)
        .agg(F.count("*").alias("tickets"), F.avg(F.log(c.FARE)).alias("log_fare"))
        .withColumns({"change": log_change, "weight": weight})
        .groupBy(c.MODE, year_col)
        .agg(
            F.sum("tickets").alias("tickets"),
            F.count("change").alias("matched_routes"),
            (F.sum(F.col("change") * F.col("weight")) / F.sum("weight")).alias("link"),
        )
    )
    log_index = F.sum(zero_if_null("link")).over(
        Window.partitionBy(c.MODE).orderBy(year_col)
    )
    index_columns = {
        "price_ratio": F.exp("link"),
        "price_index": 100 * F.exp(log_index),
    }
    return yearly_changes.withColumns(index_columns).drop("link")


def compute_urgency_premium(fact: DataFrame) -> DataFrame:
    """Compute each agency's cost premium for urgent trips over comparable regular trips.

    Trips are comparable if they match on year, mode, duration and whether they go abroad. Urgent
    trips with no comparable regular trip are counted but excluded from the cost comparison.
    """
    is_urgent, cost = F.col(c.URGENT), F.col(c.VALUE)
    peer_groups = fact.groupBy(
        c.AGENCY, c.YEAR, c.MAIN_MODE, c.DURATION, is_abroad()
    ).agg(
        F.count_if(is_urgent).alias("trips"),
        F.sum(F.when(is_urgent, cost)).alias("spend"),
        F.avg(F.when(~is_urgent, cost)).alias("regular_cost"),
    )
    urgent_count = F.col("trips")
    has_baseline = F.col("regular_cost").isNotNull()
    return (
        peer_groups.filter(urgent_count > 0)
        .groupBy(c.AGENCY)
        .agg(
            F.sum(urgent_count).alias("urgent_trips"),
            F.sum(F.when(has_baseline, urgent_count).otherwise(0)).alias(
                "compared_trips"
            ),
            F.sum(F.when(has_baseline, F.col("spend"))).alias("urgent_cost"),
            F.sum(urgent_count * F.col("regular_cost")).alias("regular_cost"),
        )
        .withColumn(
            "cost_ratio",
            divide_if_positive(F.col("urgent_cost"), F.col("regular_cost")),
        )
    )


def compute_ingestion_lag(trips: DataFrame) -> DataFrame:
    """Break down each year's trips by the lag, in calendar years, until their first ingestion.

    ``known_share`` is the cumulative share of the year's trips ingested at each lag. Its values for
    older years indicate how much recent totals will still grow. Requires ``ingested_at``.
    """
    ingestion_year = F.year(F.to_utc_timestamp(c.INGESTED_AT, F.current_timezone()))
    dated_trips = trips.filter(F.col(c.YEAR).isNotNull())
    trips_with_lag = dated_trips.withColumn(
        "years_later", ingestion_year - F.col(c.YEAR)
    )
    year_window = Window.partitionBy(c.YEAR)
    trip_count = F.sum(c.TRIP_COUNT)
    return spend_by(trips_with_lag, c.YEAR, "years_later").withColumn(
        "known_share",
        trip_count.over(year_window.orderBy("years_later"))
        / trip_count.over(year_window),
    )
