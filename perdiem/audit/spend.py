"""Spend breakdowns over the trip fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perdiem import schema as c
from perdiem.functions.money import (
    HALF_CENT,
    zero_if_null,
    divide_if_positive,
    round_cents,
)
from perdiem.functions.names import comparable_name
from perdiem.operators.quantiles import rank_distinct_values
from perdiem.plans.fact import VALUE_COMPONENTS
from perdiem.plans.metrics import spend_by

ROLLUP_COLUMNS = (c.AGENCY, c.BODY, c.YEAR)


def spend_by_component(trips: DataFrame) -> DataFrame:
    """Break down each agency's yearly spend into its four components. Refunds are negative."""
    amounts = {
        column.removeprefix("valor_"): F.sum(zero_if_null(column) * sign)
        for column, sign in VALUE_COMPONENTS.items()
    }
    return (
        trips.groupBy(c.AGENCY, c.YEAR)
        .agg(*(amount.alias(name) for name, amount in amounts.items()))
        .unpivot([c.AGENCY, c.YEAR], list(amounts), "component", "amount")
    )


def merge_agency_spellings(agency_ranking: DataFrame) -> DataFrame:
    """Aggregate agencies whose names differ only in case, whitespace, accents or mojibake.

    Each group is labelled with the spelling that has the most trips.
    """
    most_common = F.max(F.struct(c.TRIP_COUNT, c.AGENCY))
    return (
        agency_ranking.groupBy(comparable_name(F.col(c.AGENCY)).alias("comparable"))
        .agg(
            most_common[c.AGENCY].alias(c.AGENCY),
            F.count("*").alias("spellings"),
            F.sum(c.SPEND).alias(c.SPEND),
            F.sum(c.TRIP_COUNT).alias(c.TRIP_COUNT),
        )
        .drop("comparable")
    )


def compute_yearly_growth(spend_by_agency_year: DataFrame) -> DataFrame:
    """Compute each agency's year-over-year spend growth, and its share and rank within the year."""
    previous_year_window = (
        Window.partitionBy(c.AGENCY).orderBy(c.YEAR).rangeBetween(-1, -1)
    )
    year_window = Window.partitionBy(c.YEAR)
    spend = F.col(c.SPEND)
    previous_spend = F.max(spend).over(previous_year_window)
    return spend_by_agency_year.filter(F.col(c.YEAR).isNotNull()).select(
        c.AGENCY,
        c.YEAR,
        spend,
        previous_spend.alias("previous_total"),
        divide_if_positive(spend, previous_spend).alias("growth_factor"),
        divide_if_positive(spend, F.sum(spend).over(year_window)).alias("year_share"),
        F.rank()
        .over(year_window.orderBy(round_cents(spend).desc()))
        .alias("year_rank"),
    )


def compute_spend_rollup(trips: DataFrame) -> DataFrame:
    """Roll up spend, trips and distinct travellers by agency, body and year, with a grand total.

    ``level`` is the number of grouping keys in a row, which distinguishes subtotals from null keys.
    Trips are pre-aggregated by traveller before the grouping sets expand the rows.
    """
    traveler_totals = spend_by(trips, *ROLLUP_COLUMNS, c.CPF)
    level = sum(1 - F.grouping(key) for key in ROLLUP_COLUMNS).alias("level")
    measures = [
        zero_if_null(F.sum(c.SPEND)).alias(c.SPEND),
        F.coalesce(F.sum(c.TRIP_COUNT), F.lit(0)).alias(c.TRIP_COUNT),
        F.count_distinct(c.CPF).alias(c.TRAVELER_COUNT),
    ]
    grouping_sets = [
        ROLLUP_COLUMNS[:depth] for depth in range(1, len(ROLLUP_COLUMNS) + 1)
    ]
    subtotals = traveler_totals.groupingSets(grouping_sets, *ROLLUP_COLUMNS).agg(
        level, *measures
    )
    # Compute the grand total separately because rollup() omits it for empty input.
    grand_total = traveler_totals.agg(F.lit(0).alias("level"), *measures)
    return subtotals.unionByName(grand_total, allowMissingColumns=True).select(
        "level", *ROLLUP_COLUMNS, c.SPEND, c.TRIP_COUNT, c.TRAVELER_COUNT
    )


def compute_spend_concentration(trips: DataFrame, num_bands: int = 100) -> DataFrame:
    """Aggregate trips with a positive cost into equal-sized bands, by descending cost.

    The i-th most expensive of n trips is in band ``ceil(num_bands * i / n)``. Trips with equal cost
    are handled as a range of ranks, which is split at band boundaries.
    """

    def band_for_rank(rank: str) -> Column:
        return F.expr(f"CAST(({num_bands} * {rank} - 1) DIV size + 1 AS INT)")

    def last_rank_in_band(band: str) -> Column:
        return F.expr(f"{band} * size DIV {num_bands}")

    negated_costs = trips.filter(F.col(c.VALUE) >= HALF_CENT).select(
        (-F.col(c.VALUE)).alias(c.VALUE)
    )
    trips_in_band = F.least(
        F.col("start") + F.col("copies"), last_rank_in_band("band")
    ) - F.greatest("start", last_rank_in_band("(band - 1)"))
    cost = -F.col("value")
    band_totals = (
        rank_distinct_values(negated_costs, [], c.VALUE)
        .withColumn(
            "band",
            F.explode(
                F.sequence(
                    band_for_rank("(start + 1)"), band_for_rank("(start + copies)")
                )
            ),
        )
        .groupBy("band")
        .agg(
            F.sum(trips_in_band).alias(c.TRIP_COUNT),
            F.min(cost).alias("min_value"),
            F.max(cost).alias("max_value"),
            F.sum(cost * trips_in_band).alias(c.SPEND),
        )
    )
    running_window = Window.orderBy("band")
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return band_totals.withColumn(
        "cumulative_share",
        F.sum(c.SPEND).over(running_window) / F.sum(c.SPEND).over(total_window),
    )
