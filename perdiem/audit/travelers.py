"""Traveller reports. Travellers are keyed by masked CPF and name, without normalization."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perdiem import schema as c
from perdiem.operators.frames import top_n_per_group
from perdiem.operators.graph import linked_groups
from perdiem.operators.intervals import (
    days_covered_per_year,
    merge_periods,
    find_overlapping_pairs,
)
from perdiem.plans.metrics import spend_by, traveler_order

TRAVELER_KEY = (c.CPF, c.NAME)


def filter_identifiable_travelers(trips: DataFrame) -> DataFrame:
    """Keep trips with a name and a digit in the CPF; other keys may be shared by several people."""
    return trips.filter(F.col(c.NAME).isNotNull() & F.col(c.CPF).rlike("[0-9]"))


def _filter_valid_periods(trips: DataFrame) -> DataFrame:
    return filter_identifiable_travelers(trips).filter(F.col(c.START) <= F.col(c.END))


def _merge_trip_versions(trips: DataFrame, *keys: str) -> DataFrame:
    """Merge the versions of each trip id, using the earliest start, latest end and highest cost."""
    return (
        _filter_valid_periods(trips)
        .filter(F.col(c.TRIP_ID).isNotNull())
        .groupBy(*keys, c.TRIP_ID)
        .agg(
            F.min(c.START).alias(c.START),
            F.max(c.END).alias(c.END),
            F.max(c.VALUE).alias(c.SPEND),
        )
    )


def get_top_travelers_per_agency(trips: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the travellers with the highest spend per agency and year."""
    group_keys = (c.AGENCY, c.YEAR)
    totals = spend_by(trips, *group_keys, *TRAVELER_KEY)
    return top_n_per_group(totals, group_keys, traveler_order(), top_n).select(
        *group_keys, "position", *TRAVELER_KEY, c.SPEND, c.TRIP_COUNT
    )


def find_overlapping_trips(trips: DataFrame) -> DataFrame:
    """Find pairs of trips by the same traveller with overlapping dates.

    The versions of one trip id count as one period, from the earliest start to the latest end.
    """
    periods = _merge_trip_versions(trips, *TRAVELER_KEY)
    return find_overlapping_pairs(
        periods, TRAVELER_KEY, c.TRIP_ID, c.START, c.END
    ).withColumnsRenamed({"label_a": "trip_id_a", "label_b": "trip_id_b"})


def find_split_stays(fact: DataFrame, max_gap_days: int = 2) -> DataFrame:
    """Find stays by one traveller at one destination that were booked as multiple trips.

    Splitting a stay keeps each trip below the duration and cost limits. The default gap allows for
    a weekend between trips.
    """
    stay_keys = (*TRAVELER_KEY, c.MAIN_CITY, c.MAIN_STATE)
    periods = _merge_trip_versions(
        fact.filter(F.col(c.MAIN_CITY).isNotNull()), *stay_keys
    )
    with_counts = periods.withColumn(c.TRIP_COUNT, F.lit(1))
    stays = merge_periods(
        with_counts, stay_keys, c.START, c.END, max_gap_days, [c.TRIP_COUNT, c.SPEND]
    )
    return stays.filter(F.col(c.TRIP_COUNT) > 1)


def count_travel_days(trips: DataFrame) -> DataFrame:
    """Count distinct travel days and the longest consecutive streak per traveller and year."""
    travel_days = days_covered_per_year(
        _filter_valid_periods(trips), TRAVELER_KEY, c.START, c.END
    )
    return travel_days.toDF(*TRAVELER_KEY, c.YEAR, "days_away", "longest_spell")


def find_co_traveler_groups(fact: DataFrame) -> DataFrame:
    """Find the connected components of travellers linked by shared journeys.

    Travellers share a journey if their trips have the same government body, destination and dates.
    """
    required_columns = (c.BODY, c.START, c.END, c.MAIN_CITY)
    memberships = (
        filter_identifiable_travelers(fact)
        .dropna(subset=required_columns)
        .select(
            F.struct(*TRAVELER_KEY).alias("traveler"),
            F.struct(*required_columns, c.MAIN_STATE).alias("journey"),
        )
    )
    return linked_groups(memberships, "traveler", "journey").select(
        "traveler.*",
        F.col("least")[c.CPF].alias("group_cpf"),
        F.col("least")[c.NAME].alias("group_nome"),
        "group_size",
    )
