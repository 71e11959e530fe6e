"""Tests for physical plan properties that matter at scale but do not affect query results."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from perdiem import schema as c
from perdiem.audit import queries as audit
from perdiem.operators.joins import HotKeys
from perdiem.plans import metrics
from perdiem.plans.fact import trip_fact
from perdiem.plans.records import RecordReader
from perdiem.plans.silver import clean
from tests.support import (
    get_executed_plan,
    largest_partition_share,
    make_bronze_df,
    trip,
)


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange ", plan))


def get_scanned_columns(plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+):", ",".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )


@pytest.fixture(autouse=True)
def whole_plans(at_scale, configure):
    configure({"spark.sql.maxMetadataStringLength": 10_000})


def test_clean_shuffles_once_after_map_side_deduplication(spark, odd_dir):
    plan = get_executed_plan(RecordReader(spark, odd_dir).silver(c.TRIPS))
    assert count_shuffles(plan) == 1
    assert plan.index("Exchange") < plan.index("partial_min")
    assert "Python" not in plan


def test_trip_fact_shuffles_trips_and_legs_once_each(spark, odd_silver_dir):
    reader = RecordReader(spark, odd_silver_dir)
    plan = get_executed_plan(
        trip_fact(reader.silver(c.TRIPS), reader.legs(), hot_ids=HotKeys())
    )
    assert count_shuffles(plan) == 2
    assert "Window" not in plan
    assert c.FROM_CITY not in get_scanned_columns(plan)


def test_trip_fact_distributes_skewed_placeholder_id_across_partitions(spark):
    single_trip_df = clean(make_bronze_df(spark, c.TRIPS, trip("0")), c.TRIPS)
    trips_df = single_trip_df.withColumn(
        "version", F.explode(F.sequence(F.lit(1), F.lit(3000)))
    )
    legs_df = clean(
        make_bronze_df(spark, c.LEGS, {c.TRIP_ID: "0", c.TO_CITY: "Alfa"}), c.LEGS
    )
    fact_df = trip_fact(trips_df, legs_df).filter(F.col(c.MAIN_CITY) == "Alfa")
    assert fact_df.count() == 3000
    assert largest_partition_share(fact_df) < 0.4


def test_metric_on_silver_prunes_unused_columns(spark, odd_silver_dir):
    plan = get_executed_plan(
        metrics.agency_duration(RecordReader(spark, odd_silver_dir).trips(c.AGENCY))
    )
    assert get_scanned_columns(plan) == {c.AGENCY, c.START, c.END}
    assert count_shuffles(plan) == 1


def test_top_n_avoids_global_sort(spark, odd_silver_dir):
    plan = get_executed_plan(
        metrics.top_travelers(RecordReader(spark, odd_silver_dir).trips(c.CPF, c.NAME))
    )
    assert "TakeOrderedAndProject" in plan
    assert count_shuffles(plan) == 1


def test_top_n_per_group_applies_limit_before_shuffle(spark, odd_silver_dir):
    plan = get_executed_plan(audit.top_travelers_per_agency(spark, odd_silver_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "query",
    [
        audit.trip_cost_reconciliation,
        audit.traveler_days_away,
        audit.first_digit_screening,
    ],
)
def test_report_on_silver_shuffles_once(spark, odd_silver_dir, query):
    assert count_shuffles(get_executed_plan(query(spark, odd_silver_dir))) == 1
