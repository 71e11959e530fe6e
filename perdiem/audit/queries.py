"""Audit reports exposed as self-contained queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perdiem import schema as c
from perdiem.audit import (
    corrections,
    estimates,
    files,
    outliers,
    payments,
    quality,
    routes,
    screening,
    spend,
    travelers,
    trends,
)
from perdiem.incremental.trip_versions import get_current_trips
from perdiem.operators.frames import union_all
from perdiem.plans.fact import summarize_legs, with_measures
from perdiem.plans.metrics import agency_ranking, spend_by_agency_year
from perdiem.plans.records import RecordReader
from perdiem.plans.silver import cast_columns
from perdiem.sources.layer import Layer
from perdiem.sources.line_archive import read_archive
from perdiem.workspace import truncate_lineage, new_scratch_path


def header_name_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every source header to its column name and flag name collisions."""
    return files.map_headers_to_columns(read_archive(spark, data_dir))


def source_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source file's target table, year, status and malformed line counts."""
    return files.get_file_statuses(read_archive(spark, data_dir))


def quality_parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and parse failures for every typed column."""
    reader = RecordReader(spark, data_dir)
    return union_all(
        quality.count_parse_failures(reader.raw(entity), entity)
        for entity in c.ENTITIES
    )


def quality_load_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag loads where a parsed column's null rate is significantly above that of earlier loads."""
    reader = RecordReader(spark, data_dir)
    return union_all(
        quality.detect_null_rate_drift(reader.raw(entity), entity)
        for entity in c.ENTITIES
    )


def quality_trip_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the passed and quarantine tables and return quarantined trips with their failed rules."""
    trips = truncate_lineage(RecordReader(spark, data_dir).silver(c.TRIPS))
    target = Layer(spark, new_scratch_path(spark, "trip-gate"))
    _, quarantined_trips = quality.validate_and_store_trips(
        with_measures(trips), target
    )
    return quarantined_trips.select(
        c.TRIP_ID, c.AGENCY, c.START, c.END, c.VALUE, quality.FAILED_RULES
    )


def quality_repeated_trip_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trip ids, which every metric counts more than once."""
    return quality.find_duplicate_trip_ids(
        RecordReader(spark, data_dir).trips(c.TRIP_ID)
    )


def quality_orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the payments, tickets and legs with no matching trip."""
    reader = RecordReader(spark, data_dir)
    detail_tables = {
        c.PAYMENTS.table: reader.payments(),
        c.TICKETS.table: reader.tickets(),
        c.LEGS.table: reader.legs(),
    }
    return quality.count_orphan_rows(reader.stored(c.TRIPS), detail_tables)


def duplicate_payments_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much duplicate payments would overstate spend, per agency and expense type."""
    raw_df = RecordReader(spark, data_dir).raw(c.PAYMENTS)
    return quality.summarize_duplicate_payments(
        cast_columns(raw_df, c.PAYMENTS).drop(*c.LINEAGE_COLUMNS)
    )


def spend_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum payments by agency, year of travel and expense type."""
    reader = RecordReader(spark, data_dir)
    return payments.spend_by_payment_type(
        reader.payments(), reader.with_repeats(c.TRIPS)
    )


def ticket_lead_time_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ticket fares by transport mode and purchase lead time."""
    reader = RecordReader(spark, data_dir)
    return payments.fares_by_lead_time(reader.tickets(), reader.with_repeats(c.TRIPS))


def trip_cost_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each trip's declared cost with its payment and ticket totals."""
    reader = RecordReader(spark, data_dir)
    return payments.reconcile_trip_totals(
        reader.trips(c.TRIP_ID), reader.payments(), reader.tickets(), reader.legs()
    )


def spend_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much superseded trip versions overstate each agency's yearly spend."""
    reader = RecordReader(spark, data_dir)
    current_trips = get_current_trips(reader.raw(c.TRIPS))
    return corrections.compare_corrected_spend(
        reader.trips(c.TRIP_ID, c.AGENCY), current_trips
    )


def cancelled_trips_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cancelled trips with outstanding refunds."""
    reader = RecordReader(spark, data_dir)
    return corrections.find_unrefunded_cancelled_trips(
        get_current_trips(reader.raw(c.TRIPS)), reader.payments()
    )


def first_digit_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the first digits of each agency's payments against Benford's law."""
    return screening.compute_benford_deviation(RecordReader(spark, data_dir).payments())


def allowance_overclaims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose allowance claim exceeds their eligible days at the median daily rate."""
    return screening.find_allowance_overclaims(
        RecordReader(spark, data_dir).fact(c.AGENCY, c.JOB_TITLE)
    )


def spend_change_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each agency's yearly spend change into trip count, duration and price effects."""
    return trends.decompose_spend_change(RecordReader(spark, data_dir).trips(c.AGENCY))


def fare_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a year-over-year fare price index on matching routes."""
    return trends.compute_fare_index(RecordReader(spark, data_dir).tickets())


def urgency_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the extra cost of each agency's urgent trips over comparable regular trips."""
    return trends.compute_urgency_premium(RecordReader(spark, data_dir).fact(c.AGENCY))


def late_delivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ingestion lag until each year's trips were fully loaded."""
    return trends.compute_ingestion_lag(
        RecordReader(spark, data_dir).trips_as_first_loaded()
    )


def agency_ranking_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank agencies by spend, merging spelling variants of each name."""
    ranking_by_spelling = agency_ranking(RecordReader(spark, data_dir).trips(c.AGENCY))
    return spend.merge_agency_spellings(ranking_by_spelling).orderBy(F.desc(c.SPEND))


def spend_by_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each agency's yearly spend into allowances, tickets, other costs and refunds."""
    return spend.spend_by_component(RecordReader(spark, data_dir).trips(c.AGENCY))


def agency_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each agency's yearly spend with its previous year and with other agencies."""
    return spend.compute_yearly_growth(
        spend_by_agency_year(RecordReader(spark, data_dir).trips(c.AGENCY))
    )


def spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up spend by agency, requesting body and year, including the grand total."""
    return spend.compute_spend_rollup(
        RecordReader(spark, data_dir).trips(c.AGENCY, c.BODY, c.CPF)
    )


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of total spend in each trip cost percentile bucket."""
    return spend.compute_spend_concentration(RecordReader(spark, data_dir).trips())


def agency_spend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and exact percentiles of each agency's trip costs."""
    return outliers.compute_spend_profile(RecordReader(spark, data_dir).trips(c.AGENCY))


def outliers_above_p99(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that cost more than their agency's 99th percentile."""
    reader = RecordReader(spark, data_dir)
    trips = reader.trips(c.TRIP_ID, c.AGENCY, c.NAME)
    return outliers.find_outliers_above_p99(trips, stored=reader.is_silver(c.TRIPS))


def outliers_iterated_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run up to five z-score passes, each excluding the outliers found in earlier passes."""
    return outliers.find_iterative_zscore_outliers(
        RecordReader(spark, data_dir).trips(c.TRIP_ID, c.AGENCY)
    )


def audit_sample_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible 1% sample of each agency's trips for manual audit."""
    return outliers.draw_audit_sample(
        RecordReader(spark, data_dir).trips(c.TRIP_ID, c.AGENCY)
    )


def principal_leg_by_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate legs per trip, picking the first leg in numeric rather than lexicographic order."""
    return summarize_legs(RecordReader(spark, data_dir).legs(), routes.leg_number())


def route_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination matrix of all legs."""
    return routes.route_flows(RecordReader(spark, data_dir).legs())


def route_fare_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's median fare per year and the total paid above it."""
    return routes.compute_fare_benchmark(RecordReader(spark, data_dir).tickets())


def itinerary_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find legs that do not continue from the previous leg."""
    return routes.find_itinerary_breaks(RecordReader(spark, data_dir).legs())


def city_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities as hubs by PageRank on the graph of all legs."""
    return routes.rank_hubs(RecordReader(spark, data_dir).legs())


def top_travelers_per_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten travellers with the highest spend in each agency and year."""
    return travelers.get_top_travelers_per_agency(
        RecordReader(spark, data_dir).trips(c.AGENCY, c.CPF, c.NAME)
    )


def overlapping_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of trips by the same traveller with overlapping dates."""
    trips = RecordReader(spark, data_dir).with_repeats(c.TRIPS)
    return travelers.find_overlapping_trips(with_measures(trips))


def split_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stays at one destination that were booked as several consecutive trips."""
    return travelers.find_split_stays(RecordReader(spark, data_dir).fact(c.CPF, c.NAME))


def traveler_days_away(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each traveller's travel days per year, counting overlapping days once."""
    return travelers.count_travel_days(
        RecordReader(spark, data_dir).with_repeats(c.TRIPS)
    )


def co_traveler_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected groups of people who travelled together."""
    return travelers.find_co_traveler_groups(
        RecordReader(spark, data_dir).fact(c.BODY, c.CPF, c.NAME)
    )


def approx_distinct_travelers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct travellers and spend per traveller for each agency and year."""
    return estimates.estimate_distinct_travelers(
        RecordReader(spark, data_dir).trips(c.AGENCY, c.CPF)
    )


def approx_spend_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each agency's cost percentiles."""
    return estimates.estimate_spend_percentiles(
        RecordReader(spark, data_dir).trips(c.AGENCY)
    )


def approx_frequent_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find destinations that account for at least 0.5% of legs, with estimated counts."""
    return estimates.estimate_frequent_destinations(
        RecordReader(spark, data_dir).legs()
    )
