"""Standalone queries that run the layer jobs and dashboard charts on one data directory.

The directory contains the four Bronze tables and the line archive. Each query rebuilds its
dependencies, writes its layers to the shared workspace and publishes to the default Gold schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perdiem import schema as c
from perdiem.plans import dashboard, metrics
from perdiem.plans.bronze import build_bronze, ingest
from perdiem.plans.chain import build_all_layers
from perdiem.plans.control import check_control_totals
from perdiem.plans.export import export_metrics, read_export_order
from perdiem.plans.fact import trip_fact
from perdiem.plans.gold import FACT_TABLE, build_gold, register_gold_tables
from perdiem.plans.records import RecordReader
from perdiem.plans.silver import build_silver, add_missing_columns
from perdiem.plans.trip_store import partition_sizes, read_trip_store, write_trip_store
from perdiem.sources.catalog import GoldSchema
from perdiem.sources.layer import Layer
from perdiem.sources.line_archive import restore_source_dir
from perdiem.workspace import truncate_lineage, new_scratch_path


def bronze_ingest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest trip files for all years into one Bronze table and return its known columns."""
    source_dir = restore_source_dir(spark, data_dir)
    (trips_result,) = ingest(
        spark, source_dir, new_scratch_path(spark, "bronze"), [c.TRIPS]
    )
    known_columns = (*c.TRIPS.columns, c.REMARK)
    return add_missing_columns(trips_result.rows, known_columns).select(
        *known_columns, *c.LINEAGE_COLUMNS
    )


def bronze_ingest_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all four entities and report each table's rows, years and columns."""
    return build_bronze(
        spark, restore_source_dir(spark, data_dir), new_scratch_path(spark, "bronze")
    )


def partitioned_trip_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw trips partitioned by source year and agency and report partition sizes."""
    store = Layer(spark, new_scratch_path(spark, "trip-store"))
    write_trip_store(RecordReader(spark, data_dir).raw(c.TRIPS), store)
    return partition_sizes(read_trip_store(store))


def _silver_table(spark: SparkSession, data_dir: str, entity: c.Entity) -> DataFrame:
    cleaned_df = RecordReader(spark, data_dir).silver(entity)
    return Layer(spark, new_scratch_path(spark, "silver")).overwrite(
        entity.table, cleaned_df
    )


def silver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated trips with typed dates, urgency flag and amounts."""
    return _silver_table(spark, data_dir, c.TRIPS)


def silver_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated payments with a typed amount."""
    return _silver_table(spark, data_dir, c.PAYMENTS)


def silver_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated tickets with typed fare, fee, purchase date and time."""
    return _silver_table(spark, data_dir, c.TICKETS)


def silver_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated legs with typed dates and number of daily allowances."""
    return _silver_table(spark, data_dir, c.LEGS)


def silver_run_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all four tables and report the number of duplicates removed from each."""
    return build_silver(spark, data_dir, new_scratch_path(spark, "silver"))


def gold_trip_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the trip fact table with net value, calendar columns, duration and principal leg."""
    reader = RecordReader(spark, data_dir)
    fact_df = trip_fact(
        reader.silver(c.TRIPS), reader.legs(), hot_ids=reader.hot_trip_ids()
    )
    return GoldSchema(spark).publish(FACT_TABLE, fact_df)


def gold_run_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact table and twelve metrics from materialized Silver and report their sizes."""
    silver_dir = new_scratch_path(spark, "silver")
    build_silver(spark, data_dir, silver_dir, [c.TRIPS, c.LEGS])
    return build_gold(spark, silver_dir)


def gold_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the twelve metric tables as one Parquet file each and describe the files."""
    gold_run_all(spark, data_dir)
    return export_metrics(GoldSchema(spark), new_scratch_path(spark, "export"))


def gold_reopen_and_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Gold to a lake, re-register it from its files alone, and export the sorted rankings."""
    lake_dir = new_scratch_path(spark, "lake")
    export_dir = new_scratch_path(spark, "export")
    build_silver(spark, data_dir, f"{lake_dir}/silver", [c.TRIPS, c.LEGS])
    build_gold(spark, f"{lake_dir}/silver", lake_dir=lake_dir)
    export_metrics(
        register_gold_tables(spark, lake_dir, schema="reopened_spend"), export_dir
    )
    return read_export_order(spark, export_dir)


def gold_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the published metrics with the fact table's trip count and total spend."""
    gold_run_all(spark, data_dir)
    return check_control_totals(GoldSchema(spark))


def layers_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all layers from the source files and return spend by agency and year."""
    build_all_layers(
        spark, restore_source_dir(spark, data_dir), new_scratch_path(spark, "lake")
    )
    return GoldSchema(spark).read(metrics.SPEND_BY_AGENCY_YEAR.table)


def _publish(metric: metrics.Metric, fact_df: DataFrame) -> DataFrame:
    published_df = GoldSchema(fact_df.sparkSession).publish(
        metric.table, metric.compute(fact_df)
    )
    return metric.in_order(published_df)


def gold_spend_by_agency_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish spend and trip count per agency and year."""
    return _publish(
        metrics.SPEND_BY_AGENCY_YEAR, RecordReader(spark, data_dir).trips(c.AGENCY)
    )


def gold_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish spend, trip count and mean cost per year."""
    return _publish(metrics.YEARLY_TREND, RecordReader(spark, data_dir).trips())


def gold_agency_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all agencies ranked by total spend."""
    return _publish(
        metrics.AGENCY_RANKING, RecordReader(spark, data_dir).trips(c.AGENCY)
    )


def gold_average_trip_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each agency's mean trip cost alongside the overall mean."""
    return _publish(
        metrics.AVERAGE_TRIP_COST, RecordReader(spark, data_dir).trips(c.AGENCY)
    )


def gold_top_travelers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the 100 travelers with the highest spend."""
    return _publish(
        metrics.TOP_TRAVELERS, RecordReader(spark, data_dir).trips(c.CPF, c.NAME)
    )


def gold_urgent_vs_regular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mean cost and number of urgent and regular trips."""
    return _publish(metrics.URGENT_VS_REGULAR, RecordReader(spark, data_dir).trips())


def gold_monthly_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish spend and trip count per calendar month."""
    return _publish(metrics.MONTHLY_SEASONALITY, RecordReader(spark, data_dir).trips())


def gold_transport_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish spend, trip count and mean cost per transport mode of the first leg."""
    return _publish(metrics.TRANSPORT_MODES, RecordReader(spark, data_dir).fact())


def gold_agency_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each agency's mean trip duration."""
    return _publish(
        metrics.AGENCY_DURATION, RecordReader(spark, data_dir).trips(c.AGENCY)
    )


def gold_top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the 100 most visited first-leg destinations."""
    return _publish(metrics.TOP_DESTINATIONS, RecordReader(spark, data_dir).fact())


def gold_spend_per_traveler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each agency's spend per distinct traveler."""
    return _publish(
        metrics.SPEND_PER_TRAVELER, RecordReader(spark, data_dir).trips(c.AGENCY, c.CPF)
    )


def gold_zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish trips more than three standard deviations from their agency's mean cost."""
    trips_df = RecordReader(spark, data_dir).trips(c.TRIP_ID, c.AGENCY, c.NAME)
    return _publish(
        metrics.OUTLIERS, truncate_lineage(trips_df.select(*metrics.OUTLIER_COLUMNS))
    )


def dash_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spend, trip count and average trip cost."""
    gold_yearly_trend(spark, data_dir)
    return dashboard.kpis(GoldSchema(spark))


def dash_yearly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend and trip count ordered by year."""
    gold_yearly_trend(spark, data_dir)
    return dashboard.yearly_series(GoldSchema(spark))


def dash_agencies_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 agencies by spend."""
    gold_agency_ranking(spark, data_dir)
    return dashboard.agencies_by_spend(GoldSchema(spark))


def dash_agencies_by_spend_per_traveler(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the top 20 agencies by spend per traveler."""
    gold_spend_per_traveler(spark, data_dir)
    return dashboard.agencies_by_spend_per_traveler(GoldSchema(spark))


def dash_agencies_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 agencies by mean trip duration."""
    gold_agency_duration(spark, data_dir)
    return dashboard.agencies_by_duration(GoldSchema(spark))


def dash_urgent_vs_regular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean cost of urgent and regular trips with display labels."""
    gold_urgent_vs_regular(spark, data_dir)
    return dashboard.urgent_vs_regular(GoldSchema(spark))


def dash_transport_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transport mode's share of all trips."""
    gold_transport_modes(spark, data_dir)
    return dashboard.transport_share(GoldSchema(spark))


def dash_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count per month, labeled with month names."""
    gold_monthly_seasonality(spark, data_dir)
    return dashboard.seasonality(GoldSchema(spark))


def dash_top_travelers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traveler ranking without taxpayer IDs (CPF)."""
    gold_top_travelers(spark, data_dir)
    return dashboard.top_travelers(GoldSchema(spark))


def dash_top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the destination ranking."""
    gold_top_destinations(spark, data_dir)
    return dashboard.top_destinations(GoldSchema(spark))


def dash_top_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 outlier trips with costs furthest above their agency's mean."""
    gold_zscore_outliers(spark, data_dir)
    return dashboard.top_outliers(GoldSchema(spark))
