"""Trip corrections: the current version of each trip (SCD Type 1) and its history (SCD Type 2).

Silver retains every distinct row for a trip id. Here the most recently ingested row is the current
one; ties go to the greatest row, comparing its typed columns in table order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perdiem import schema as c
from perdiem.incremental.ranges import RangePartitionedTable
from perdiem.operators.dedup import RECORD_KEY, max_row_per_key, with_record_key
from perdiem.plans.fact import with_measures
from perdiem.plans.silver import business_columns, cast_columns
from perdiem.sources.layer import Layer

CURRENT_TABLE = "viagem_atual"
HISTORY_TABLE = "viagem_historico"


def _get_trips_with_id(raw_df: DataFrame) -> DataFrame:
    trips_df = cast_columns(raw_df, c.TRIPS).drop(c.SOURCE_PATH, c.SOURCE_YEAR)
    return trips_df.filter(F.col(c.TRIP_ID).isNotNull())


def get_current_trips(raw_df: DataFrame) -> DataFrame:
    """Return the latest row for each trip id, equivalent to upserting all loads."""
    return max_row_per_key(
        _get_trips_with_id(raw_df), [c.TRIP_ID], first=[c.INGESTED_AT]
    )


def upsert_trips(raw_df: DataFrame, target: Layer) -> None:
    """Upsert a raw load of trips, rewriting only the affected range partitions.

    An older row never replaces a newer one, so loads may arrive out of order or be replayed.
    After a failure at any point, all previously stored rows remain available to the next load.
    """
    table = RangePartitionedTable(target, CURRENT_TABLE)
    incoming_df = _get_trips_with_id(raw_df)
    candidates_df = table.near(incoming_df).unionByName(
        incoming_df, allowMissingColumns=True
    )
    table.replace(
        incoming_df, max_row_per_key(candidates_df, [c.TRIP_ID], first=[c.INGESTED_AT])
    )


def read_current_trips(target: Layer) -> DataFrame:
    """Read the current trips table, which has one row per trip id."""
    return target.read(CURRENT_TABLE)


def build_version_history(raw_df: DataFrame) -> DataFrame:
    """Return every version of each trip with its validity period.

    Consecutive duplicates do not create a version, but reverting to earlier values does. Rows are
    first deduplicated per id and load, so the number of loads bounds each window partition's size.
    """
    deduplicated_df = max_row_per_key(
        _get_trips_with_id(raw_df), [c.TRIP_ID, c.INGESTED_AT]
    )
    trip_window = Window.partitionBy(c.TRIP_ID).orderBy(c.INGESTED_AT)
    is_unchanged = F.col(RECORD_KEY).eqNullSafe(F.lag(RECORD_KEY).over(trip_window))
    return (
        with_measures(
            with_record_key(deduplicated_df, business_columns(deduplicated_df))
        )
        .withColumn("unchanged", is_unchanged)
        .filter(~F.col("unchanged"))
        .select(
            c.TRIP_ID,
            F.row_number().over(trip_window).alias("version"),
            F.col(c.INGESTED_AT).alias("valid_from"),
            F.lead(c.INGESTED_AT).over(trip_window).alias("valid_to"),
            c.STATUS,
            c.AGENCY,
            c.VALUE,
        )
    )


def write_version_history(raw_df: DataFrame, target: Layer) -> DataFrame:
    """Overwrite the history table and return the stored result."""
    return target.overwrite(HISTORY_TABLE, build_version_history(raw_df))
