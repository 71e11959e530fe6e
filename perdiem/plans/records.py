"""Read cleaned records for standalone reports from a Bronze or Silver directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perdiem.operators.dedup import narrowed
from perdiem.operators.joins import HotKeys, find_hot_keys
from perdiem.plans.fact import trip_fact, with_measures
from perdiem.plans.silver import business_columns, clean, is_typed, cast_columns
from perdiem.schema import (
    INGESTED_AT,
    LEGS,
    LINEAGE_COLUMNS,
    PAYMENTS,
    TICKETS,
    TRIP_ID,
    TRIPS,
    Entity,
)
from perdiem.sources.layer import Layer


class RecordReader:
    """Provides Silver and fact table rows from either a Bronze or a Silver directory.

    Silver tables are detected by their column types and used as is, so a report reads only the
    columns it needs. Prefer Silver when running many reports on the same data.

    Bronze tables are cleaned on read. Deduplication compares every business column, which
    defeats Spark's column pruning. Trips are wide, so a report specifies the text columns it
    needs and the rest are shuffled as a hash. Dates, flags and amounts are always included.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self._layer = Layer(spark, data_dir)
        self._opened: dict[str, DataFrame] = {}

    def stored(self, entity: Entity) -> DataFrame:
        """Return a table as stored, reusing the DataFrame so its files are listed only once."""
        if entity.table not in self._opened:
            self._opened[entity.table] = self._layer.read(entity.table)
        return self._opened[entity.table]

    def raw(self, entity: Entity) -> DataFrame:
        """Return a Bronze table, for reports on the data that cleaning removes."""
        if self.is_silver(entity):
            path = self._layer.path(entity.table)
            raise ValueError(f"{path} is cleaned, but raw rows are needed.")
        return self.stored(entity)

    def silver(self, entity: Entity) -> DataFrame:
        """Return deduplicated records with all business and lineage columns."""
        return (
            self.stored(entity)
            if self.is_silver(entity)
            else clean(self.raw(entity), entity)
        )

    def with_repeats(self, entity: Entity) -> DataFrame:
        """Return typed rows without deduplicating, to avoid a shuffle if duplicates are harmless."""
        return self._typed(entity).drop(*LINEAGE_COLUMNS)

    def payments(self) -> DataFrame:
        return self._once(self.with_repeats(PAYMENTS), PAYMENTS)

    def tickets(self) -> DataFrame:
        return self._once(self.with_repeats(TICKETS), TICKETS)

    def legs(self) -> DataFrame:
        return self._once(self.with_repeats(LEGS), LEGS)

    def trips(self, *text_columns: str) -> DataFrame:
        """Return fact table rows without the columns derived from legs."""
        return with_measures(self._narrow_trips(text_columns))

    def trips_as_first_loaded(self) -> DataFrame:
        """Return the rows of :meth:`trips`, each with its earliest ingestion timestamp."""
        typed_df = self._typed(TRIPS)
        narrowed_df = narrowed(
            typed_df.select(*business_columns(typed_df), INGESTED_AT), keep_text=()
        )
        grouped = narrowed_df.groupBy(*business_columns(narrowed_df))
        return with_measures(grouped.agg(F.min(INGESTED_AT).alias(INGESTED_AT)))

    def fact(self, *text_columns: str) -> DataFrame:
        """Return fact table rows with the trip ID and the given text columns."""
        trips_df = self._narrow_trips((TRIP_ID, *text_columns))
        return trip_fact(trips_df, self.legs(), hot_ids=self.hot_trip_ids())

    def hot_trip_ids(self) -> HotKeys:
        return find_hot_keys(self.stored(TRIPS), TRIP_ID)

    def _typed(self, entity: Entity) -> DataFrame:
        return (
            self.stored(entity)
            if self.is_silver(entity)
            else cast_columns(self.raw(entity), entity)
        )

    def _narrow_trips(self, text_columns: Sequence[str]) -> DataFrame:
        return self._once(narrowed(self.with_repeats(TRIPS), text_columns), TRIPS)

    def _once(self, df: DataFrame, entity: Entity) -> DataFrame:
        return df if self.is_silver(entity) else df.distinct()

    def is_silver(self, entity: Entity) -> bool:
        return is_typed(self.stored(entity), entity)
