"""Incrementally load a delivery into all layers of a lake, or roll one back.

Both operations clean and rejoin only the trips affected by the delivery. The state that marks the
work as pending is updated last, so a job that fails at any point can be recovered by rerunning it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perdiem import schema as c
from perdiem.incremental.bronze_history import BronzeHistory
from perdiem.incremental.merge import merge_load
from perdiem.incremental.ranges import RangePartitionedTable
from perdiem.operators.frames import count_table_rows, union_all
from perdiem.operators.joins import find_hot_keys, fits_broadcast, salted_join
from perdiem.operators.sieve import BloomFilter
from perdiem.plans.fact import trip_fact
from perdiem.plans.gold import (
    FACT_TABLE,
    GOLD_TABLES,
    get_lake_gold_schema,
    publish_metrics,
)
from perdiem.plans.silver import clean, add_missing_columns
from perdiem.session import run_concurrently
from perdiem.sources.catalog import DEFAULT_SCHEMA
from perdiem.sources.journal import Journal
from perdiem.sources.layer import Layer
from perdiem.workspace import ScratchDirectory

_ID = "_id"
_AFFECTED_COLUMN = "_mentioned"


class Lake:
    """A lake's ``bronze``, ``silver`` and ``gold`` layers, with Gold registered in the catalog."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog: str | None = None,
        schema: str = DEFAULT_SCHEMA,
    ):
        self._spark, self._folder = spark, folder
        self.bronze = Layer(spark, f"{folder}/bronze")
        self.silver = Layer(spark, f"{folder}/silver")
        self.gold = get_lake_gold_schema(spark, folder, catalog, schema)

    def apply_new_files(self, source_dir: str) -> DataFrame:
        """Load unprocessed files through all layers and return the row count of each table.

        Handles both initial and incremental loads. No table is written if there are no new files.
        """
        history = BronzeHistory(self._spark, self.bronze.folder)
        history.append_new_files(source_dir)
        journal = Journal(self._spark, f"{self._folder}/applied")
        entries = journal.entries()
        applied_runs = entries[-1] if entries else {}
        latest_runs = {entity.table: history.last_run(entity) for entity in c.ENTITIES}
        pending_loads = {
            entity: history.read(entity).filter(
                F.col(c.RUN_NO) > applied_runs.get(entity.table, -1)
            )
            for entity in c.ENTITIES
            if latest_runs[entity.table] != applied_runs.get(entity.table)
        }
        run_concurrently(
            self._spark,
            lambda entity: merge_load(pending_loads[entity], entity, self.silver),
            pending_loads,
        )
        self._revise_gold(pending_loads)
        if pending_loads:
            journal.record(len(entries) + 1, latest_runs)
        return self.sizes()

    def withdraw(self, source_year: str) -> DataFrame:
        """Roll back one year's delivery in all layers and return the row count of each table.

        Records also present in another delivery are retained with that delivery's lineage.
        Withdrawn files remain marked as processed, so corrected files need new names.
        Unpartitioned tables stay unpartitioned: unaffected rows are copied once, without a shuffle.
        """
        is_withdrawn = F.col(c.SOURCE_YEAR) == source_year

        def roll_back_silver(entity: c.Entity) -> DataFrame | None:
            self.bronze.finish_revision(entity.table)
            raw_df = add_missing_columns(self.bronze.read(entity.table), [c.TRIP_ID])
            with ScratchDirectory(self._spark) as scratch:
                affected = _AffectedTrips(scratch, [raw_df.filter(is_withdrawn)])
                if affected.ids.isEmpty():
                    return None
                remaining_df = clean(
                    affected.among(raw_df.filter(~is_withdrawn), repeats=True), entity
                )
                affected.replace(
                    RangePartitionedTable(self.silver, entity.table, keep_whole=True),
                    remaining_df,
                )
            return raw_df.filter(is_withdrawn)

        def roll_back_bronze(entity: c.Entity) -> None:
            raw_df = self.bronze.read(entity.table)
            if c.RUN_NO not in raw_df.columns:
                return self.bronze.revise(entity.table, raw_df.filter(~is_withdrawn))
            runs = raw_df.filter(is_withdrawn).agg(F.collect_set(c.RUN_NO)).first()[0]
            remaining_df = raw_df.filter(F.col(c.RUN_NO).isin(runs) & ~is_withdrawn)
            return self.bronze.revise(
                entity.table, remaining_df, c.RUN_NO, list(map(str, runs))
            )

        results = zip(
            c.ENTITIES, run_concurrently(self._spark, roll_back_silver, c.ENTITIES)
        )
        withdrawn_by_entity = {entity: df for entity, df in results if df is not None}
        self._revise_gold(withdrawn_by_entity, keep_whole=True)
        run_concurrently(self._spark, roll_back_bronze, withdrawn_by_entity)
        return self.sizes()

    def tables(self) -> dict[str, dict[str, DataFrame]]:
        """Return the 21 stored tables by stage and name."""
        names = [entity.table for entity in c.ENTITIES]
        return {
            "bronze": {name: self.bronze.read(name) for name in names},
            "silver": {name: self.silver.read(name) for name in names},
            "gold": {
                self.gold.table_name(name): self.gold.read(name) for name in GOLD_TABLES
            },
        }

    def sizes(self) -> DataFrame:
        """Return the ``stage``, ``table_name`` and ``row_count`` of every table."""
        return union_all(
            count_table_rows(tables).select(F.lit(stage).alias("stage"), "*")
            for stage, tables in self.tables().items()
        )

    def _revise_gold(
        self, changes: Mapping[c.Entity, DataFrame], keep_whole: bool = False
    ) -> None:
        """Rebuild the fact rows affected by changed raw trips or legs, then republish metrics."""
        sources = (c.TRIPS, c.LEGS)
        if not changes.keys() & sources:
            self.gold.reopen(GOLD_TABLES)
            return
        with ScratchDirectory(self._spark) as scratch:
            affected = _AffectedTrips(
                scratch, (changes[entity] for entity in sources if entity in changes)
            )
            trips_df, legs_df = (
                RangePartitionedTable(self.silver, entity.table).near(affected.ids)
                for entity in sources
            )
            fact_table = RangePartitionedTable(
                self.gold.layer, self.gold.table_name(FACT_TABLE), keep_whole
            )
            affected.replace(
                fact_table, trip_fact(affected.among(trips_df), affected.among(legs_df))
            )
        self.gold.reopen([FACT_TABLE])
        publish_metrics(self.gold)


class _AffectedTrips:
    """The distinct trip ``ids``, including null, found in the given raw DataFrames."""

    def __init__(self, scratch: ScratchDirectory, raw_dfs: Iterable[DataFrame]):
        id_dfs = (
            add_missing_columns(df, [c.TRIP_ID]).select(c.TRIP_ID) for df in raw_dfs
        )
        self.ids = scratch.store(union_all(id_dfs).distinct())
        self._scratch = scratch
        self._key = F.struct(c.TRIP_ID).alias(_ID)
        self._marks = self.ids.select(self._key, F.lit(True).alias(_AFFECTED_COLUMN))

    def among(self, rows: DataFrame, repeats: bool = False) -> DataFrame:
        """Filter ``rows`` to the affected trip ids."""
        return (
            self._marked(rows, repeats).filter(_AFFECTED_COLUMN).select(*rows.columns)
        )

    def replace(self, table: RangePartitionedTable, rows: DataFrame) -> None:
        """Replace all existing rows of the affected trips with ``rows``."""
        flagged_df = self._marked(table.near(self.ids), repeats=False)
        unaffected_df = flagged_df.filter(F.isnull(_AFFECTED_COLUMN)).drop(
            _ID, _AFFECTED_COLUMN
        )
        table.replace(
            self.ids, rows.unionByName(unaffected_df, allowMissingColumns=True)
        )

    @cached_property
    def _sieve(self) -> BloomFilter | None:
        return (
            None
            if fits_broadcast(self._marks)
            else BloomFilter(self._scratch, self.ids, [c.TRIP_ID])
        )

    def _marked(self, rows: DataFrame, repeats: bool) -> DataFrame:
        """Flag affected rows. If the ids cannot be broadcast, shuffle only Bloom filter matches."""
        keyed_df = rows.select("*", self._key)
        if self._sieve is None:
            return keyed_df.join(F.broadcast(self._marks), _ID, "left")
        candidates_df, unmatched_df = self._sieve.split(keyed_df)
        hot_keys = find_hot_keys(candidates_df, _ID)
        return union_all(
            [
                salted_join(candidates_df, self._marks, _ID, hot_keys, "left", repeats),
                unmatched_df,
            ]
        )
