"""Auditable, append-only Bronze layer: each run ingests new files and preserves existing rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perdiem.operators.frames import union_all
from perdiem.schema import ENTITIES, RUN_NO, SOURCE_PATH, SOURCE_YEAR, Entity
from perdiem.session import run_concurrently
from perdiem.sources.deliveries import (
    SourceFile,
    inspect_files,
    list_files,
    read_files,
    build_rejection_report,
    relative_path,
)
from perdiem.sources.journal import Journal
from perdiem.sources.layer import Layer
from perdiem.workspace import ScratchDirectory


class BronzeHistory:
    """Bronze tables partitioned by run, with a journal of the files each run loaded.

    A run is committed to the journal only after its rows are written. A failed run is retried with
    the same run number and overwrites its own partitions, so no file is loaded twice.
    """

    def __init__(self, spark: SparkSession, bronze_dir: str):
        self._spark = spark
        self._tables = Layer(spark, bronze_dir)

    def journal(self, entity: Entity) -> Journal:
        """Return the journal of each run's loaded files, rejected files and rejection reasons."""
        return Journal(self._spark, f"{self._tables.folder}/runs/{entity.table}")

    def append_new_files(
        self, source_dir: str, entities: Sequence[Entity] = ENTITIES
    ) -> None:
        """Ingest files whose paths have not been loaded yet, retrying previously rejected files."""

        def load_new_files(entity: Entity) -> None:
            runs = self.journal(entity).entries()
            loaded_paths = {path for run in runs for path in run["loaded"]}
            all_paths = list_files(self._spark, source_dir, entity)
            new_paths = [
                path
                for path in all_paths
                if relative_path(path, entity) not in loaded_paths
            ]
            self.load(entity, new_paths, run_no=len(runs) + 1)

        run_concurrently(self._spark, load_new_files, entities)

    def load(self, entity: Entity, paths: Sequence[str], run_no: int) -> None:
        """Load the given files into the entity's table as run ``run_no``."""
        files = inspect_files(self._spark, paths)
        valid_paths = [
            relative_path(file.path, entity) for file in files if not file.problem
        ]
        if valid_paths:
            self._store(entity, files, run_no)
        self.create_if_missing(entity)
        entry = {
            RUN_NO: run_no,
            "loaded": valid_paths,
            "rejected": build_rejection_report(files, entity),
        }
        self.journal(entity).record(run_no, entry)

    def create_if_missing(self, entity: Entity) -> None:
        """Create an empty table for the entity if none exists, so downstream jobs can read it."""
        if not self._tables.exists(entity.table):
            self._store(entity, [], run_no=0)

    def _store(self, entity: Entity, files: Sequence[SourceFile], run_no: int) -> None:
        table_path = self._tables.path(entity.table)
        if self._tables.storage.files(table_path, "part-*"):
            raise ValueError(
                f"{table_path} was written whole, so no run can be added to it."
            )
        with ScratchDirectory(self._spark) as scratch:
            df = read_files(scratch, files, entity, datetime.now(UTC))
            self._tables.overwrite_partition(entity.table, df, RUN_NO, run_no)

    def last_run(self, entity: Entity) -> int:
        """Return the number of the last run that loaded a file, or 0."""
        return max(map(int, self._tables.partitions(entity.table, RUN_NO)), default=0)

    def read(self, entity: Entity) -> DataFrame:
        """Return the rows from all runs. Columns added by later runs are null in earlier rows."""
        return self._tables.read(entity.table)

    def loaded_files(self, entities: Sequence[Entity] = ENTITIES) -> DataFrame:
        """Return the run number and row count of each loaded file, based on the stored rows."""
        lineage_columns = (SOURCE_PATH, SOURCE_YEAR, RUN_NO)
        lineage = union_all(
            self.read(entity).select(
                F.lit(entity.table).alias("table_name"), *lineage_columns
            )
            for entity in entities
        )
        return lineage.groupBy("table_name", *lineage_columns).agg(
            F.count("*").alias("row_count")
        )
