"""Bronze layer: raw source data, one table per entity, with lineage columns."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perdiem.operators.frames import union_all
from perdiem.schema import ENTITIES, SOURCE_YEAR, Entity
from perdiem.session import run_concurrently
from perdiem.sources.deliveries import (
    inspect_files,
    list_files,
    read_files,
    build_rejection_report,
    get_rejection_reasons,
)
from perdiem.sources.layer import Layer
from perdiem.workspace import ScratchDirectory


@dataclass(frozen=True)
class IngestionResult:
    """An ingested Bronze table and the rejection reason for each rejected file."""

    table: str
    rows: DataFrame
    rejected: dict[str, str]


def ingest(
    spark: SparkSession,
    source_dir: str,
    bronze_dir: str,
    entities: Sequence[Entity] = ENTITIES,
) -> list[IngestionResult]:
    """Overwrite each entity's Bronze table with its source files for all years, without a shuffle.

    Rejected files are listed in ``rejected/<table>.json`` under ``bronze_dir``.
    """
    bronze = Layer(spark, bronze_dir)
    started_at = datetime.now(UTC)

    def ingest_entity(entity: Entity) -> IngestionResult:
        files = inspect_files(spark, list_files(spark, source_dir, entity))
        with ScratchDirectory(spark) as scratch:
            bronze_df = bronze.overwrite(
                entity.table, read_files(scratch, files, entity, started_at)
            )
        report = json.dumps(build_rejection_report(files, entity))
        bronze.storage.write_line(f"{bronze_dir}/rejected/{entity.table}.json", report)
        return IngestionResult(entity.table, bronze_df, get_rejection_reasons(files))

    return run_concurrently(spark, ingest_entity, entities)


def build_bronze(
    spark: SparkSession,
    source_dir: str,
    bronze_dir: str,
    entities: Sequence[Entity] = ENTITIES,
) -> DataFrame:
    """Run the ingestion stage and return each table's row count, source years and column names."""
    return union_all(
        result.rows.agg(
            F.lit(result.table).alias("table_name"),
            F.count("*").alias("row_count"),
            F.sort_array(F.collect_set(SOURCE_YEAR)).alias("source_years"),
            F.lit(sorted(result.rows.columns)).alias("column_names"),
        )
        for result in ingest(spark, source_dir, bronze_dir, entities)
    )
