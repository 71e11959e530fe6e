"""Silver layer: Bronze with typed values and no exact duplicates, at the same grain.

Casting runs first, so that records differing only in formatting are detected as duplicates.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perdiem.functions.parsing import parsed_column
from perdiem.operators.dedup import deduplicate, deduplicate_stored
from perdiem.operators.frames import count_table_rows
from perdiem.schema import (
    ENTITIES,
    INGESTED_AT,
    LINEAGE_COLUMNS,
    RUN_NO,
    SOURCE_PATH,
    SOURCE_YEAR,
    Entity,
    ColumnType,
)
from perdiem.session import run_concurrently
from perdiem.sources.layer import Layer
from perdiem.workspace import ScratchDirectory

_DELIVERY_ORDER = (INGESTED_AT, SOURCE_PATH, SOURCE_YEAR)


def business_columns(df: DataFrame) -> list[str]:
    """Return all column names except ingestion metadata (lineage and run number)."""
    return [name for name in df.columns if name not in (*LINEAGE_COLUMNS, RUN_NO)]


def add_missing_columns(raw_df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add any of ``columns`` that are missing as null string columns."""
    missing = [name for name in columns if name not in raw_df.columns]
    return (
        raw_df.withColumns(dict.fromkeys(missing, F.lit(None).cast("string")))
        if missing
        else raw_df
    )


def is_typed(df: DataFrame, entity: Entity) -> bool:
    """Return whether a table has Silver types. In Bronze, all business columns are strings."""
    return any(
        name in entity.typed_columns and dtype != "string" for name, dtype in df.dtypes
    )


def cast_columns(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Cast the columns of a raw table or stream, keeping every row. Invalid values become null."""
    known_columns = [
        name if column_type is ColumnType.TEXT else parsed_column(name, column_type)
        for name, column_type in entity.columns.items()
    ]
    extra_columns = [
        name for name in business_columns(raw_df) if name not in entity.columns
    ]
    return add_missing_columns(raw_df, entity.columns).select(
        *known_columns, *extra_columns, *LINEAGE_COLUMNS
    )


def clean(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Cast and deduplicate a raw table, keeping the lineage of each record's first ingestion."""
    return deduplicate(cast_columns(raw_df, entity), _DELIVERY_ORDER)


def build_silver(
    spark: SparkSession,
    bronze_dir: str,
    silver_dir: str,
    entities: Sequence[Entity] = ENTITIES,
) -> DataFrame:
    """Overwrite each entity's Silver table and report the number of duplicates removed.

    The before and after row counts come from table metadata. Counters updated during the write
    would double-count rows that are recomputed after an executor is lost.
    """
    bronze = Layer(spark, bronze_dir)
    silver = Layer(spark, silver_dir)

    def clean_table(entity: Entity) -> tuple[str, DataFrame, DataFrame]:
        raw_df = bronze.read(entity.table)
        with ScratchDirectory(spark) as scratch:
            deduplicated_df = deduplicate_stored(
                cast_columns(raw_df, entity), _DELIVERY_ORDER, scratch
            )
            return entity.table, raw_df, silver.overwrite(entity.table, deduplicated_df)

    results = run_concurrently(spark, clean_table, entities)
    bronze_counts_df = count_table_rows({table: raw_df for table, raw_df, _ in results})
    silver_counts_df = count_table_rows(
        {table: silver_df for table, _, silver_df in results}
    )
    return (
        bronze_counts_df.withColumnRenamed("row_count", "rows_before")
        .join(
            silver_counts_df.withColumnRenamed("row_count", "rows_after"), "table_name"
        )
        .withColumn("duplicates_removed", F.col("rows_before") - F.col("rows_after"))
    )
