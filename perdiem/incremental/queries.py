"""Self-contained queries that apply corrections to layers built from one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perdiem.incremental.lake import Lake
from perdiem.incremental.trip_versions import write_version_history
from perdiem.operators.frames import union_all
from perdiem.plans.gold import build_gold
from perdiem.plans.records import RecordReader
from perdiem.plans.silver import build_silver
from perdiem.schema import ENTITIES, SPEND, TRIPS, VALUE
from perdiem.session import run_concurrently
from perdiem.sources.layer import Layer
from perdiem.workspace import truncate_lineage, new_scratch_path

WITHDRAWN_YEAR = 2022


def trip_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each trip with its validity period (SCD Type 2)."""
    target = Layer(spark, new_scratch_path(spark, "history"))
    return write_version_history(RecordReader(spark, data_dir).raw(TRIPS), target)


def layers_withdraw_delivery(
    spark: SparkSession, data_dir: str, year: int = WITHDRAWN_YEAR
) -> DataFrame:
    """Report how rolling back one year's delivery affects each table, using a copy of the lake."""
    lake_dir = new_scratch_path(spark, "lake")
    reader = RecordReader(spark, data_dir)
    lake = Lake(spark, lake_dir)
    run_concurrently(
        spark,
        lambda entity: lake.bronze.overwrite(entity.table, reader.raw(entity)),
        ENTITIES,
    )
    build_silver(spark, lake.bronze.folder, lake.silver.folder)
    build_gold(spark, lake.silver.folder, lake_dir=lake_dir)
    before_df = truncate_lineage(
        lake.sizes().withColumnRenamed("row_count", "rows_before")
    )
    lake.withdraw(str(year))

    def summarize_table(stage: str, table_name: str, df: DataFrame) -> DataFrame:
        spend_totals = (
            F.coalesce(F.sum(column), F.lit(0.0))
            for column in (SPEND, VALUE)
            if column in df.columns
        )
        return df.agg(
            F.lit(stage).alias("stage"),
            F.lit(table_name).alias("table_name"),
            F.count("*").alias("rows_after"),
            next(spend_totals, F.lit(None).cast("double")).alias("spend_after"),
        )

    stages = lake.tables().items()
    after_df = union_all(
        summarize_table(stage, *table)
        for stage, tables in stages
        for table in tables.items()
    )
    return before_df.join(after_df, ["stage", "table_name"])
