"""Single-file exports of the metric tables for download. The fact table is too large to include."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perdiem.operators.frames import union_all
from perdiem.plans.metrics import METRICS, Metric
from perdiem.session import run_concurrently
from perdiem.sources.catalog import GoldSchema
from perdiem.sources.storage import Storage


def export_metrics(
    gold: GoldSchema, export_dir: str, metrics: Sequence[Metric] = METRICS
) -> DataFrame:
    """Write each metric table to ``<table>.parquet``, then read the files back and summarize them.

    Rankings and time series are written in their sort order. An executor writes each file to a
    hidden staging directory, and the completed file then replaces the previous export.
    """
    spark = gold.spark
    storage = Storage(gold.spark, export_dir)

    def export_metric(metric: Metric) -> DataFrame:
        file_name = f"{metric.table}.parquet"
        df = gold.read(metric.table).coalesce(1)
        df = df.sortWithinPartitions(*metric.order()) if metric.order else df
        storage.publish(
            df.write.format("parquet"), f"{export_dir}/{file_name}", export_dir
        )
        exported_df = spark.read.parquet(f"{export_dir}/{file_name}")
        return exported_df.agg(
            F.lit(metric.table).alias("table_name"),
            F.lit(file_name).alias("file_name"),
            F.count("*").alias("row_count"),
            F.lit(sorted(exported_df.columns)).alias("column_names"),
        )

    return union_all(run_concurrently(spark, export_metric, metrics))


def read_export_order(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the 1-based ``position`` and sort value of every row in each sorted export file."""
    return union_all(
        spark.read.parquet(f"{export_dir}/{metric.table}.parquet").select(
            F.lit(metric.table).alias("table_name"),
            (F.col("_metadata.row_index") + 1).alias("position"),
            F.col(metric.order.measure).cast("double").alias("sort_value"),
        )
        for metric in METRICS
        if metric.order
    )
