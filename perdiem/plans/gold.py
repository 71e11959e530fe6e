"""Gold layer: the trip fact table and its metrics, published as catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perdiem.operators.frames import count_table_rows
from perdiem.plans.fact import trip_fact
from perdiem.plans.metrics import METRICS, summarize
from perdiem.schema import LEGS, TRIPS
from perdiem.session import run_concurrently
from perdiem.sources.catalog import DEFAULT_SCHEMA, GoldSchema
from perdiem.sources.layer import Layer
from perdiem.workspace import ScratchDirectory

FACT_TABLE = "fato_viagem"
GOLD_TABLES = (FACT_TABLE, *(metric.table for metric in METRICS))


def get_lake_gold_schema(
    spark: SparkSession,
    lake_dir: str,
    catalog: str | None = None,
    schema: str = DEFAULT_SCHEMA,
) -> GoldSchema:
    """Return the Gold schema backed by the files in ``<lake_dir>/gold``."""
    return GoldSchema(spark, catalog, schema, Layer(spark, f"{lake_dir}/gold"))


def register_gold_tables(
    spark: SparkSession,
    lake_dir: str,
    catalog: str | None = None,
    schema: str = DEFAULT_SCHEMA,
) -> GoldSchema:
    """Register a lake's existing Gold tables, written by any process, in this session's catalog."""
    gold = get_lake_gold_schema(spark, lake_dir, catalog, schema)
    gold.reopen(GOLD_TABLES)
    return gold


def build_gold(
    spark: SparkSession,
    silver_dir: str,
    catalog: str | None = None,
    schema: str = DEFAULT_SCHEMA,
    lake_dir: str | None = None,
) -> DataFrame:
    """Overwrite the fact and metric tables and return the row count of each.

    The tables are stored under ``lake_dir`` if it is given; otherwise they are managed tables.
    """
    silver, gold = Layer(spark, silver_dir), GoldSchema(spark, catalog, schema)
    if lake_dir:
        gold = get_lake_gold_schema(spark, lake_dir, catalog, schema)
    gold.publish(
        FACT_TABLE, trip_fact(silver.read(TRIPS.table), silver.read(LEGS.table))
    )
    publish_metrics(gold)
    return count_table_rows(
        {gold.table_name(table): gold.read(table) for table in GOLD_TABLES}
    )


def publish_metrics(gold: GoldSchema) -> None:
    """Rebuild the metric tables from the persisted fact table, so all reflect the same rows.

    Most metrics share a small pre-aggregated summary; the rest scan only the columns they need.
    """
    spark, fact = gold.spark, gold.read(FACT_TABLE)

    def publish_metric_group(keys: tuple[str, ...]) -> None:
        source_df = scratch.store(summarize(fact, keys)) if keys else fact
        compute_fns = {m.table: m.compute for m in METRICS if m.summary_keys == keys}
        run_concurrently(
            spark,
            lambda table: gold.publish(table, compute_fns[table](source_df)),
            compute_fns,
        )

    with ScratchDirectory(spark) as scratch:
        run_concurrently(
            spark, publish_metric_group, {metric.summary_keys for metric in METRICS}
        )
