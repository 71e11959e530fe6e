"""Data quality checks: parse failures, null-rate drift, trip validation, duplicates and orphans."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perdiem import schema as c
from perdiem.functions.money import zero_if_null, round_cents
from perdiem.functions.parsing import parsed_column
from perdiem.operators.frames import union_all
from perdiem.plans.silver import add_missing_columns
from perdiem.session import run_concurrently
from perdiem.sources.layer import Layer

FAILED_RULES = "failed_rules"
PASSED_TABLE = "viagem_aprovada"
QUARANTINE_TABLE = "viagem_quarentena"


def count_parse_failures(raw_df: DataFrame, entity: c.Entity) -> DataFrame:
    """Count nulls and parse failures for each typed column in a single scan."""
    row_count = F.count("*")
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            row_count.alias("row_count"),
            (row_count - F.count(name)).alias("nulls_before"),
            (row_count - F.count(parsed_column(name, column_type))).alias(
                "nulls_after"
            ),
        )
        for name, column_type in entity.typed_columns.items()
    ]
    return (
        add_missing_columns(raw_df, entity.typed_columns)
        .agg(F.array(*column_stats).alias("columns"))
        .select(F.lit(entity.table).alias("table_name"), F.inline("columns"))
        .withColumn("parse_failures", F.col("nulls_after") - F.col("nulls_before"))
    )


def detect_null_rate_drift(
    raw_df: DataFrame, entity: c.Entity, threshold: float = 4.0
) -> DataFrame:
    """Compare each load's null rate after parsing with that of all earlier loads, per typed column.

    Unparseable values become null, so a source format change would otherwise go unnoticed.
    ``z_score`` is the two-proportion z-test statistic, and ``drifted`` is true when it exceeds
    ``threshold``.
    """
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            (F.count("*") - F.count(parsed_column(name, column_type))).alias(
                "unusable"
            ),
        )
        for name, column_type in entity.typed_columns.items()
    ]
    load_stats = (
        add_missing_columns(raw_df, entity.typed_columns)
        .groupBy(F.lit(entity.table).alias("table_name"), c.INGESTED_AT)
        .agg(F.count("*").alias("row_count"), F.array(*column_stats).alias("columns"))
        .select("table_name", c.INGESTED_AT, "row_count", F.inline("columns"))
    )

    row_count = F.col("row_count")
    null_count = F.col("unusable")
    running_window = Window.partitionBy("column_name").orderBy(c.INGESTED_AT)
    running_rows = F.sum(row_count).over(running_window)
    running_nulls = F.sum(null_count).over(running_window)
    null_rate = null_count / row_count
    pooled_rate = running_nulls / running_rows
    baseline_rate = F.try_divide(running_nulls - null_count, running_rows - row_count)
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * F.try_divide(running_rows / row_count, running_rows - row_count)
    )
    return load_stats.select(
        "table_name",
        "column_name",
        c.INGESTED_AT,
        row_count,
        null_rate.alias("unusable_share"),
        baseline_rate.alias("earlier_share"),
        F.try_divide(null_rate - baseline_rate, F.sqrt(variance)).alias("z_score"),
    ).withColumn("drifted", zero_if_null("z_score") > threshold)


def get_trip_quality_rules() -> dict[str, Column]:
    """Return the default trip quality rules as a mapping of rule name to failure condition."""

    def is_null_or_empty(column: str) -> Column:
        return F.col(column).isNull() | (F.col(column) == "")

    return {
        "missing_id": is_null_or_empty(c.TRIP_ID),
        "missing_agency": is_null_or_empty(c.AGENCY),
        "missing_date": F.col(c.START).isNull() | F.col(c.END).isNull(),
        "end_before_start": F.col(c.END) < F.col(c.START),
        "negative_value": round_cents(F.col(c.VALUE)) < 0,
    }


def validate_and_store_trips(
    trips: DataFrame, target: Layer, rules: Mapping[str, Column] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Validate trips, write them to the passed and quarantine tables, and return both tables.

    Quarantined rows include the names of the rules they failed. ``trips`` is read twice, so it
    should be a stored table or a checkpoint.
    """
    violations = [
        F.when(condition, name)
        for name, condition in (rules or get_trip_quality_rules()).items()
    ]
    checked_trips = trips.withColumn(
        FAILED_RULES, F.array_compact(F.array(*violations))
    )
    is_valid = F.coalesce(*violations).isNull()
    tables = {
        PASSED_TABLE: trips.filter(is_valid),
        QUARANTINE_TABLE: checked_trips.filter(~is_valid),
    }
    passed_trips, quarantined_trips = run_concurrently(
        target.spark, lambda table: target.overwrite(table, tables[table]), tables
    )
    return passed_trips, quarantined_trips


def find_duplicate_trip_ids(trips: DataFrame) -> DataFrame:
    """Find trip ids with multiple versions after cleaning. The metrics count every version."""
    return (
        trips.filter(F.col(c.TRIP_ID).isNotNull())
        .groupBy(c.TRIP_ID)
        .agg(
            F.count("*").alias("versions"),
            F.min(c.VALUE).alias("min_value"),
            F.max(c.VALUE).alias("max_value"),
            F.sum(c.VALUE).alias("counted_value"),
        )
        .filter(F.col("versions") > 1)
    )


def count_orphan_rows(
    trips: DataFrame, detail_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count cleaned detail rows with no matching trip, per table and trip id.

    Null ids never match. Aggregating first leaves one row per table and id, which avoids join skew.
    """
    trip_refs = union_all(
        df.select(F.lit(table).alias("table_name"), c.TRIP_ID)
        for table, df in detail_tables.items()
    )
    return (
        trip_refs.groupBy("table_name", c.TRIP_ID)
        .agg(F.count("*").alias("row_count"))
        .join(trips.select(c.TRIP_ID).distinct(), c.TRIP_ID, "left_anti")
        .select("table_name", c.TRIP_ID, "row_count")
    )


def summarize_duplicate_payments(payments: DataFrame) -> DataFrame:
    """Compute how much duplicate rows would overstate payments, per agency and expense type.

    ``payments`` holds the typed business columns before deduplication.
    """
    duplicate_count = F.col("copies") - 1
    return (
        payments.groupBy(*payments.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(c.AGENCY, c.PAYMENT_TYPE)
        .agg(
            F.sum("copies").alias("rows_before"),
            F.sum(duplicate_count).alias("duplicates_removed"),
            F.sum(duplicate_count * zero_if_null(c.PAID)).alias("duplicate_amount"),
        )
    )
