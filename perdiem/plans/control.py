"""Control totals that reconcile the published metrics with the published fact table.

Tables are overwritten individually, so an interrupted run can leave some of them stale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perdiem import schema as c
from perdiem.functions.money import HALF_CENT, zero_if_null
from perdiem.operators.frames import union_all
from perdiem.plans import metrics
from perdiem.plans.gold import FACT_TABLE
from perdiem.sources.catalog import GoldSchema

# Metrics that count every trip exactly once.
COMPLETE_METRICS = (
    metrics.SPEND_BY_AGENCY_YEAR,
    metrics.YEARLY_TREND,
    metrics.AGENCY_RANKING,
    metrics.URGENT_VS_REGULAR,
    metrics.MONTHLY_SEASONALITY,
    metrics.TRANSPORT_MODES,
    metrics.AGENCY_DURATION,
    metrics.SPEND_PER_TRAVELER,
)

# Relative tolerance for floating-point differences caused by summation order.
_SUM_TOLERANCE = 1e-11


def _totals(gold: GoldSchema, table: str) -> DataFrame:
    df = gold.read(table)

    def sum_if_present(column: str, data_type: str) -> Column:
        total = (
            F.coalesce(F.sum(column), F.lit(0)) if column in df.columns else F.lit(None)
        )
        return total.cast(data_type).alias(column)

    table_name = F.lit(gold.table_name(table)).alias("table_name")
    return df.agg(
        table_name,
        sum_if_present(c.TRIP_COUNT, "long"),
        sum_if_present(c.SPEND, "double"),
    )


def check_control_totals(gold: GoldSchema) -> DataFrame:
    """Return each complete metric's trip and spend totals, reconciled against the fact table.

    ``agrees`` is true if they match. A total missing from a metric is null and is not compared.
    """
    fact_totals = F.struct(
        F.count("*").alias("trips"), zero_if_null(F.sum(c.VALUE)).alias("spend")
    )
    expected_trips = F.col("fact.trips")
    expected_spend = F.col("fact.spend")
    has_mismatch = (F.col(c.TRIP_COUNT) != expected_trips) | (
        F.abs(F.col(c.SPEND) - expected_spend)
        > HALF_CENT + _SUM_TOLERANCE * F.abs(expected_spend)
    )
    return (
        union_all(_totals(gold, metric.table) for metric in COMPLETE_METRICS)
        .withColumn("fact", gold.read(FACT_TABLE).agg(fact_totals).scalar())
        .select(
            "table_name",
            c.TRIP_COUNT,
            c.SPEND,
            (~has_mismatch.eqNullSafe(True)).alias("agrees"),
        )
    )
