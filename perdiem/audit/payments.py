"""Payment and ticket reports, including reconciliation against trips.

Detail rows are aggregated before joining to trips, which avoids fan-out and skew on hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perdiem import schema as c
from perdiem.functions.money import zero_if_null, round_cents
from perdiem.operators.frames import union_all

# Bucket labels for the days between purchase and departure, keyed by inclusive lower bound.
LEAD_TIME_BUCKETS = {0: "0-6", 7: "7-13", 14: "14-29", 30: "30+"}


def _with_trip_start(details: DataFrame, trips: DataFrame) -> DataFrame:
    """Add the earliest valid start date for each detail row's trip id, or null if there is none."""
    start_dates = trips.groupBy(c.TRIP_ID).agg(F.min(c.START).alias(c.START))
    return details.join(start_dates, c.TRIP_ID, "left")


def spend_by_payment_type(payments: DataFrame, trips: DataFrame) -> DataFrame:
    """Count and sum payments by their agency, year of travel and expense type."""
    trip_totals = payments.groupBy(c.TRIP_ID, c.AGENCY, c.PAYMENT_TYPE).agg(
        F.count("*").alias("payments"), F.sum(zero_if_null(c.PAID)).alias("paid_total")
    )
    return (
        _with_trip_start(trip_totals, trips)
        .groupBy(c.AGENCY, F.year(c.START).alias(c.YEAR), c.PAYMENT_TYPE)
        .agg(
            F.sum("payments").alias("payments"), F.sum("paid_total").alias("paid_total")
        )
    )


def fares_by_lead_time(tickets: DataFrame, trips: DataFrame) -> DataFrame:
    """Aggregate ticket fares and fees by transport mode and purchase lead time bucket."""
    daily_totals = (
        tickets.filter(F.col(c.FARE).isNotNull())
        .groupBy(c.TRIP_ID, c.MODE, c.PURCHASE_DATE)
        .agg(
            F.count("*").alias("tickets"),
            F.sum(c.FARE).alias("fares"),
            F.sum(zero_if_null(c.FEE)).alias("fees"),
        )
    )
    lead_days = F.datediff(c.START, c.PURCHASE_DATE)
    bucket = F.when(lead_days.isNull(), "unknown")
    for lower_bound, label in reversed(LEAD_TIME_BUCKETS.items()):
        bucket = bucket.when(lead_days >= lower_bound, label)
    return (
        _with_trip_start(daily_totals, trips)
        .groupBy(c.MODE, bucket.otherwise("after_start").alias("lead_band"))
        .agg(
            F.sum("tickets").alias("tickets"),
            (F.sum("fares") / F.sum("tickets")).alias("mean_fare"),
            F.sum("fees").alias("total_fees"),
        )
    )


def reconcile_trip_totals(
    trips: DataFrame, payments: DataFrame, tickets: DataFrame, legs: DataFrame
) -> DataFrame:
    """Reconcile declared, paid and ticketed totals for every trip id found in any table.

    A total is null only when the id has no row in the corresponding table. The four tables are
    unioned and aggregated once, which avoids separate aggregations and three full outer joins.
    """
    entries = union_all(
        [
            trips.select(
                c.TRIP_ID,
                F.col(c.VALUE).alias("declared_total"),
                zero_if_null(c.TICKET_COST).alias("declared_tickets"),
            ),
            payments.select(c.TRIP_ID, zero_if_null(c.PAID).alias("paid_total")),
            tickets.select(c.TRIP_ID, zero_if_null(c.FARE).alias("ticket_total")),
            legs.select(c.TRIP_ID, F.lit(True).alias("leg")),
        ]
    )
    amount_columns = (
        "declared_total",
        "declared_tickets",
        "paid_total",
        "ticket_total",
    )
    declared = F.col("declared_total")
    paid = F.col("paid_total")
    status = (
        F.when(declared.isNull(), "no_trip")
        .when(paid.isNull(), "no_payment")
        .when(paid == declared, "match")
        .when(paid > declared, "overpaid")
        .otherwise("underpaid")
    )
    return (
        entries.filter(F.col(c.TRIP_ID).isNotNull())
        .groupBy(c.TRIP_ID)
        .agg(
            F.count(declared).alias("trip_rows"),
            F.count("leg").alias("leg_count"),
            *(round_cents(F.sum(column)).alias(column) for column in amount_columns),
        )
        .withColumn("status", status)
    )
