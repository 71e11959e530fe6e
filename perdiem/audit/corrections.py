"""Reports on the financial impact of trip corrections.

``current_trips`` holds the current version of each trip id, as defined by
:mod:`perdiem.incremental.trip_versions`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perdiem import schema as c
from perdiem.functions.money import zero_if_null, round_cents
from perdiem.operators.frames import union_all
from perdiem.plans.fact import with_measures

# Lowercased source status values for trips that did not take place.
CANCELLED_STATUSES = ("cancelada", "não realizada", "nao realizada")


def compare_corrected_spend(trips: DataFrame, current_trips: DataFrame) -> DataFrame:
    """Compare each agency's published yearly spend with the spend of current trip versions only.

    The metrics count every version of a corrected trip. Trips with a null id cannot be corrected
    and are included in both totals.
    """
    value = F.col(c.VALUE)
    group_keys = (c.AGENCY, c.YEAR)
    null_id_value = F.when(F.col(c.TRIP_ID).isNull(), value)
    spend_dfs = [
        trips.select(
            *group_keys, value.alias("published"), null_id_value.alias("valid")
        ),
        with_measures(current_trips).select(*group_keys, value.alias("valid")),
    ]
    return (
        union_all(spend_dfs)
        .groupBy(*group_keys)
        .agg(
            F.count("published").alias(c.TRIP_COUNT),
            F.count("valid").alias("corrected_trips"),
            F.sum("published").alias(c.SPEND),
            zero_if_null(F.sum("valid")).alias("corrected_total"),
        )
        .withColumn("overstatement", F.col(c.SPEND) - F.col("corrected_total"))
    )


def find_unrefunded_cancelled_trips(
    current_trips: DataFrame, payments: DataFrame
) -> DataFrame:
    """Find cancelled trips whose payments were not fully refunded."""
    cancelled_trips = current_trips.filter(
        F.lower(F.trim(c.STATUS)).isin(*CANCELLED_STATUSES)
    )
    amount = F.col(c.PAID)
    balances = payments.groupBy(c.TRIP_ID).agg(
        round_cents(F.sum(F.greatest(amount, F.lit(0.0)))).alias("paid_out"),
        round_cents(F.sum(F.greatest(-amount, F.lit(0.0)))).alias("refunded"),
        round_cents(F.sum(amount)).alias("outstanding"),
    )
    open_balances = balances.filter(F.col("outstanding") > 0)
    return cancelled_trips.select(c.TRIP_ID, c.AGENCY, c.STATUS, c.START).join(
        open_balances, c.TRIP_ID
    )
