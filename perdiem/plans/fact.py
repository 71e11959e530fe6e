"""Trip fact table: cleaned trips enriched with net value, date attributes and principal leg."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perdiem import schema as c
from perdiem.functions.keys import SORT_KEY, sort_key, with_sort_key
from perdiem.functions.money import zero_if_null, round_cents
from perdiem.operators.dedup import RECORD_KEY, with_record_key
from perdiem.operators.joins import HotKeys, find_hot_keys, salted_join

# The columns summed into a trip's net value, mapped to their signs.
VALUE_COMPONENTS = {
    c.ALLOWANCE_COST: 1,
    c.TICKET_COST: 1,
    c.OTHER_COST: 1,
    c.REFUND: -1,
}

# Maps principal leg columns to fact columns. Entry order is also the tie-break order for legs.
PRINCIPAL_LEG_COLUMNS = {
    c.TO_CITY: c.MAIN_CITY,
    c.TO_STATE: c.MAIN_STATE,
    c.MODE: c.MAIN_MODE,
}


def with_measures(trips_df: DataFrame) -> DataFrame:
    """Add net value, start year, start month and duration in days to typed trips."""
    return trips_df.withColumns(
        {
            c.VALUE: sum(
                zero_if_null(column) * sign for column, sign in VALUE_COMPONENTS.items()
            ),
            c.YEAR: F.year(c.START),
            c.MONTH: F.month(c.START),
            c.DURATION: F.datediff(c.END, c.START),
        }
    )


def is_abroad() -> Column:
    """Return whether the principal destination is abroad. Only foreign cities have a null state."""
    return F.col(c.MAIN_CITY).isNotNull() & F.col(c.MAIN_STATE).isNull()


def summarize_legs(legs_df: DataFrame, order_by: Column) -> DataFrame:
    """Aggregate cleaned legs to one row per trip ID, with totals and the first leg by ``order_by``.

    Nulls sort first. Both results come from one aggregation with a map-side combine, so a
    placeholder ID shuffles only one row per task, however many legs it has.
    """
    return _summarize_legs_by_sort_key(legs_df, order_by).drop(SORT_KEY)


def _summarize_legs_by_sort_key(legs_df: DataFrame, order_by: Column) -> DataFrame:
    principal_cols = [
        F.col(name).alias(alias) for name, alias in PRINCIPAL_LEG_COLUMNS.items()
    ]
    return (
        legs_df.filter(F.col(c.TRIP_ID).isNotNull())
        .groupBy(sort_key(legs_df, c.TRIP_ID), c.TRIP_ID)
        .agg(
            F.min(F.struct(order_by.alias("first_number"), *principal_cols)).alias(
                "first"
            ),
            F.count("*").alias("leg_count"),
            F.sum(c.ALLOWANCES).alias(c.LEG_ALLOWANCES),
        )
        .select(SORT_KEY, c.TRIP_ID, "first.*", "leg_count", c.LEG_ALLOWANCES)
    )


def trip_fact(
    trips_df: DataFrame,
    legs_df: DataFrame,
    leg_order: Column | None = None,
    hot_ids: HotKeys | None = None,
) -> DataFrame:
    """Return one row per cleaned trip, preserving duplicate and null trip IDs.

    The published fact table sorts legs by sequence as a string, so '10' precedes '2'; pass
    ``leg_order`` to override this. Pass ``hot_ids`` if ``trips_df`` is expensive to recompute.
    """
    enriched_df = with_measures(trips_df)
    keyed_df = with_sort_key(enriched_df, c.TRIP_ID)
    leg_summary_df = _summarize_legs_by_sort_key(
        legs_df, F.col(c.SEQUENCE) if leg_order is None else leg_order
    )
    hot_ids = hot_ids or find_hot_keys(trips_df, c.TRIP_ID)
    return salted_join(keyed_df, leg_summary_df, c.TRIP_ID, hot_ids, "left").select(
        *enriched_df.columns, *PRINCIPAL_LEG_COLUMNS.values(), c.LEG_ALLOWANCES
    )


def with_change_type(fact: DataFrame, previous_fact: DataFrame) -> DataFrame:
    """Add a ``change`` column relative to ``previous_fact``: ``new``, ``revised`` or ``kept``.

    A trip is revised if its own attributes are unchanged but its leg-derived columns differ.
    """
    leg_cols = (*PRINCIPAL_LEG_COLUMNS.values(), c.LEG_ALLOWANCES)
    leg_values = F.struct(
        *PRINCIPAL_LEG_COLUMNS.values(), round_cents(F.col(c.LEG_ALLOWANCES))
    )
    trip_cols = [
        name for name in fact.columns if name not in (*leg_cols, *c.LINEAGE_COLUMNS)
    ]
    previous_fact = previous_fact.unionByName(fact.limit(0), allowMissingColumns=True)
    previous_legs_df = with_record_key(previous_fact, trip_cols).select(
        RECORD_KEY, leg_values.alias("_legs")
    )
    change_type = F.when(F.isnull("_legs"), "new").when(
        F.col("_legs") == leg_values, "kept"
    )
    joined_df = with_record_key(fact, trip_cols).join(
        previous_legs_df, RECORD_KEY, "left"
    )
    return joined_df.select(
        *fact.columns, change_type.otherwise("revised").alias("change")
    )
