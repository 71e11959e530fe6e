"""Dashboard datasets, read from the published metric tables and never from the fact table.

Persisted tables are unordered, so each ordered result includes an explicit ``position`` column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perdiem import schema as c
from perdiem.functions.money import zero_if_null, round_cents
from perdiem.operators.frames import top_n
from perdiem.operators.zscore import Z_SCORE
from perdiem.plans import metrics
from perdiem.sources.catalog import GoldSchema

AGENCIES_SHOWN = 20
OUTLIERS_SHOWN = 200

# Display labels.
URGENCY_LABELS = {True: "Urgent", False: "Regular"}

# Values that are equal when rounded to this many decimal places are ranked as ties.
_MONEY_DECIMALS = 6
_FINE_DECIMALS = 9


def kpis(gold: GoldSchema) -> DataFrame:
    """Return total spend, total trips and average cost per trip; zeros if there are no trips."""
    total_spend = F.sum(c.SPEND)
    total_trips = F.sum(c.TRIP_COUNT)
    return gold.read(metrics.YEARLY_TREND.table).agg(
        zero_if_null(total_spend).alias("total_spend"),
        F.coalesce(total_trips, F.lit(0)).alias("total_trips"),
        zero_if_null(F.try_divide(total_spend, total_trips)).alias("average_cost"),
    )


def _position(order_by: Column) -> Column:
    """Return row numbers for a small time series: at most one row per four-digit year or month."""
    return F.row_number().over(Window.orderBy(order_by)).alias("position")


def yearly_series(gold: GoldSchema) -> DataFrame:
    """Return spend and trip count by year, with undated trips first."""
    yearly_df = gold.read(metrics.YEARLY_TREND.table)
    return yearly_df.select(_position(F.asc(c.YEAR)), c.YEAR, c.SPEND, c.TRIP_COUNT)


def seasonality(gold: GoldSchema) -> DataFrame:
    """Return the name and trip count of each calendar month, with undated trips last."""
    month_name = F.monthname(F.make_date(F.lit(2000), c.MONTH, F.lit(1))).alias(
        "mes_nome"
    )
    monthly_df = gold.read(metrics.MONTHLY_SEASONALITY.table)
    return monthly_df.select(
        _position(F.asc_nulls_last(c.MONTH)), c.MONTH, month_name, c.TRIP_COUNT
    )


def _top_agencies(
    agencies: DataFrame, measure: str, decimals: int, size: int
) -> DataFrame:
    order_by = [F.round(measure, decimals).desc(), F.asc(c.AGENCY)]
    return top_n(agencies.select(c.AGENCY, measure), order_by, size)


def agencies_by_spend(gold: GoldSchema, size: int = AGENCIES_SHOWN) -> DataFrame:
    """Return the agencies with the highest total spend."""
    return _top_agencies(gold.read(metrics.AGENCY_RANKING.table), c.SPEND, 2, size)


def agencies_by_spend_per_traveler(
    gold: GoldSchema, size: int = AGENCIES_SHOWN
) -> DataFrame:
    """Return the agencies with the highest spend per traveler."""
    agencies = gold.read(metrics.SPEND_PER_TRAVELER.table)
    return _top_agencies(agencies, metrics.PER_CAPITA, _MONEY_DECIMALS, size)


def agencies_by_duration(gold: GoldSchema, size: int = AGENCIES_SHOWN) -> DataFrame:
    """Return the agencies with the longest mean trip duration."""
    agencies = gold.read(metrics.AGENCY_DURATION.table)
    return _top_agencies(agencies, metrics.MEAN_DURATION, _FINE_DECIMALS, size)


def urgent_vs_regular(gold: GoldSchema) -> DataFrame:
    """Return mean trip cost by urgency label. The label is null if the urgency flag is null."""
    is_urgent = F.col(c.URGENT)
    label = F.when(is_urgent, URGENCY_LABELS[True]).when(
        ~is_urgent, URGENCY_LABELS[False]
    )
    urgency_df = gold.read(metrics.URGENT_VS_REGULAR.table)
    return urgency_df.select(label.alias("label"), metrics.MEAN_SPEND)


def transport_share(gold: GoldSchema) -> DataFrame:
    """Return each transport mode's share of all trips, including trips with a null mode."""
    modes_df = gold.read(metrics.TRANSPORT_MODES.table)
    total_trips = modes_df.agg(F.sum(c.TRIP_COUNT)).scalar()
    share = F.try_divide(c.TRIP_COUNT, total_trips).alias("trip_share")
    return modes_df.select(c.MAIN_MODE, c.TRIP_COUNT, share)


def top_travelers(gold: GoldSchema, size: int = metrics.TOP_LIST_SIZE) -> DataFrame:
    """Return the top travelers by spend, omitting their CPF identifiers."""
    ranked_df = top_n(
        gold.read(metrics.TOP_TRAVELERS.table), metrics.traveler_order(), size
    )
    return _select_display_columns(
        ranked_df, name=c.NAME, total_spend=c.SPEND, trips=c.TRIP_COUNT
    )


def top_destinations(gold: GoldSchema, size: int = metrics.TOP_LIST_SIZE) -> DataFrame:
    """Return the top destinations by trip count."""
    destinations_df = gold.read(metrics.TOP_DESTINATIONS.table)
    ranked_df = top_n(destinations_df, metrics.destination_order(), size)
    return _select_display_columns(
        ranked_df,
        city=c.MAIN_CITY,
        state=c.MAIN_STATE,
        trips=c.TRIP_COUNT,
        total_spend=c.SPEND,
    )


def top_outliers(gold: GoldSchema, size: int = OUTLIERS_SHOWN) -> DataFrame:
    """Return the cost outliers with the highest z-scores relative to their agency.

    Trips with the same agency and price, rounded to cents, share one score for ranking. The top
    ``size`` trips fall within the top ``size`` such groups, so only those groups are broadcast.
    """
    outliers_df = gold.read(metrics.OUTLIERS.table).withColumns(
        {
            "price": F.struct(c.AGENCY, round_cents(F.col(c.VALUE))),
            "tie_break": F.struct(c.TRIP_ID, c.AGENCY, c.NAME, c.YEAR),
        }
    )
    order_by = [F.desc("score"), F.asc("tie_break")]
    top_prices_df = (
        outliers_df.groupBy("price")
        .agg(
            F.round(F.max(Z_SCORE), _FINE_DECIMALS).alias("score"),
            F.min("tie_break").alias("tie_break"),
        )
        .orderBy(*order_by)
        .limit(size)
        .drop("tie_break")
    )
    return _select_display_columns(
        top_n(outliers_df.join(F.broadcast(top_prices_df), "price"), order_by, size),
        trip_id=c.TRIP_ID,
        agency=c.AGENCY,
        traveler=c.NAME,
        year=c.YEAR,
        total_value=c.VALUE,
        z_score=Z_SCORE,
    )


def _select_display_columns(ranked_df: DataFrame, **columns: str) -> DataFrame:
    return ranked_df.select(
        "position", *(F.col(name).alias(alias) for alias, name in columns.items())
    )
