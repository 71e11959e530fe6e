"""The twelve metrics computed from the trip fact table.

Null keys form their own group, and strings are compared without normalization. Persisted tables
are unordered, so the functions do not guarantee row order; :data:`METRICS` defines the sort order
to apply when reading each table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perdiem import schema as c
from perdiem.functions.money import round_cents
from perdiem.operators.zscore import Z_SCORE, find_zscore_outliers

# Label for the overall row in the per-agency averages.
ALL_AGENCIES = "TODOS OS ÓRGÃOS"
TOP_LIST_SIZE = 100
Z_THRESHOLD = 3.0
OUTLIER_COLUMNS = (c.TRIP_ID, c.AGENCY, c.NAME, c.YEAR, c.VALUE)

MEAN_SPEND = "gasto_medio"
MEAN_COST = "custo_medio"
MEAN_DURATION = "duracao_media_dias"
PER_CAPITA = "gasto_per_capita"

# Grouping keys for the two fact summaries. Cardinality is low enough for each to fit in one task.
BY_AGENCY_AND_YEAR = (c.AGENCY, c.YEAR)
BY_TRIP_TYPE = (c.MONTH, c.URGENT, c.MAIN_MODE)


def summarize(fact: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pre-aggregate the fact table by ``keys``.

    Metrics that group by a subset of ``keys`` accept the result in place of the fact table.
    """
    measures = (c.VALUE, c.DURATION)
    return fact.groupBy(*keys).agg(
        *(F.sum(measure).alias(measure) for measure in measures),
        *(F.count(measure).alias(f"{measure}_count") for measure in measures),
    )


def _count_trips_with_measure(fact: DataFrame, measure: str) -> Column:
    count_col = f"{measure}_count"
    return F.sum(count_col) if count_col in fact.columns else F.count(measure)


def spend_by(fact: DataFrame, *keys: str, mean_as: str | None = None) -> DataFrame:
    """Return total spend and trip count per group, optionally with the mean cost per trip."""
    measures = [
        F.sum(c.VALUE).alias(c.SPEND),
        _count_trips_with_measure(fact, c.VALUE).alias(c.TRIP_COUNT),
    ]
    totals_df = fact.groupBy(*keys).agg(*measures)
    return (
        totals_df.withColumn(mean_as, F.try_divide(c.SPEND, c.TRIP_COUNT))
        if mean_as
        else totals_df
    )


def traveler_order() -> list[Column]:
    """Return sort keys that rank travelers by spend.

    Spend is rounded to cents so that floating-point error cannot break ties.
    """
    return [round_cents(F.col(c.SPEND)).desc(), F.asc(c.CPF), F.asc(c.NAME)]


def destination_order() -> list[Column]:
    """Return sort keys that rank destinations by trip count."""
    return [F.desc(c.TRIP_COUNT), F.asc(c.MAIN_CITY), F.asc(c.MAIN_STATE)]


def spend_by_agency_year(fact: DataFrame) -> DataFrame:
    """Return spend and trip count per agency and start year."""
    return spend_by(fact, c.AGENCY, c.YEAR)


def yearly_trend(fact: DataFrame) -> DataFrame:
    """Return spend, trip count and mean cost per start year."""
    return spend_by(fact, c.YEAR, mean_as="gasto_medio_por_viagem")


def agency_ranking(fact: DataFrame) -> DataFrame:
    """Return spend and trip count per agency across all years."""
    return spend_by(fact, c.AGENCY)


def average_trip_cost(fact: DataFrame) -> DataFrame:
    """Return mean trip cost per agency, plus an overall row even if the input is empty."""
    agencies_df = agency_ranking(fact)
    grand_total_df = agencies_df.agg(
        F.lit(ALL_AGENCIES), F.sum(c.SPEND), F.sum(c.TRIP_COUNT)
    )
    mean_cost = F.try_divide(c.SPEND, c.TRIP_COUNT).alias(MEAN_COST)
    return agencies_df.union(grand_total_df).select(c.AGENCY, mean_cost)


def top_travelers(fact: DataFrame, size: int = TOP_LIST_SIZE) -> DataFrame:
    """Return the travelers with the highest spend, identified by masked CPF and name."""
    return spend_by(fact, c.CPF, c.NAME).orderBy(*traveler_order()).limit(size)


def urgent_vs_regular(fact: DataFrame) -> DataFrame:
    """Return mean cost and trip count by urgency flag: urgent, regular or null."""
    return spend_by(fact, c.URGENT, mean_as=MEAN_SPEND).select(
        c.URGENT, MEAN_SPEND, c.TRIP_COUNT
    )


def monthly_seasonality(fact: DataFrame) -> DataFrame:
    """Return spend and trip count per start month across all years."""
    return spend_by(fact, c.MONTH)


def transport_modes(fact: DataFrame) -> DataFrame:
    """Return spend, trip count and mean cost per transport mode of the principal leg."""
    return spend_by(fact, c.MAIN_MODE, mean_as=MEAN_SPEND)


def top_destinations(fact: DataFrame, size: int = TOP_LIST_SIZE) -> DataFrame:
    """Return the most visited principal destinations; trips without legs rank as a null group."""
    destination_cols = (c.MAIN_CITY, c.MAIN_STATE)
    destinations_df = spend_by(fact, *destination_cols).select(
        *destination_cols, c.TRIP_COUNT, c.SPEND
    )
    return destinations_df.orderBy(*destination_order()).limit(size)


def agency_duration(fact: DataFrame) -> DataFrame:
    """Return each agency's mean trip duration, ignoring undated trips, and its total trip count."""
    return fact.groupBy(c.AGENCY).agg(
        F.try_divide(
            F.sum(c.DURATION), _count_trips_with_measure(fact, c.DURATION)
        ).alias(MEAN_DURATION),
        _count_trips_with_measure(fact, c.VALUE).alias(c.TRIP_COUNT),
    )


def spend_per_traveler(fact: DataFrame) -> DataFrame:
    """Return each agency's spend per distinct traveler CPF, or null if all its CPFs are null."""
    return (
        spend_by(fact, c.AGENCY, c.CPF)
        .groupBy(c.AGENCY)
        .agg(F.sum(c.SPEND).alias(c.SPEND), F.count(c.CPF).alias(c.TRAVELER_COUNT))
        .withColumn(PER_CAPITA, F.try_divide(c.SPEND, c.TRAVELER_COUNT))
    )


def zscore_outliers(fact: DataFrame, threshold: float = Z_THRESHOLD) -> DataFrame:
    """Return trip cost outliers, scored per agency because typical costs vary between agencies."""
    return find_zscore_outliers(
        fact.select(*OUTLIER_COLUMNS), c.AGENCY, c.VALUE, threshold
    )


@dataclass(frozen=True)
class SortOrder:
    """A table's sort order, with ``measure`` as the primary column. Call it for the sort keys."""

    measure: str
    keys: Callable[[], list[Column]]

    def __call__(self) -> list[Column]:
        return self.keys()


@dataclass(frozen=True)
class Metric:
    """A Gold metric definition: table name, compute function and sort order to apply on read.

    ``compute`` takes the fact table or, if ``summary_keys`` is set, its summary by those keys.
    """

    table: str
    compute: Callable[[DataFrame], DataFrame]
    order: SortOrder | None = None
    summary_keys: tuple[str, ...] = ()

    def in_order(self, df: DataFrame) -> DataFrame:
        return df.orderBy(*self.order()) if self.order else df


def _ascending(column: str) -> SortOrder:
    return SortOrder(column, lambda: [F.asc(column)])


def _descending(column: str) -> SortOrder:
    return SortOrder(column, lambda: [F.desc(column)])


SPEND_BY_AGENCY_YEAR = Metric(
    "gasto_por_orgao_ano", spend_by_agency_year, None, BY_AGENCY_AND_YEAR
)
YEARLY_TREND = Metric(
    "evolucao_anual", yearly_trend, _ascending(c.YEAR), BY_AGENCY_AND_YEAR
)
AGENCY_RANKING = Metric(
    "ranking_orgaos", agency_ranking, _descending(c.SPEND), BY_AGENCY_AND_YEAR
)
AVERAGE_TRIP_COST = Metric(
    "custo_medio_por_viagem",
    average_trip_cost,
    _descending(MEAN_COST),
    BY_AGENCY_AND_YEAR,
)
TOP_TRAVELERS = Metric(
    "top_viajantes", top_travelers, SortOrder(c.SPEND, traveler_order)
)
URGENT_VS_REGULAR = Metric("urgente_vs_normal", urgent_vs_regular, None, BY_TRIP_TYPE)
MONTHLY_SEASONALITY = Metric(
    "sazonalidade_mensal", monthly_seasonality, _ascending(c.MONTH), BY_TRIP_TYPE
)
TRANSPORT_MODES = Metric(
    "meio_transporte", transport_modes, _descending(c.SPEND), BY_TRIP_TYPE
)
AGENCY_DURATION = Metric(
    "duracao_media_por_orgao",
    agency_duration,
    _descending(MEAN_DURATION),
    BY_AGENCY_AND_YEAR,
)
TOP_DESTINATIONS = Metric(
    "top_destinos", top_destinations, SortOrder(c.TRIP_COUNT, destination_order)
)
SPEND_PER_TRAVELER = Metric(
    "gasto_per_capita_orgao", spend_per_traveler, _descending(PER_CAPITA)
)
OUTLIERS = Metric("outliers", zscore_outliers, _descending(Z_SCORE))

METRICS = (
    SPEND_BY_AGENCY_YEAR,
    YEARLY_TREND,
    AGENCY_RANKING,
    AVERAGE_TRIP_COST,
    TOP_TRAVELERS,
    URGENT_VS_REGULAR,
    MONTHLY_SEASONALITY,
    TRANSPORT_MODES,
    AGENCY_DURATION,
    TOP_DESTINATIONS,
    SPEND_PER_TRAVELER,
    OUTLIERS,
)
