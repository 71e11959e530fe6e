"""Forecast next year's monthly spend per agency from trend and seasonality.

A single agency's monthly spend is dominated by a few expensive trips and is too noisy to model
alone. The forecast is therefore top-down: trend and seasonality are estimated across all agencies,
and the total is allocated by each agency's recency-weighted share of historical spend.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from itertools import accumulate
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perdiem import schema as c
from perdiem.functions.money import zero_if_null
from perdiem.plans.metrics import spend_by
from perdiem.workspace import truncate_lineage

MONTHS = range(1, 13)

_YEARLY_DECAY_FACTOR = 0.8
_TREND_DAMPING = 0.5


def _forecast_annual_total(totals_by_age: Mapping[int, float]) -> float:
    """Project last year's total by damped median annual growth, which is robust to outliers."""
    growth_factors = [
        total / totals_by_age[age + 1]
        for age, total in totals_by_age.items()
        if total > 0 and totals_by_age.get(age + 1, 0) > 0
    ]
    return totals_by_age.get(0, 0.0) * median(growth_factors or [1.0]) ** _TREND_DAMPING


def _lookup_by_age(values: Mapping[int, float], age: Column) -> Column:
    return F.try_element_at(
        F.map_from_arrays(F.lit([*values]), F.lit([*values.values()])), age
    )


def forecast_monthly_spend(trips: DataFrame, year: int) -> DataFrame:
    """Forecast monthly spend in ``year`` for each agency with trips in the previous year.

    ``forecast_spend`` uses only earlier years; ``actual_spend`` is included for comparison.
    """
    age = F.col("age")
    monthly_df = truncate_lineage(
        spend_by(trips.filter(F.col(c.AGENCY).isNotNull()), c.AGENCY, c.YEAR, c.MONTH)
        .withColumn("age", year - 1 - F.col(c.YEAR))
        .filter(age >= -1)
    )

    monthly_totals = (
        monthly_df.filter(age >= 0).groupBy(age, c.MONTH).sum(c.SPEND).collect()
    )
    ages = sorted({0, *(years_ago for years_ago, _, _ in monthly_totals)})
    weights = {years_ago: _YEARLY_DECAY_FACTOR**years_ago for years_ago in ages}
    annual_totals = defaultdict(float)
    seasonality = defaultdict(float)
    for years_ago, month, spend in sorted(monthly_totals):
        annual_totals[years_ago] += max(spend, 0.0)
        seasonality[month] += max(spend, 0.0) * weights[years_ago]
    scale = _forecast_annual_total(annual_totals) / (sum(seasonality.values()) or 1.0)
    forecasts = [seasonality[month] * scale for month in MONTHS]

    # Compute shares over the years since each agency's first trip to avoid underweighting new ones.
    cumulative_totals = dict(
        zip(
            ages,
            accumulate(
                annual_totals[years_ago] * weights[years_ago] for years_ago in ages
            ),
        )
    )
    agency_total = F.sum(F.col(c.SPEND) * _lookup_by_age(weights, age))
    share = F.try_divide(agency_total, _lookup_by_age(cumulative_totals, F.max(age)))
    actual = F.when(age == -1, F.struct(c.MONTH, c.SPEND))
    return (
        monthly_df.groupBy(c.AGENCY)
        .agg(
            F.greatest(share, F.lit(0.0)).alias("share"),
            F.bool_or(age == 0).alias("active"),
            F.map_from_entries(F.collect_list(actual)).alias("actual"),
        )
        .filter("active")
        .withColumn(c.MONTH, F.explode(F.lit(list(MONTHS))))
        .select(
            c.AGENCY,
            c.MONTH,
            zero_if_null(F.try_element_at("actual", c.MONTH)).alias("actual_spend"),
            (F.col("share") * F.try_element_at(F.lit(forecasts), c.MONTH)).alias(
                "forecast_spend"
            ),
        )
    )
