"""Incremental refresh of spend by agency and year, recomputing only the years a load changes."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perdiem import schema as c
from perdiem.operators.dedup import find_new_records
from perdiem.plans.fact import with_measures
from perdiem.plans.metrics import SPEND_BY_AGENCY_YEAR
from perdiem.plans.silver import clean, cast_columns
from perdiem.sources.layer import Layer
from perdiem.workspace import truncate_lineage

TRIPS_BY_YEAR_TABLE = "viagem_por_ano"

_SPEND_SCHEMA = (
    f"{c.AGENCY} string, {c.YEAR} int, {c.SPEND} double, {c.TRIP_COUNT} bigint"
)


def in_years(years: Collection[int | None]) -> Column:
    """Return a null-safe predicate that checks whether a row's start year is in ``years``."""
    year = F.col(c.YEAR)
    return F.when(year.isNull(), None in years).otherwise(
        year.isin(set(years) - {None})
    )


def _collect_start_years(trips_df: DataFrame) -> set[int | None]:
    """Collect the distinct start years to the driver. Four-digit years keep the result small."""
    return {year for (year,) in trips_df.select(F.year(c.START)).distinct().collect()}


def refresh_changed_years(raw_df: DataFrame, target: Layer) -> set[int | None]:
    """Append a raw load's new trips, recompute spend for their start years and return those years.

    Late-arriving trips refresh past years; duplicates refresh nothing. Trips are written last and
    count as new until then, so a partially failed run can be recovered by rerunning it.
    """
    incoming_df = with_measures(clean(raw_df, c.TRIPS))
    existing_df = target.read_like(TRIPS_BY_YEAR_TABLE, incoming_df)
    existing_df = existing_df.withColumn(c.YEAR, F.col(c.YEAR).cast("int"))

    candidates_df = existing_df.filter(
        in_years(_collect_start_years(cast_columns(raw_df, c.TRIPS)))
    )
    new_df = truncate_lineage(
        find_new_records(incoming_df, candidates_df, ignore=c.LINEAGE_COLUMNS)
    )
    changed_years = _collect_start_years(new_df)

    trips_df = existing_df.filter(in_years(changed_years)).unionByName(
        new_df, allowMissingColumns=True
    )
    spend_df = SPEND_BY_AGENCY_YEAR.compute(trips_df)
    target.overwrite_touched(SPEND_BY_AGENCY_YEAR.table, spend_df, [c.YEAR])
    target.append(TRIPS_BY_YEAR_TABLE, new_df, [c.YEAR])
    return changed_years


def read_yearly_spend(target: Layer) -> DataFrame:
    """Return the stored spend by agency and year."""
    spend_df = target.read(SPEND_BY_AGENCY_YEAR.table, _SPEND_SCHEMA)
    return spend_df.select(c.AGENCY, c.YEAR, c.SPEND, c.TRIP_COUNT)
