"""Self-contained queries that run each model on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perdiem import schema as c
from perdiem.models.anomaly import compute_anomaly_scores
from perdiem.models.expectations import expected_costs, urgency_probabilities
from perdiem.models.forecast import forecast_monthly_spend
from perdiem.models.identity import match_identities, rank_people_by_spend
from perdiem.models.segments import segment_travelers
from perdiem.plans.records import RecordReader

FIRST_JUDGED_YEAR = 2024
FORECAST_YEAR = 2026


def trip_cost_model(
    spark: SparkSession, data_dir: str, year: int = FIRST_JUDGED_YEAR
) -> DataFrame:
    """Predict the cost of each trip from ``year`` onwards, based on earlier years."""
    return expected_costs(
        RecordReader(spark, data_dir).fact(c.AGENCY, c.JOB_TITLE), year
    )


def urgent_trip_model(
    spark: SparkSession, data_dir: str, year: int = FIRST_JUDGED_YEAR
) -> DataFrame:
    """Predict the probability that each trip from ``year`` onwards is marked urgent."""
    return urgency_probabilities(
        RecordReader(spark, data_dir).fact(c.AGENCY, c.JOB_TITLE), year
    )


def traveler_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster travellers into five peer groups by travel behaviour."""
    return segment_travelers(RecordReader(spark, data_dir).trips(c.CPF, c.NAME))


def agency_spend_forecast(
    spark: SparkSession, data_dir: str, year: int = FORECAST_YEAR
) -> DataFrame:
    """Return each agency's forecast and actual monthly spend for ``year``."""
    return forecast_monthly_spend(RecordReader(spark, data_dir).trips(c.AGENCY), year)


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's anomaly score from its cost, duration, route, tickets and payments."""
    reader = RecordReader(spark, data_dir)
    return compute_anomaly_scores(
        reader.fact(c.AGENCY), reader.payments(), reader.tickets()
    )


def traveler_identity_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each recorded spelling of a traveller to a person ID."""
    return match_identities(
        RecordReader(spark, data_dir).trips(c.CPF, c.NAME, c.AGENCY)
    )


def top_people_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 people by spend after entity resolution."""
    return rank_people_by_spend(traveler_identity_matching(spark, data_dir))
