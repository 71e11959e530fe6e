"""Per-agency trip cost statistics, outlier detection and audit sampling."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perdiem import schema as c
from perdiem.functions.money import round_cents
from perdiem.operators.joins import lookup_join
from perdiem.operators.quantiles import exact_percentiles
from perdiem.operators.sampling import STRATUM_SIZE, stratified_sample
from perdiem.operators.zscore import (
    PASS_NO,
    find_zscore_outliers_iteratively,
    sample_stddev,
)
from perdiem.plans.metrics import OUTLIER_COLUMNS, Z_THRESHOLD
from perdiem.workspace import truncate_lineage

PROFILE_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def compute_spend_profile(trips: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation and exact percentiles of each agency's trip costs."""
    costs = truncate_lineage(trips.select(F.struct(c.AGENCY).alias("agency"), c.VALUE))
    stats = costs.groupBy("agency").agg(
        F.count("*").alias(c.TRIP_COUNT),
        F.avg(c.VALUE).alias("mean_value"),
        sample_stddev(c.VALUE).alias("stddev_value"),
    )
    profile = stats.join(
        exact_percentiles(costs, ["agency"], c.VALUE, PROFILE_PERCENTILES), "agency"
    )
    return profile.select("agency.*", *profile.columns[1:])


def find_outliers_above_p99(trips: DataFrame, stored: bool = False) -> DataFrame:
    """Find trips whose cost, rounded to cents, exceeds their agency's 99th percentile.

    Unlike a standard deviation, this threshold is not inflated by the long tail itself. ``trips``
    is read twice, so the required columns are materialized first unless it is already ``stored``.
    """
    costs = trips.filter(F.col(c.AGENCY).isNotNull()).select(*OUTLIER_COLUMNS)
    costs = costs.withColumn(c.VALUE, round_cents(F.col(c.VALUE)))
    costs = costs if stored else truncate_lineage(costs)
    thresholds = exact_percentiles(costs, [c.AGENCY], c.VALUE, {"agency_p99": 0.99})
    return (
        lookup_join(costs, truncate_lineage(thresholds), c.AGENCY, repeats=True)
        .filter(F.col(c.VALUE) > F.col("agency_p99"))
        .select(*OUTLIER_COLUMNS, "agency_p99")
    )


def find_iterative_zscore_outliers(
    trips: DataFrame, threshold: float = Z_THRESHOLD, max_passes: int = 5
) -> DataFrame:
    """Run the per-agency z-score test iteratively to find outliers masked by more extreme ones."""
    costs = trips.filter(F.col(c.AGENCY).isNotNull()).select(
        c.TRIP_ID, c.AGENCY, c.VALUE
    )
    outliers = find_zscore_outliers_iteratively(
        truncate_lineage(costs), c.AGENCY, c.VALUE, threshold, max_passes
    )
    return outliers.withColumnRenamed(PASS_NO, "round_no")


def draw_audit_sample(
    trips: DataFrame, fraction: Fraction = Fraction(1, 100), seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample stratified by agency, with at least one trip per agency."""
    return stratified_sample(
        trips.drop(*c.LINEAGE_COLUMNS), [c.AGENCY], fraction, seed
    ).select(
        c.TRIP_ID, c.AGENCY, c.YEAR, c.VALUE, F.col(STRATUM_SIZE).alias("agency_trips")
    )
