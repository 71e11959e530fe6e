"""Per-group z-scores and outlier detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perdiem.operators.joins import lookup_join
from perdiem.workspace import truncate_lineage

Z_SCORE = "z_score"
PASS_NO = "pass_no"

# Relative tolerance within which differences are treated as floating-point error.
_EQUALITY_TOLERANCE = 1e-12


def sample_stddev(value: Column | str) -> Column:
    """Return the sample standard deviation: null for one row, exactly 0 for equal values.

    Merging partial aggregates can introduce rounding error even when all values are equal. The
    resulting near-zero standard deviation would make normal rows look like outliers.
    """
    magnitude = F.greatest(F.max(value), -F.min(value), F.lit(1.0))
    has_variance = F.max(value) - F.min(value) > _EQUALITY_TOLERANCE * magnitude
    return F.when(has_variance, F.stddev_samp(value)).when(F.count(value) > 1, 0.0)


def _mean_and_stddev(value_col: str) -> Column:
    return F.struct(
        F.avg(value_col).alias("mean"), sample_stddev(value_col).alias("stddev")
    )


def _z_score(value: Column, stats: Column) -> Column:
    return F.try_divide(value - stats["mean"], stats["stddev"])


def compute_group_stats(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return the mean and standard deviation for each non-null key, as a ``norm`` struct."""
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(_mean_and_stddev(value_col).alias("norm"))
    )


def filter_by_z_score(
    df: DataFrame,
    stats_df: DataFrame,
    key: str,
    value_col: str,
    threshold: float,
    key_census: DataFrame | None = None,
) -> DataFrame:
    """Add ``z_score`` and return the rows where its absolute value exceeds ``threshold``.

    Groups with no statistics or zero variance have null scores and produce no outliers.
    ``stats_df`` should be materialized. ``df`` may be a streaming DataFrame if ``key_census`` is a
    static table with a similar key distribution.
    """
    z_score = _z_score(F.col(value_col), F.col("norm")).alias(Z_SCORE)
    joined_df = lookup_join(df, stats_df, key, key_census=key_census, repeats=True)
    scored_df = joined_df.select(*df.columns, z_score)
    return scored_df.filter(F.abs(Z_SCORE) > threshold)


def find_zscore_outliers(
    df: DataFrame, key: str, value_col: str, threshold: float
) -> DataFrame:
    """Return the z-score outliers within each group. ``df`` should be materialized."""
    return filter_by_z_score(
        df,
        truncate_lineage(compute_group_stats(df, key, value_col)),
        key,
        value_col,
        threshold,
    )


def find_zscore_outliers_iteratively(
    df: DataFrame, key: str, value_col: str, threshold: float, max_passes: int
) -> DataFrame:
    """Repeat the z-score test, excluding outliers from earlier passes; ``pass_no`` is 1-based.

    Each pass scans the materialized ``df`` without shuffling or rewriting it, and only adds one
    set of statistics per group. A row is excluded after the first pass that flags it.
    """

    def get_first_violation(value: Column, num_passes: int) -> Column:
        z_scores = {
            n: _z_score(value, F.col(f"norm_{n}")) for n in range(1, num_passes + 1)
        }
        return F.coalesce(
            *(
                F.when(
                    F.abs(z) > threshold,
                    F.struct(F.lit(n).alias(PASS_NO), z.alias(Z_SCORE)),
                )
                for n, z in z_scores.items()
            )
        )

    if max_passes < 1:
        raise ValueError("max_passes must be at least 1.")
    inliers_df = df.filter(F.col(key).isNotNull())
    for pass_no in range(1, max_passes + 1):
        stats_df = truncate_lineage(
            inliers_df.groupBy(key, *(f"norm_{n}" for n in range(1, pass_no))).agg(
                _mean_and_stddev(value_col).alias(f"norm_{pass_no}"),
                F.min(value_col).alias("_least"),
                F.max(value_col).alias("_greatest"),
            )
        )
        scored_df = lookup_join(df, stats_df, key, repeats=True)
        scored_df = scored_df.withColumn(
            "_break", get_first_violation(F.col(value_col), pass_no)
        )
        min_max_violations = (
            get_first_violation(F.col(bound), pass_no)
            for bound in ("_least", "_greatest")
        )
        if (
            pass_no == max_passes
            or stats_df.filter(F.coalesce(*min_max_violations).isNotNull()).isEmpty()
        ):
            break
        inliers_df = scored_df.filter(F.col("_break").isNull())
    return scored_df.filter(F.col("_break").isNotNull()).select(*df.columns, "_break.*")
