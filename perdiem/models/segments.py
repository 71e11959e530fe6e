"""Traveller segmentation, for comparing each person with peers who have similar travel patterns."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perdiem import schema as c
from perdiem.audit.travelers import TRAVELER_KEY, filter_identifiable_travelers
from perdiem.functions.money import zero_if_null
from perdiem.operators.zscore import sample_stddev
from perdiem.session import run_concurrently
from perdiem.workspace import truncate_lineage


def build_traveler_features(trips: DataFrame) -> DataFrame:
    """Compute trip count, mean cost, mean duration and urgent share per identifiable traveller."""
    return (
        filter_identifiable_travelers(trips)
        .groupBy(*TRAVELER_KEY)
        .agg(
            F.count("*").alias(c.TRIP_COUNT),
            F.avg(c.VALUE).alias("mean_value"),
            zero_if_null(F.avg(c.DURATION)).alias("mean_days"),
            (F.count_if(c.URGENT) / F.count("*")).alias("urgent_share"),
        )
    )


def _features() -> list[Column]:
    long_tailed_cols = (c.TRIP_COUNT, "mean_value", "mean_days")
    return [
        *(F.log1p(F.greatest(name, F.lit(0))) for name in long_tailed_cols),
        F.col("urgent_share"),
    ]


def segment_travelers(
    trips: DataFrame, num_segments: int = 5, num_restarts: int = 3
) -> DataFrame:
    """Return each traveller's features and ``segment``, using k-means on standardised features.

    The run with the lowest training cost is used, since a single run may reach a poor local optimum.
    """
    features_df = truncate_lineage(build_traveler_features(trips))
    features = _features()
    feature_stats = features_df.agg(
        *(F.array(F.avg(feature), sample_stddev(feature)) for feature in features)
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return features_df.withColumn("segment", F.lit(0))

    scaled_features = [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, feature_stats)
    ]
    training_df = features_df.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_segments, seed=seed, maxIter=50, tol=0.02, predictionCol="segment"
        )
        return kmeans.fit(training_df)

    models = run_concurrently(trips.sparkSession, fit, range(num_restarts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(training_df).drop("features")
