"""Predict a trip's cost and probability of being urgent with models trained on earlier years.

Both models use only agency, job title, year, duration, destination and transport mode. They never
see the amounts or urgency flag of a trip being scored. Categories are hashed into a fixed number of
features, so no vocabulary is collected and unseen values need no special handling.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perdiem import schema as c
from perdiem.functions.money import HALF_CENT, zero_if_null
from perdiem.plans.fact import is_abroad
from perdiem.workspace import truncate_lineage

_FEATURE_COLUMNS = (
    c.AGENCY,
    c.JOB_TITLE,
    c.YEAR,
    c.DURATION,
    c.MAIN_CITY,
    c.MAIN_STATE,
    c.MAIN_MODE,
)
_NUM_FEATURES = 1024
_L2_REG_PARAM = 1e-3


def _with_features(trips: DataFrame, first_judged_year: int) -> DataFrame:
    log_days = F.when(F.col(c.DURATION) >= 0, F.log2(F.col(c.DURATION) + 1))
    duration_bucket = F.floor(2 * log_days)
    abroad = is_abroad()

    def to_category(*values: Column | str) -> Column:
        return F.struct(*values).cast("string")

    inputs = {
        "agency": to_category(c.AGENCY),
        "job_title": to_category(c.JOB_TITLE),
        "state": to_category(c.MAIN_STATE),
        "length": to_category(duration_bucket),
        "transport": to_category(c.MAIN_MODE, abroad),
        # Interaction term: the fare is a smaller share of the cost on longer trips.
        "transport_by_length": to_category(c.MAIN_MODE, abroad, F.floor(log_days)),
        "log_days": zero_if_null(log_days),
        "years_ahead": (F.col(c.YEAR) - first_judged_year).cast("double"),
    }
    hasher = FeatureHasher(
        inputCols=list(inputs), outputCol="features", numFeatures=_NUM_FEATURES
    )
    return hasher.transform(trips.withColumns(inputs))


def expected_costs(fact: DataFrame, first_judged_year: int) -> DataFrame:
    """Predict ``expected_value`` for each trip from ``first_judged_year`` onwards.

    Fits a ridge regression on log cost in a single pass. Trips without a positive cost or a valid
    duration are excluded. Predictions are null if there is no training data.
    """
    valid_df = fact.filter((F.col(c.DURATION) >= 0) & (F.col(c.VALUE) >= HALF_CENT))
    trips = truncate_lineage(valid_df.select(c.TRIP_ID, c.VALUE, *_FEATURE_COLUMNS))
    trips = _with_features(trips, first_judged_year)
    train_df = trips.filter(F.col(c.YEAR) < first_judged_year).withColumn(
        "label", F.log(c.VALUE)
    )
    scoring_df = trips.filter(F.col(c.YEAR) >= first_judged_year)

    expected = F.lit(None).cast("double")
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label is not None:
        scoring_df = (
            LinearRegression(solver="normal", regParam=_L2_REG_PARAM)
            .fit(train_df)
            .transform(scoring_df)
        )
        # Clip to the training range so a mistyped year cannot extrapolate the trend without bound.
        expected = F.exp(
            F.least(F.greatest("prediction", F.lit(min_label)), F.lit(max_label))
        )
    return scoring_df.select(
        c.TRIP_ID, c.YEAR, c.VALUE, expected.alias("expected_value")
    )


def urgency_probabilities(fact: DataFrame, first_judged_year: int) -> DataFrame:
    """Predict ``urgent_probability`` from ``first_judged_year`` onwards by logistic regression.

    An urgent trip with a low probability is anomalous. Predictions are null without training data.
    """
    trips = truncate_lineage(fact.select(c.TRIP_ID, c.URGENT, *_FEATURE_COLUMNS))
    trips = _with_features(trips, first_judged_year)
    train_df = trips.filter(
        (F.col(c.YEAR) < first_judged_year) & F.col(c.URGENT).isNotNull()
    )
    scoring_df = trips.filter(F.col(c.YEAR) >= first_judged_year)

    probability = F.lit(None).cast("double")
    if not train_df.isEmpty():
        estimator = LogisticRegression(
            family="binomial", regParam=10 * _L2_REG_PARAM, tol=1e-4
        )
        model = estimator.fit(
            train_df.withColumn("label", F.col(c.URGENT).cast("double"))
        )
        scoring_df = model.transform(scoring_df)
        probability = vector_to_array("probability")[1]
    return scoring_df.select(
        c.TRIP_ID, c.YEAR, c.URGENT, probability.alias("urgent_probability")
    )
