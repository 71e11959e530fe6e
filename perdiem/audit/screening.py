"""Anomaly screening to prioritize audit work. Findings warrant review but are not proof."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perdiem import schema as c
from perdiem.operators.joins import lookup_join
from perdiem.operators.quantiles import exact_percentiles
from perdiem.plans.fact import is_abroad
from perdiem.workspace import truncate_lineage

# Expected probability of each leading digit under Benford's law.
BENFORD_PROBABILITIES = {digit: math.log10(1 + 1 / digit) for digit in range(1, 10)}

# Smaller payments are fees and rounding adjustments, whose leading digits are uninformative.
MIN_SCREENED_AMOUNT = 10.0


def compute_benford_deviation(payments: DataFrame) -> DataFrame:
    """Measure how far the first digits of each agency's payments deviate from Benford's law.

    Fabricated amounts, or amounts kept just below a limit, overrepresent some digits. Mean absolute
    deviation suits large agencies, where chi-square (8 degrees of freedom) flags even tiny
    deviations.
    """
    first_digit = F.substring(F.col(c.PAID).cast("string"), 1, 1).cast("int")
    digit_counts = (
        payments.filter(F.col(c.PAID) >= MIN_SCREENED_AMOUNT)
        .groupBy(c.AGENCY)
        .agg(
            F.count("*").alias("payments"),
            *(
                F.count_if(first_digit == digit).alias(f"with_{digit}")
                for digit in BENFORD_PROBABILITIES
            ),
        )
    )
    payment_count = F.col("payments")
    deviations = {
        digit: F.col(f"with_{digit}") / payment_count - expected
        for digit, expected in BENFORD_PROBABILITIES.items()
    }
    max_deviation = F.greatest(
        *(
            F.struct(deviation.alias("gap"), F.lit(digit).alias("digit"))
            for digit, deviation in deviations.items()
        )
    )
    chi_square_distance = sum(
        deviation * deviation / BENFORD_PROBABILITIES[digit]
        for digit, deviation in deviations.items()
    )
    return digit_counts.select(
        c.AGENCY,
        payment_count,
        (sum(map(F.abs, deviations.values())) / len(deviations)).alias(
            "mean_abs_deviation"
        ),
        (payment_count * chi_square_distance).alias("chi_square"),
        max_deviation["digit"].alias("favored_digit"),
    )


def find_allowance_overclaims(fact_df: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Find trips whose allowance cost exceeds the expected amount by more than ``tolerance``.

    Rates depend on job title, year and whether the trip is abroad, so the peer group's median rate
    is used as a proxy for the official rate. A trip is eligible for its legs' allowances, capped at
    one per calendar day. Trips without a job title have no peer group and are excluded.
    """
    claimed_amount = F.col(c.ALLOWANCE_COST)
    allowance_count = F.col(c.LEG_ALLOWANCES)
    output_columns = (
        c.TRIP_ID,
        c.AGENCY,
        c.JOB_TITLE,
        c.YEAR,
        c.DURATION,
        c.LEG_ALLOWANCES,
    )
    eligible_trips = fact_df.filter(
        F.col(c.JOB_TITLE).isNotNull() & (F.col(c.DURATION) >= 0)
    )
    claims = truncate_lineage(
        eligible_trips.filter((claimed_amount > 0) & (allowance_count > 0)).select(
            *output_columns,
            claimed_amount,
            (claimed_amount / allowance_count).alias("daily_rate"),
            F.struct(c.JOB_TITLE, c.YEAR, is_abroad().alias("abroad")).alias("peers"),
        )
    )
    median_rates = truncate_lineage(
        exact_percentiles(
            claims, ["peers"], "daily_rate", {"usual_rate": 0.5}, in_cents=False
        )
    )
    expected_amount = F.least(allowance_count, F.col(c.DURATION) + 1) * F.col(
        "usual_rate"
    )
    return (
        lookup_join(claims, median_rates, "peers", repeats=True)
        .filter(claimed_amount > (1 + tolerance) * expected_amount)
        .select(
            *output_columns,
            claimed_amount,
            "daily_rate",
            "usual_rate",
            (claimed_amount - expected_amount).alias("excess"),
        )
    )
