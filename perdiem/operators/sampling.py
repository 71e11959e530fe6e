"""Reproducible random sampling with exact sample sizes."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perdiem.operators.joins import lookup_join
from perdiem.workspace import truncate_lineage

STRATUM_SIZE = "stratum_size"

_BUCKET_BITS = 14


def stratified_sample(
    df: DataFrame, strata_cols: Sequence[str], fraction: Fraction, seed: int
) -> DataFrame:
    """Sample exactly ``ceil(fraction * n)`` of each stratum's n distinct rows; n is ``stratum_size``.

    The rows with the lowest seeded content hashes are selected, so the sample does not depend on
    the order or partitioning of the input. A histogram of the hashes identifies each stratum's
    cutoff bucket, and rows are ranked only within their own bucket.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"Sample share {fraction} is not above 0 and at most 1.")
    row_hash = F.xxhash64(F.lit(seed), *df.columns)
    hashed_df = truncate_lineage(
        df.withColumns(
            {
                "_stratum": F.struct(*strata_cols),
                "_lot": row_hash,
                "_bucket": F.shiftright(row_hash, 64 - _BUCKET_BITS),
            }
        )
    )

    stratum_window = Window.partitionBy("_stratum")
    bucket_offset = F.sum("count").over(stratum_window.orderBy("_bucket")) - F.col(
        "count"
    )
    sample_size = F.expr(
        f"({STRATUM_SIZE} * {fraction.numerator} - 1) DIV {fraction.denominator} + 1"
    )
    cutoffs = truncate_lineage(
        hashed_df.groupBy("_stratum", "_bucket")
        .count()
        .withColumn(STRATUM_SIZE, F.sum("count").over(stratum_window))
        .withColumn("_places_left", sample_size - bucket_offset)
        .filter(F.col("_places_left").between(1, F.col("count")))
        .select(
            "_stratum",
            F.col("_bucket").alias("_last_bucket"),
            "_places_left",
            STRATUM_SIZE,
        )
    )

    bucket_window = Window.partitionBy("_stratum", "_bucket").orderBy(
        "_lot", *df.columns
    )
    return (
        lookup_join(hashed_df, cutoffs, "_stratum")
        .filter("_bucket <= _last_bucket")
        .withColumn("_place", F.row_number().over(bucket_window))
        .filter("_bucket < _last_bucket OR _place <= _places_left")
        .select(*df.columns, STRATUM_SIZE)
    )
