"""Applying a Bloom filter before a shuffle loses no rows, even when the filter is saturated."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from perdiem.operators.dedup import deduplicate, deduplicate_stored
from perdiem.operators.joins import BROADCAST_BYTES_SETTING
from perdiem.operators.sieve import BloomFilter
from perdiem.workspace import ScratchDirectory
from tests.support import make_dataframe, tuples


@pytest.mark.parametrize(
    ("limit", "most_caught"), [(-1, 5000), (4096, 200), (1 << 26, 100)]
)
def test_bloom_filter_has_no_false_negatives(spark, configure, limit, most_caught):
    configure({BROADCAST_BYTES_SETTING: limit})
    df = spark.range(5000).withColumn("key", F.nullif("id", F.lit(0)).cast("string"))
    with ScratchDirectory(spark) as scratch:
        matched, unmatched = map(
            tuples, BloomFilter(scratch, df.filter("id < 100"), ["key"]).split(df)
        )
    assert sorted(matched + unmatched) == tuples(df)
    assert matched[:100] == tuples(df.filter("id < 100"))
    assert len(matched) <= most_caught


@pytest.mark.parametrize("limit", [-1, 1 << 26])
def test_bloom_filter_deduplication_matches_plain_deduplication(
    spark, configure, limit
):
    configure({BROADCAST_BYTES_SETTING: limit})
    rows = [
        (None, None, 3),
        (None, None, 2),
        ("", None, 4),
        ("a", 0.0, 2),
        ("a", -0.0, 1),
    ]
    rows += [(str(n % 900), 1.0, -n) for n in range(1000)]
    df = make_dataframe(spark, "text string, amount double, load int", rows)
    with ScratchDirectory(spark) as scratch:
        deduplicated = tuples(deduplicate_stored(df, ["load"], scratch))
    assert len(deduplicated) == 903 and deduplicated == tuples(
        deduplicate(df, ["load"])
    )
