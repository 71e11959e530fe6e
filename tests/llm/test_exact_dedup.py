"""Tests for exact deduplication and the Misra-Gries summaries that detect frequent digests."""

from __future__ import annotations

import random
from collections import Counter

import duckdb
import pytest

from perdiem.llm import exact_dedup, queries
from tests.llm.support import make_documents, in_order, edge_case_rows
from tests.support import assert_same_rows, get_executed_plan, make_dataframe, tuples


def find_duplicate_groups_with_sql(documents):
    with duckdb.connect() as connection:
        connection.register("documents", documents)
        return connection.sql(exact_dedup.DUPLICATE_GROUPS_SQL).to_arrow_table()


def test_sample_corpus_groups_match_reference_sql(spark, sample_dir, sample):
    assert_same_rows(
        queries.exact_copy_groups(spark, sample_dir),
        find_duplicate_groups_with_sql(sample.reset_index()),
    )


@pytest.mark.parametrize("counters", [1, 5, 4_096])
def test_groups_are_independent_of_hot_key_detection(spark, at_scale, counters):
    texts = ["Hot", "hOT"] * 40 + [
        "É",
        "é",
        "Éa",
        "ÉA",
        "K",
        "K",
        "warm",
        "WARM",
        "warm ",
    ]
    docs = make_documents(
        spark, [*edge_case_rows(), *enumerate(texts, start=100), (None, "hot")]
    )
    groups = exact_dedup.find_duplicate_groups(docs, counters)
    assert_same_rows(
        groups, find_duplicate_groups_with_sql(docs.select("doc_id", "text").toArrow())
    )
    assert "Python" not in get_executed_plan(groups)


@pytest.mark.parametrize("counters", [2, 4_096])
def test_dedup_keeps_one_row_per_text_and_preserves_schema(spark, counters):
    expected_rows = [
        (900, "HOT"),
        (3, ""),
        (5, "twice"),
        (None, "no id"),
        (7, "a"),
        (7, "b"),
    ]
    duplicate_rows = [
        *((n, "hot") for n in range(100, 160)),
        (None, "hot"),
        (2, None),
        *expected_rows[::2],
    ]
    docs = make_documents(spark, [*duplicate_rows, (None, "no id"), *expected_rows])
    deduplicated = exact_dedup.drop_exact_duplicates(docs, counters)
    assert deduplicated.dtypes == docs.dtypes
    assert tuples(deduplicated, "doc_id", "text") == in_order(expected_rows)


def test_merged_summaries_satisfy_misra_gries_error_bound(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_SUMMARIES_PER_MERGE", 3)
    rng, counters = random.Random(0), 12
    keys = [int(rng.paretovariate(0.6)) for _ in range(5_000)]
    df = make_dataframe(spark, "key long", [(key,) for key in keys]).repartition(10)
    estimated_counts = dict(tuples(exact_dedup.misra_gries(df, "key", counters)))
    assert 1 in estimated_counts and len(estimated_counts) <= counters
    for key, count in Counter(keys).items():
        assert (
            count - len(keys) / (counters + 1) <= estimated_counts.get(key, 0) <= count
        )


def test_empty_input_returns_no_duplicate_groups(spark):
    assert exact_dedup.find_duplicate_groups(make_documents(spark, [])).collect() == []
