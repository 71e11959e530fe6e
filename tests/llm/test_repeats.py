"""Tests for duplicate substring removal against a brute-force count of every window."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from functools import partial

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from perdiem.llm import arrays, blocks, queries, repeats, suffixes
from tests.llm.support import (
    make_documents,
    apply_random_edits,
    in_order,
    edge_case_rows,
    generate_text,
    remove_repeated_spans,
)
from tests.support import tuples

TEXTS = st.lists(
    st.lists(st.sampled_from(["a", "b", "\0", "abaab" * 4, "a" * 9])).map("".join)
)


def sliding_windows(texts: list[str], length: int) -> dict[int, str]:
    starts = arrays.sizes_to_offsets([len(text) for text in texts])
    return {
        start + pos: text[pos : pos + length]
        for start, text in zip(starts, texts)
        for pos in range(len(text) - length + 1)
    }


@settings(deadline=None, max_examples=300)
@given(TEXTS, st.integers(1, 40))
def test_marked_duplicate_windows_match_brute_force(texts, length):
    is_duplicate = suffixes.mark_duplicate_windows(
        *arrays.flatten_bytes(pa.array(texts, pa.string())), length
    )
    windows = sliding_windows(texts, length)
    counts = Counter(windows.values())
    assert is_duplicate.nonzero()[0].tolist() == [
        pos for pos in windows if counts[windows[pos]] > 1
    ]


@settings(deadline=None, max_examples=300)
@given(TEXTS, st.integers(1, 30), st.integers(1, 30))
def test_equal_windows_share_an_anchor_counted_at_least_twice(texts, a, b):
    ngram_size, length = sorted((a, b))
    data, offsets = arrays.flatten_bytes(pa.array(texts, pa.string()))
    anchors, starts, ends, periodic = suffixes.group_windows_by_anchor(
        data, offsets, length, ngram_size
    )
    window_anchors = [
        (pos, anchor)
        for anchor, start, end in zip(anchors, starts, ends)
        for pos in range(start, end - length + 1)
    ]
    windows = sliding_windows(texts, length)
    anchor_counts = Counter([*anchors, *periodic])
    seen = {}
    assert [pos for pos, _ in window_anchors] == list(windows)
    for pos, anchor in window_anchors:
        if windows[pos] in seen:
            assert seen[windows[pos]] == anchor and anchor_counts[anchor] > 1
        seen[windows[pos]] = anchor


@pytest.mark.parametrize(
    ("length", "bucket_pieces"), [(200, 4_096), (200, 3), (30, 2), (1, 2)]
)
def test_removes_exactly_the_duplicated_bytes(spark, length, bucket_pieces):
    rng = random.Random(length)
    line = generate_text(rng, 20)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 8_000)
    texts = [
        *(
            f"{generate_text(rng, 40)} {line} {generate_text(rng, 40)}"
            for _ in range(30)
        ),
        *(
            f"{generate_text(rng, rng.randrange(9))} {passage} {generate_text(rng, 30)}"
            for _ in range(30)
        ),
        *(
            long_text,
            apply_random_edits(rng, long_text, 150),
            long_text[:length],
            long_text[900 : 899 + length],
        ),
        *("é" * (length // 2 + 1), "y" * length, "z" * (length + 1)),
    ]
    rows = [
        *edge_case_rows(),
        *enumerate(texts, start=100),
        (99, passage[::-1]),
        (99, passage[::-1]),
    ]
    expected = remove_repeated_spans([text for _, text in rows], length)

    result = repeats.remove_duplicate_substrings(
        make_documents(spark, rows), length, bucket_pieces
    )
    assert tuples(result) == in_order(
        (doc_id, len((text or "").encode()), *dedup_result)
        for (doc_id, text), dedup_result in zip(rows, expected)
    )


def test_passage_repeated_in_every_block_is_split_across_buckets(
    spark, at_scale, monkeypatch
):
    original_in_buckets = repeats._in_buckets
    max_bucket_sizes = []

    def record_max_bucket_size(pieces):
        bucketed = original_in_buckets(pieces)
        max_bucket_sizes.append(
            max(tuples(bucketed.groupBy("anchor").count(), "count"))
        )
        return bucketed

    monkeypatch.setattr(repeats, "_in_buckets", record_max_bucket_size)
    monkeypatch.setattr(
        blocks, "store_blocks", partial(blocks.store_blocks, block_bytes=1)
    )
    passage = generate_text(random.Random(0), 60)
    texts = [passage] * 300 + [
        f"{passage} twice",
        f"{passage} twice",
        f"{passage}, once",
    ]
    result = repeats.remove_duplicate_substrings(
        make_documents(spark, enumerate(texts)), bucket_pieces=10
    )
    assert [row[1:] for row in tuples(result.drop("n_bytes"))] == remove_repeated_spans(
        texts, 200
    )
    assert max(max_bucket_sizes) < (100,)


def test_matches_do_not_cross_document_boundaries(spark):
    text = generate_text(random.Random(0), 100)[:300]
    docs = make_documents(spark, enumerate([text[:150], text[150:], text])).orderBy(
        "doc_id"
    )
    assert (
        tuples(repeats.remove_duplicate_substrings(docs.coalesce(1)), "spans")
        == [([],)] * 3
    )


def test_sample_corpus_dedup_matches_brute_force(spark, sample_dir, sample):
    sizes = sample.text.str.encode("utf-8").map(len)
    dedup_results = remove_repeated_spans(sample.text, 200)
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, (spans, remaining) in zip(sample.index, sizes, dedup_results)
    ]
    assert tuples(queries.repeated_passages(spark, sample_dir)) == expected


def test_empty_input_returns_no_rows(spark):
    assert (
        repeats.remove_duplicate_substrings(make_documents(spark, [])).collect() == []
    )
