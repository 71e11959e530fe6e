"""Tests for global key counts across blocks, for each aggregation tree shape as a corpus grows."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest

from perdiem.llm import arrays, blocks
from perdiem.workspace import ScratchDirectory
from tests.support import make_dataframe, max_shuffle_write_rows, tuples


def count_text_occurrences(spark, texts: list[str]):
    """Return each text with its global occurrence count, using the whole text as the key."""

    def hash_texts(batch: pa.RecordBatch):
        data, offsets = arrays.flatten_bytes(batch["text"])
        return arrays.hash_spans(data, offsets[:-1], offsets[1:])

    def add_counts(_, batch: pa.RecordBatch, lookup: blocks.CountLookup) -> pa.Table:
        return pa.table(
            {"text": batch["text"], "copies": lookup(hash_texts(batch)).astype(int)}
        )

    df = make_dataframe(spark, "text string", [(text,) for text in texts]).repartition(
        3
    )
    stored_blocks = blocks.store_blocks(df, ScratchDirectory(spark), block_bytes=2_000)
    return blocks.map_with_global_counts(
        stored_blocks, hash_texts, 1 / 5, add_counts, "text string, copies long"
    )


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(0)
    return [
        "often" if n % 3 == 0 else f"{rng.randrange(40_000):05d}" for n in range(45_000)
    ]


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {"_BLOCKS_PER_SUM": 7},
        {"BLOCK_BYTES": 2_000, "_KEYS_PER_BUCKET": 256},
        {"_KEYS_PER_ROW": 1 << 18, "_BLOCKS_PER_SUM": 7},
    ],
)
def test_counts_are_independent_of_aggregation_tree_shape(
    spark, monkeypatch, texts, limits
):
    for name, value in limits.items():
        monkeypatch.setattr(blocks, name, value)
    counts = Counter(texts)
    assert tuples(count_text_occurrences(spark, texts)) == sorted(
        (text, counts[text]) for text in texts
    )


def test_keys_are_shuffled_in_batches_when_bucket_count_is_high(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 2_000)
    monkeypatch.setattr(blocks, "_KEYS_PER_BUCKET", 256)
    texts = [f"{n:05d}" for n in range(80_000)]
    assert (
        max_shuffle_write_rows(spark, count_text_occurrences(spark, texts).collect)
        < len(texts) / 5
    )


def test_empty_input_returns_no_counts(spark):
    assert count_text_occurrences(spark, []).collect() == []
