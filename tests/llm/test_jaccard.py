"""Tests for the n-gram Jaccard join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from perdiem.llm import blocks, jaccard, queries, shingles
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    in_order,
    label_components,
    generate_text,
    shingle_set,
    find_similar_pairs,
)
from tests.support import tuples


@pytest.fixture(scope="module")
def families() -> list[str | None]:
    """Build clusters of edited texts from a small vocabulary, so many pairs are near the threshold."""
    rng = random.Random(1)
    texts = list(EDGE_CASE_TEXTS)
    for size in (1, 3, 8, 20, 20, 45, 45, 120):
        variants = [generate_text(rng, size, vocabulary=30)]
        for _ in range(25):
            variants.append(
                apply_random_edits(
                    rng, rng.choice(variants[-3:]), rng.randint(0, 1 + size // 20)
                )
            )
        texts += [*variants, variants[0].upper(), variants[1].replace(" ", " \n")]
    rng.shuffle(texts)
    return texts


@settings(deadline=None)
@given(st.lists(st.text("aAbé \n\x0b\x1c", max_size=14), max_size=5), st.integers(1, 4))
def test_hashed_shingle_sets_preserve_sizes_and_overlaps(texts, shingle_size):
    hashes, offsets = shingles.build_shingle_sets(
        pa.array(texts, pa.string()), shingle_size
    )
    hashed = [
        set(hashes[start:end].tolist()) for start, end in zip(offsets, offsets[1:])
    ]
    expected = [shingle_set(text, shingle_size) for text in texts]
    assert len(hashes) == sum(map(len, expected))
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in expected for b in expected
    ]


def test_join_finds_each_similar_pair_of_distinct_sets_once(spark, at_scale, families):
    sets = [shingle_set(text, 2) for text in families]
    class_ids = [
        sets.index(doc_shingles) if doc_shingles else i
        for i, doc_shingles in enumerate(sets)
    ]
    expected = [
        (a, b, pytest.approx(similarity))
        for (a, b), similarity in find_similar_pairs(sets, "0.7").items()
        if class_ids[a] == a and class_ids[b] == b
    ]
    config = jaccard.SimilarityConfig(words=2, jaccard=0.7, tile=4)
    members, edges = jaccard.jaccard_similarity_join(
        make_documents(spark, enumerate(families)), config
    )
    assert tuples(members) == list(enumerate(class_ids))
    assert tuples(edges) == expected
    assert any(similarity == 0.7 for _, _, similarity in expected)


def test_groups_are_connected_components(spark, families):
    sets = [shingle_set(text, 3) for text in families]
    labels = label_components(len(sets), find_similar_pairs(sets, "0.8"))
    config = jaccard.SimilarityConfig(words=3, jaccard=0.8, tile=4)
    groups = jaccard.find_near_duplicate_groups(
        make_documents(spark, enumerate(families)), config
    )
    assert tuples(groups) == [
        (i, len(sets[i]), label, labels.count(label)) for i, label in enumerate(labels)
    ]


def test_sample_corpus_groups_match_brute_force(spark, sample_dir, sample):
    sets = [shingle_set(text, 4) for text in sample.text]
    labels = label_components(len(sets), find_similar_pairs(sets, "0.85"))
    groups = queries.near_duplicate_components(spark, sample_dir).drop("component_size")
    assert tuples(groups) == list(
        zip(sample.index, map(len, sets), sample.index[labels])
    )
    assert len(set(labels)) < sample.text.nunique()


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    original = generate_text(random.Random(2), 200)
    verified_pairs = []
    verify = jaccard._PrefixFilterJoin.verify

    def record_and_verify(join, pairs):
        verified_pairs.extend(tuples(pairs))
        return verify(join, pairs)

    monkeypatch.setattr(jaccard._PrefixFilterJoin, "verify", record_and_verify)
    docs = make_documents(spark, [(n, f"{original} ending{n}") for n in range(400)])
    assert tuples(
        jaccard.find_near_duplicate_groups(docs).select("component_id").distinct()
    ) == [(0,)]
    assert len(verified_pairs) == len(set(verified_pairs)) == 399


def test_dedup_keeps_one_row_per_group_and_preserves_schema(spark):
    text_a, text_b, text_c = (
        generate_text(random.Random(seed), 100) for seed in range(3)
    )
    expected_rows = [
        (1, text_a),
        (5, text_b),
        (None, text_c),
        (7, None),
        (7, None),
        (8, ""),
        (1, "same id"),
    ]
    duplicate_rows = [
        (None, text_a),
        (2, f"{text_a} more"),
        (5, text_b),
        (None, text_c),
        (9, text_a.upper()),
    ]
    docs = make_documents(spark, duplicate_rows + expected_rows)
    deduplicated = jaccard.drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert tuples(deduplicated, "doc_id", "text") == in_order(expected_rows)


def test_empty_input_returns_no_groups(spark):
    assert jaccard.find_near_duplicate_groups(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize("blocks_per_sum", [3, 1_000])
def test_global_counts_aggregate_keys_across_blocks(spark, monkeypatch, blocks_per_sum):
    monkeypatch.setattr(blocks, "_BLOCKS_PER_SUM", blocks_per_sum)

    def extract_keys(rows):
        return shingles.build_shingle_sets(rows["text"], 1)[0]

    def report_counts(_, rows, lookup_counts):
        return pa.table({"count": lookup_counts(extract_keys(rows)).astype("int64")})

    docs = make_documents(
        spark, [(n, f"all own{n} pair{n // 2}") for n in range(40)]
    ).select("text")
    with blocks.working_space(spark) as scratch:
        stored = blocks.store_blocks(docs, scratch, block_bytes=50)
        counts = blocks.map_with_global_counts(
            stored, extract_keys, 1, report_counts, "count long"
        )
        assert stored.count() > 10
        assert tuples(counts) == [(1,)] * 40 + [(2,)] * 40 + [(40,)] * 40
