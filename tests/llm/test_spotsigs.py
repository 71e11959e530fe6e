"""Tests for spot signature extraction and matching against a pure Python reference."""

from __future__ import annotations

import random

import pytest
import regex
from pyspark.sql import functions as F

from perdiem.llm import spotsigs
from perdiem.llm.spotsigs import SpotSigs
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    edge_case_rows,
    generate_text,
    find_similar_pairs,
)
from tests.support import get_executed_plan, make_dataframe, tuples


def extract_spot_signatures(text: str | None, scheme: SpotSigs) -> frozenset:
    words = regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())
    lookahead = scheme.chain_length * scheme.distance
    signatures = set()
    next_words = ()
    too_few_anchors = (
        sum(word in scheme.anchors for word in words)
        < len(words) * scheme.least_anchor_share
    )
    for word in [*reversed(words), ""] if words else []:
        is_anchor = word in ("", *scheme.anchors)
        if is_anchor or too_few_anchors:
            signatures.add((word, *next_words[scheme.distance - 1 :: scheme.distance]))
        if not is_anchor:
            next_words = (word, *next_words)[:lookahead]
    return frozenset(signatures)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)
    texts = list(EDGE_CASE_TEXTS)
    for size in (2, 10, 30, 60, 200):
        original = generate_text(rng, size, vocabulary=40)
        texts += [
            apply_random_edits(rng, original, rng.randrange(1 + size // 4))
            for _ in range(15)
        ]
        texts += [original.upper(), original[: len(original) * 2 // 3]]
    return texts


@pytest.mark.parametrize(
    "scheme",
    [SpotSigs(), SpotSigs(("the", "of"), 3, 2), SpotSigs(least_anchor_share=0.3)],
)
def test_signatures_match_reference_implementation(spark, texts, scheme):
    result = spotsigs.compute_fingerprints(
        make_documents(spark, enumerate(texts)), scheme
    )
    rows = tuples(result)
    expected_sets = [extract_spot_signatures(text, scheme) for text in texts]
    for (doc_id, signatures, fingerprint), expected in zip(rows, expected_sets):
        assert [len({*signatures} & {*other}) for _, other, _ in rows] == [
            len(expected & other) for other in expected_sets
        ]
        assert [fingerprint == other for *_, other in rows] == [
            expected == other for other in expected_sets
        ], doc_id
    assert "Python" not in get_executed_plan(result)


def test_signatures_are_robust_to_navigation_boilerplate(spark):
    article = generate_text(random.Random(0), 300)
    menu = "Home | News | Sport | Contact | Login " * 20
    pairs = [
        (article, f"{menu} {article} {menu}"),
        (article, menu),
        (None, ""),
        (article, None),
    ]
    left, right = (SpotSigs().signatures(F.col(side)) for side in ("one", "other"))
    scores = make_dataframe(spark, "one string, other string", pairs).select(
        spotsigs.likeness(left, right)
    )
    assert [score for (score,) in scores.collect()] == [
        pytest.approx(1, abs=0.1),
        0,
        1,
        0,
    ]


def test_texts_without_anchors_do_not_match_on_prefix_alone(spark):
    def make_text(start: int) -> str:
        return "Добро пожаловать " + " ".join(
            f"слово{n}" for n in range(start, start + 100)
        )

    texts = [make_text(0), make_text(500), make_text(0) + " конец"]
    members, matches = spotsigs.find_matches(make_documents(spark, enumerate(texts)))
    assert tuples(members) == [(0, 0), (1, 1), (2, 2)]
    assert tuples(matches, "first", "second") == [(0, 2)]


@pytest.mark.parametrize(
    ("threshold", "tile"), [("0.5", 2_048), ("0.8", 2_048), ("0.5", 4)]
)
def test_pruning_preserves_all_matches(
    spark, at_scale, monkeypatch, texts, threshold, tile
):
    monkeypatch.setattr(spotsigs, "_SETS_PER_TILE", tile)
    sets = [extract_spot_signatures(text, SpotSigs()) for text in texts]
    class_ids = [sets.index(signatures) for signatures in sets]
    expected = [
        (a, b, pytest.approx(similarity))
        for (a, b), similarity in find_similar_pairs(sets, threshold).items()
        if class_ids[a] == a and class_ids[b] == b
    ]
    members, matches = spotsigs.find_matches(
        make_documents(spark, enumerate(texts)), float(threshold)
    )
    assert tuples(members) == [
        (i, class_ids[i]) for i, signatures in enumerate(sets) if signatures
    ]
    assert len(expected) > 10 and tuples(matches) == expected


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_documents(spark, edge_case_rows())
    assert (
        spotsigs.compute_fingerprints(docs).filter("fingerprint IS NOT NULL").count()
        == docs.count()
    )
    members, matches = spotsigs.find_matches(
        docs.filter("doc_id IS NULL OR doc_id IN (0, 1, 50)")
    )
    assert (tuples(members), tuples(matches)) == ([(50, 50)] * 2, [])
    assert [result.count() for result in spotsigs.find_matches(docs.limit(0))] == [0, 0]
