"""Tests for the quality, language and toxicity classifiers, evaluated on held-out documents."""

from __future__ import annotations

import random
import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from perdiem.llm import arrays, language, quality, queries, toxicity
from perdiem.llm.crf import ChainCrf
from perdiem.llm.training import SampleLimits, collect_labelled_sample
from tests.llm.support import (
    make_documents,
    edge_case_rows,
    generate_text,
    collapse_consecutive_duplicates,
)
from tests.support import make_dataframe, tuples

SCORING_QUERIES = (
    queries.quality_scores,
    queries.predicted_languages,
    queries.toxicity_scores,
)


def get_held_out_predictions(result, sample, fold: int, num_folds: int):
    """Check that each document has one score, and return the held-out rows with their labels."""
    rows = result.toPandas().set_index("doc_id").sort_index()
    assert rows.index.equals(sample.index) and rows.score.between(0, 1).all()
    in_fold = [
        zlib.crc32(str(doc_id).encode()) % num_folds == fold for doc_id in rows.index
    ]
    assert rows.held_out.tolist() == in_fold
    return rows.join(sample)[rows.held_out]


def test_forward_backward_matches_brute_force_marginals():
    rng = np.random.default_rng(0)
    crf = ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    offsets = np.array([0, 1, 1, 10, 12])
    features, expected = rng.normal(size=(12, 3)), []
    for start, end in pairwise(offsets):
        labellings = np.array(list(product((0, 1), repeat=end - start)), int)
        transition_scores = crf.transition[labellings[:, :-1], labellings[:, 1:]].sum(
            axis=1
        )
        weights = np.exp(
            labellings @ features[start:end] @ crf.emission + transition_scores
        )
        expected += list(weights @ labellings / weights.sum())
    assert crf.marginals(features, offsets) == pytest.approx(expected)


def test_quality_model_is_accurate_on_held_out_documents(spark, sample_dir, sample):
    rows = get_held_out_predictions(
        queries.quality_scores(spark, sample_dir), sample, 1, 3
    )
    assert rows.predicted.tolist() == (rows.score >= 0.5).tolist()
    assert rows[rows.quality == 1].predicted.mean() >= 0.98
    assert rows[rows.quality == 0].predicted.mean() <= 0.1


def test_mixed_page_score_matches_fraction_of_good_text(spark, sample_dir):
    labels = queries.read_labels(spark, sample_dir)
    model = quality.fit_quality_model(queries.read_documents(spark, sample_dir), labels)
    good = [
        f"{generate_text(random.Random(seed), 60).capitalize()}." for seed in range(8)
    ]
    # Synthetic lines, deliberately corrupted for this test.
    bad = [line.replace(" ", "$$$ ") for line in good[6:]]
    page = "\n".join([*good[:3], *bad, "", *good[3:6]])
    docs = make_documents(spark, [(1, page)])

    lines = model.label_lines(docs).first().lines
    assert [page[line.start : line.end] for line in lines] == [
        *good[:3],
        *bad,
        *good[3:6],
    ]
    assert collapse_consecutive_duplicates(line.good > 0.5 for line in lines) == [
        True,
        False,
        True,
    ]
    good_fraction = sum(map(len, good[:6])) / sum(map(len, good[:6] + bad))
    assert docs.select(model.score(docs.text)).first()[0] == pytest.approx(
        good_fraction, abs=0.1
    )


def test_language_model_is_accurate_and_calibrated_on_held_out_documents(
    spark, sample_dir, sample
):
    rows = get_held_out_predictions(
        queries.predicted_languages(spark, sample_dir), sample, 1, 3
    )
    accuracy = (rows.lang_pred == rows.lang).mean()
    assert accuracy >= 0.98
    assert rows.score.mean() == pytest.approx(accuracy, abs=0.05)


@pytest.mark.parametrize("stretch", [1, 2, 7, 1_000])
def test_ngram_counts_are_independent_of_batching(monkeypatch, stretch):
    monkeypatch.setattr(arrays, "SLICE_BYTES", stretch)
    text = "Straße über 漢字, the theme then"
    text_indices, *batched = language._count_ngrams(pa.array(["before", text, ""]))
    _, *single = language._count_ngrams(pa.array([text]))
    assert [column[text_indices == 1].tolist() for column in batched] == [
        column.tolist() for column in single
    ]
    assert single[1].sum() == 3 * len(text) + 3


def test_l1_penalty_zeroes_uninformative_features():
    rng = np.random.default_rng(0)
    classes = rng.integers(0, 3, 300)
    vectors = [
        (np.array([label, 3 + n]), np.array([1, 0.01]))
        for n, label in enumerate(classes)
    ]
    weights = language.FtrlParams().fit(vectors, classes, (303, 3))
    assert weights[:3].argmax(axis=1).tolist() == [0, 1, 2] and not weights[3:].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5_000, 4))
    classes = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert language.fit_temperature(3 * logits, classes) == pytest.approx(3, rel=0.1)


def test_toxicity_model_learns_from_positive_and_unlabelled_documents(spark):
    # The insults are made-up words.
    rng = random.Random(0)
    insults = ["grawlix", "snarfle", "blurgh", "fnordish"]

    def make_text(toxic: bool) -> str:
        words = [
            *generate_text(rng, rng.randint(20, 200)).split(),
            *rng.choices(insults, k=3 * toxic),
        ]
        return " ".join(rng.sample(words, len(words)))

    docs = make_documents(spark, [(n, make_text(n % 5 == 0)) for n in range(1_000)])
    positive_ids = spark.range(0, 1_000, 20).toDF("doc_id")
    model = toxicity.fit_toxicity_model(docs, positive_ids, prior=0.2)
    test_docs = make_documents(
        spark, [(n, make_text(n % 5 == 0).upper()) for n in range(200)]
    )
    flagged = test_docs.where(model.score(test_docs.text) >= 0.5)
    assert tuples(flagged, "doc_id") == [(n,) for n in range(0, 200, 5)]


@pytest.mark.parametrize("inflected", ["snarfle{}", "snarf{}", "grux{}"])
def test_toxicity_model_learns_stem_repeated_in_few_examples(inflected):
    # The insults are made-up words. The inflected one gets a different suffix each time.
    rng = random.Random(0)

    def make_texts(count: int, insult: str = "") -> list[str]:
        return [
            " ".join(
                [
                    generate_text(rng, 90),
                    *(insult.format(rng.randrange(10**6)) for _ in range(4)),
                ]
            )
            for _ in range(count)
        ]

    positives = make_texts(38, "grawlix") + make_texts(3, inflected)
    unlabelled = make_texts(900) + make_texts(92, "grawlix") + make_texts(8, inflected)
    model = toxicity.fit_from_samples(
        pa.table({"text": positives}), pa.table({"text": unlabelled}), 0.1
    )
    scores = model._scores(
        pa.array(make_texts(10, inflected) + make_texts(100))
    ).to_numpy()
    assert (scores >= 0.5).tolist() == [True] * 10 + [False] * 100


def test_toxicity_model_learns_from_forty_examples_in_sample_corpus(
    spark, sample_dir, sample
):
    rows = get_held_out_predictions(
        queries.toxicity_scores(spark, sample_dir), sample, 0, 5
    )
    assert rows[rows.toxic == 1].predicted.mean() >= 0.6
    assert rows[rows.toxic == 0].predicted.mean() <= 0.02


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    docs = queries.read_documents(spark, sample_dir)
    labels = queries.read_labels(spark, sample_dir)
    held_out_third = queries.in_fold(1, 3)
    held_out_fifth = queries.in_fold(0, 5)
    altered_columns = {
        "lang": F.when(held_out_third, "xx").otherwise(docs.lang),
        "source": F.lit("other"),
    }
    docs.withColumns(altered_columns).repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_labels = {
        name: F.when(fold, 1 - labels[name]).otherwise(labels[name])
        for name, fold in (("quality", held_out_third), ("toxic", held_out_fifth))
    }
    labels.withColumns(flipped_labels).write.parquet(f"{tmp_path}/labels.parquet")
    for query in SCORING_QUERIES:
        baseline = tuples(query(spark, sample_dir))
        assert tuples(query(spark, str(tmp_path))) == [
            pytest.approx(row) for row in baseline
        ]


@pytest.mark.parametrize("query", SCORING_QUERIES)
@pytest.mark.parametrize("labelled", [True, False])
def test_edge_case_rows_are_scored_with_or_without_labels(
    spark, tmp_path, query, labelled
):
    lang = F.when(
        F.lit(labelled) & (F.col("doc_id") > 0), (F.col("doc_id") % 2).cast("string")
    )
    docs = make_documents(spark, [*edge_case_rows(), (60, "12 + 3 = 15")]).withColumn(
        "lang", lang
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    label_rows = [(n, n % 2, n % 2) for n in range(99)] + [
        (None, 1, 1),
        (3, None, None),
        (50, 1, 1),
    ]
    labels = make_dataframe(
        spark, "doc_id long, quality int, toxic int", label_rows * labelled
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    result = query(spark, str(tmp_path)).cache()
    assert tuples(result.where("score BETWEEN 0 AND 1"), "doc_id") == tuples(
        docs, "doc_id"
    )
    assert result.where("held_out IS NULL").isEmpty()
    if query is queries.predicted_languages and labelled:
        undetermined = tuples(result.where("lang_pred = 'und'"), "doc_id", "score")
        assert undetermined == [(0, 0.0), (1, 0.0), (2, 0.0), (60, 0.0)]
    elif query is not queries.predicted_languages:
        assert tuples(result.where("doc_id < 3"), "predicted") == [(0,)] * 3
    result.unpersist()


@pytest.mark.parametrize("query", SCORING_QUERIES)
def test_empty_input_returns_no_scores(spark, sample_dir, tmp_path, query):
    docs = queries.read_documents(spark, sample_dir)
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    queries.read_labels(spark, sample_dir).write.parquet(f"{tmp_path}/labels.parquet")
    assert query(spark, str(tmp_path)).collect() == []


def test_balanced_sample_respects_limits_and_includes_rare_labels(spark):
    docs = make_documents(
        spark, [(0, "long" * 99), *((n, "text") for n in range(1, 200))]
    )
    labels = docs.select("doc_id", (F.col("doc_id") < 3).alias("label"))
    sample = collect_labelled_sample(
        docs, labels, SampleLimits(rows=10, text_bytes=100), balanced=True
    )
    assert sample["text"].to_pylist() == ["text"] * 9
    assert sum(sample["label"].to_pylist()) == 2
