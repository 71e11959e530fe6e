"""Tests for hierarchical token budget allocation and the resulting document sampling."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from perdiem.llm import mixing, queries
from perdiem.llm.mixing import MixtureConfig
from tests.llm.support import CONFLICTING_COLUMN_NAMES, in_order, edge_case_rows
from tests.support import make_dataframe, tuples

RECIPE = MixtureConfig(
    domains={"hot": "web", "blog": "web", "novel": "books"},
    weights={
        "domain": {"web": 2, "books": 1.5},
        "lang": {"en": 3},
        "source": {"spam": 0},
    },
    tokens=9_000,
    max_epochs=3,
)


def compute_leaf_budgets(
    spark, config: MixtureConfig, **available_tokens: int
) -> dict[str, int]:
    """Return each leaf's token budget. Leaf names use one letter per level: domain, lang, source."""
    schema = "domain string, lang string, source string, tokens long"
    leaves = make_dataframe(
        spark, schema, [(*path, tokens) for path, tokens in available_tokens.items()]
    )
    return {
        "".join(leaf): budget
        for leaf, budget in mixing.allocate_leaf_budgets(leaves, config).collect()
    }


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    sources = ["hot"] * 6 + ["blog", "novel", "spam", "unlisted", None]
    rows = [
        (
            n,
            "word " * rng.randrange(40),
            rng.choice(["en", "de", None]),
            rng.choice(sources),
        )
        for n in range(100, 600)
    ]
    rows += (
        [(*row, "en", "hot") for row in edge_case_rows()]
        + [(60, None, "xx", "blog")]
        + rows[:30]
    )
    docs = make_dataframe(
        spark, "doc_id long, text string, lang string, source string", rows
    )
    return docs.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMN_NAMES, "domain"], F.lit("extra"))
    )


def test_weights_multiply_across_hierarchy_levels(spark):
    config = MixtureConfig(
        weights={"domain": {"a": 3}, "source": {"x": 2, "z": 0}}, tokens=1_200
    )
    available_tokens = dict.fromkeys(["aex", "aey", "afy", "bey", "cez"], 9_999)
    assert compute_leaf_budgets(spark, config, **available_tokens) == {
        "aex": 300,
        "aey": 150,
        "afy": 450,
        "bey": 300,
    }


def test_shortfall_is_redistributed_to_siblings_before_ancestors(spark):
    config = MixtureConfig(tokens=800, max_epochs=2)
    assert compute_leaf_budgets(
        spark, config, aex=10, aey=999, afx=999, bex=999
    ) == dict(aex=20, aey=180, afx=200, bex=400)
    assert compute_leaf_budgets(
        spark, config, aex=10, aey=20, afx=999, bex=999
    ) == dict(aex=20, aey=40, afx=340, bex=400)
    assert compute_leaf_budgets(
        spark, config, aex=10, afx=30, bex=999, cex=150
    ) == dict(aex=20, afx=60, bex=420, cex=300)


def test_budgets_are_integers_and_sum_to_target_unless_corpus_is_too_small(spark):
    budgets = compute_leaf_budgets(
        spark, MixtureConfig(tokens=100), aex=99, aey=99, aez=99
    )
    assert sorted(budgets.values()) == [33, 33, 34]
    assert compute_leaf_budgets(spark, MixtureConfig(tokens=100), aex=7, bex=8) == {
        "aex": 7,
        "bex": 8,
    }


def test_each_leaf_selects_shortest_prefix_of_epochs_that_meets_budget(
    spark, at_scale, docs
):
    selections = mixing.build_mixture(docs, RECIPE).collect()
    leaf_budgets = {
        (selection.lang, selection.source): selection.leaf_budget
        for selection in selections
    }
    assert sum(leaf_budgets.values()) == RECIPE.tokens

    doc_hash = F.xxhash64("doc_id", F.coalesce("text", F.lit("")))
    epochs = [F.lit(epoch).cast("long") for epoch in range(RECIPE.max_epochs + 1)]
    sort_keys = F.array(
        *(F.xxhash64(F.lit(RECIPE.seed), epoch, doc_hash) for epoch in epochs)
    )
    docs_by_leaf, expected = defaultdict(list), []
    for row in docs.select(
        "lang", "source", sort_keys.alias("places"), "doc_id", "text"
    ).collect():
        docs_by_leaf[row.lang, row.source].append(
            (row.places, row.doc_id, len((row.text or "").split()))
        )
    for leaf, budget in leaf_budgets.items():
        full_epochs, remainder = divmod(
            budget, sum(tokens for *_, tokens in docs_by_leaf[leaf])
        )
        for doc_keys, doc_id, _ in docs_by_leaf[leaf]:
            tokens_before = sum(
                tokens
                for other_keys, _, tokens in docs_by_leaf[leaf]
                if other_keys[full_epochs] < doc_keys[full_epochs]
            )
            expected += [
                (doc_id, epoch)
                for epoch in range(full_epochs + (tokens_before < remainder))
            ]
    assert in_order(
        (selection.doc_id, selection.epoch) for selection in selections
    ) == in_order(expected)
    assert {selection.epoch for selection in selections} == {0, 1, 2}
    assert "spam" not in {selection.source for selection in selections}


def test_mixing_preserves_schema_and_is_deterministic_per_seed(docs):
    selected = tuples(mixing.build_mixture(docs, RECIPE), "doc_id")
    mixed = mixing.mix_documents(docs.repartition(7), RECIPE)
    assert mixed.dtypes == docs.dtypes
    assert tuples(mixed, "doc_id") == selected
    assert (
        tuples(mixing.build_mixture(docs, replace(RECIPE, seed=5)), "doc_id")
        != selected
    )


def test_training_mixture_matches_domain_weights(spark, sample_dir, sample):
    mixture = queries.training_mixture(spark, sample_dir)
    domain_budgets = Counter()
    for domain, _, _, budget in set(tuples(mixture, *mixing.LEVELS, "leaf_budget")):
        domain_budgets[domain] += budget
    assert domain_budgets.total() == round(0.8 * sample.text.str.split().map(len).sum())
    shares = {
        domain: 0.95 * tokens / domain_budgets.total()
        for domain, tokens in domain_budgets.items()
    }
    assert shares == pytest.approx({"web": 0.5, "news": 0.25, "books": 0.2}, abs=1e-4)


def test_empty_input_returns_empty_mixture(docs):
    assert mixing.build_mixture(docs.limit(0), RECIPE).collect() == []


@pytest.mark.parametrize(
    "settings",
    [{"weights": {"host": {}}}, {"weights": {"lang": {"en": -1}}}, {"max_epochs": 0}],
)
def test_invalid_config_is_rejected(settings):
    with pytest.raises(ValueError):
        MixtureConfig(**settings)
