"""Mix sources to target weights by allocating a token budget down a domain-language-source tree.

Each node splits its budget among its children by weight. A child's shortfall is redistributed to
its siblings, and only their combined shortfall goes to the parent's siblings. Each leaf then
samples its documents in epochs, each in a new seeded order, until its budget is reached.

This yields one row per leaf with the cutoff for its last epoch, so documents are filtered in place
and no leaf needs a full sort. Uses only built-in DataFrame functions.

A null language or source is an ordinary node with the default weight. A document without tokens
uses no budget and is selected whenever it sorts within the cutoff. Documents are never truncated,
so a leaf can exceed its budget by less than its last document; repeated rows share a shuffle key
and are selected together. Empty input gives an empty result.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perdiem.llm import corpus
from perdiem.operators.joins import lookup_join
from perdiem.workspace import truncate_lineage

LEVELS = ("domain", "lang", "source")
OTHER_DOMAIN = "other"


@dataclass(frozen=True)
class MixtureConfig:
    """Target weights and token budget for a data mixture.

    ``domains`` maps sources to their domain; unlisted ones belong to ``other``. ``weights`` holds,
    for each of ``LEVELS``, each name's weight relative to its siblings: 1 by default, or 0 to
    exclude it. The budget is ``tokens`` if set, otherwise ``corpus_share`` of the corpus's tokens.
    No document is used more than ``max_epochs`` times, even if that leaves the budget unmet.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if unknown_levels := set(self.weights) - set(LEVELS):
            raise ValueError(
                f"Weights are given by {LEVELS}, not by {sorted(unknown_levels)}."
            )
        if any(
            weight < 0 for level in self.weights.values() for weight in level.values()
        ):
            raise ValueError("Weights cannot be negative.")
        if self.max_epochs < 1 or self.corpus_share < 0 or (self.tokens or 0) < 0:
            raise ValueError(
                "A recipe needs at least one epoch and a budget of zero or more."
            )


def build_mixture(
    docs: DataFrame, config: MixtureConfig, n_tokens: Column | None = None
) -> DataFrame:
    """Return one row per sampled document per epoch.

    The columns are ``doc_id``, ``domain``, ``lang``, ``source``, ``epoch`` (from 0), ``n_tokens``
    and ``leaf_budget``. Tokens are whitespace-separated words unless ``n_tokens`` supplies a count.
    """
    doc_sizes = _get_document_sizes(docs, config, n_tokens)
    sampled = _explode_epochs(
        doc_sizes, _compute_epoch_cutoffs(doc_sizes, config), doc_sizes, config
    )
    return sampled.select(
        "doc_id", "leaf.*", "epoch", "n_tokens", sampled["budget"].alias("leaf_budget")
    )


def mix_documents(
    docs: DataFrame, config: MixtureConfig, n_tokens: Column | None = None
) -> DataFrame:
    """Return the rows of ``docs`` that ``build_mixture`` selects, once per epoch they appear in."""
    doc_sizes = _get_document_sizes(docs, config, n_tokens)
    rows = corpus.pack_columns(docs, leaf=_leaf_key(config), identity=_document_hash())
    return corpus.unpack_columns(
        _explode_epochs(
            rows, _compute_epoch_cutoffs(doc_sizes, config), doc_sizes, config
        )
    )


def allocate_leaf_budgets(leaf_totals: DataFrame, config: MixtureConfig) -> DataFrame:
    """Allocate the budget across leaves, given as rows of ``LEVELS`` and their ``tokens``.

    Returns the ``leaf`` struct and integer ``budget`` of each leaf with positive tokens and weight.
    """
    total_budget = config.tokens
    if total_budget is None:
        total_budget = round(
            config.corpus_share * (leaf_totals.agg(F.sum("tokens")).first()[0] or 0)
        )
    weights = [
        _map_values(level, config.weights.get(level, {}), 1.0) for level in LEVELS
    ]
    eligible_leaves = leaf_totals.filter(
        (F.col("tokens") > 0) & (F.least(*weights) > 0)
    )

    budgets = None
    for depth, weight in enumerate(weights):
        path = LEVELS[: depth + 1]
        nodes = eligible_leaves.groupBy(*path).agg(
            (F.sum("tokens") * config.max_epochs).alias("capacity")
        )
        nodes = nodes.withColumns({"node": F.struct(*path), "weight": weight})
        if budgets is None:
            nodes = nodes.withColumns(
                {"parent": F.lit(""), "shared": F.lit(total_budget)}
            )
        else:
            nodes = nodes.withColumn("parent", F.struct(*path[:-1]))
            nodes = nodes.join(budgets.toDF("parent", "shared"), "parent")
        budgets = _allocate_sibling_budgets(nodes)
    return budgets.toDF("leaf", "budget")


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Split the parent's budget (``shared``) among siblings by weighted max-min fairness.

    Each node gets ``min(capacity, rate * weight)``, at the rate that uses up the budget. Siblings
    saturate in order of capacity per weight. Assuming that all siblings before a given one are
    saturated gives a lower bound on the rate, and the largest of these bounds is the actual rate.
    """
    sibling_window = Window.partitionBy("parent")
    ordered_window = sibling_window.orderBy(F.col("capacity") / F.col("weight"), "node")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    cumulative_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    remaining_window = sibling_window.orderBy(F.desc("place")).rowsBetween(
        Window.unboundedPreceding, 0
    )

    remaining_budget = F.col("shared") - F.coalesce(
        F.sum("capacity").over(preceding_window), F.lit(0)
    )
    share = F.least(
        F.col("capacity"), F.max("rate").over(sibling_window) * F.col("weight")
    )
    # Round the running total rather than each share, so the integer budgets sum to the total.
    budget = F.col("spent") - F.lag("spent", 1, 0).over(ordered_window)
    return (
        nodes.withColumns(
            {
                "place": F.row_number().over(ordered_window),
                "left_over": remaining_budget,
            }
        )
        .withColumn("rate", F.col("left_over") / F.sum("weight").over(remaining_window))
        .withColumn("share", share)
        .withColumn(
            "spent", F.round(F.sum("share").over(cumulative_window)).cast("long")
        )
        .select("node", F.least(budget, F.col("capacity")).alias("budget"))
    )


def _compute_epoch_cutoffs(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each ``leaf`` with its ``budget``, ``full_epochs`` and partial-epoch cutoff, ``last_place``.

    The shuffle keys of a leaf's n documents are split into sqrt(n) equal-width buckets. The bucket
    totals identify the one in which the budget is reached, and only that bucket is sorted.
    """
    leaf_totals = truncate_lineage(
        doc_sizes.groupBy("leaf").agg(
            F.sum("n_tokens").alias("tokens"),
            F.ceil(F.sqrt(F.count("*"))).alias("stretches"),
        )
    )
    leaves = truncate_lineage(
        allocate_leaf_budgets(leaf_totals.select("leaf.*", "tokens"), config)
        .join(leaf_totals, "leaf")
        .selectExpr(
            "*", "budget div tokens AS full_epochs", "budget % tokens AS wanted"
        )
    )
    bucket = F.floor((F.col("place") / 2.0**64 + 0.5) * F.col("stretches"))
    bucketed_docs = (
        lookup_join(doc_sizes, leaves, "leaf")
        .withColumn("place", _shuffle_key(config))
        .withColumn("stretch", F.struct("leaf", bucket.alias("number")))
    )
    cutoff_buckets = truncate_lineage(
        _find_budget_cutoff(bucketed_docs, "stretch").drop("leaf")
    )
    cutoff_bucket_docs = lookup_join(
        bucketed_docs.drop("wanted"), cutoff_buckets, "stretch"
    )
    cutoffs = _find_budget_cutoff(cutoff_bucket_docs, "place").select(
        "leaf", F.col("place").alias("last_place")
    )
    return truncate_lineage(
        leaves.select("leaf", "budget", "full_epochs").join(cutoffs, "leaf", "left")
    )


def _find_budget_cutoff(bucketed_docs: DataFrame, order_col: str) -> DataFrame:
    """Find the ``order_col`` value at which each leaf reaches its ``wanted`` tokens.

    In the result, ``wanted`` is the number of tokens still needed from rows with that value.
    """
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("leaf").orderBy(order_col)
    ) - F.col("tokens")
    return (
        bucketed_docs.groupBy("leaf", order_col, "wanted")
        .agg(F.sum("n_tokens").alias("tokens"))
        .withColumn("wanted", F.col("wanted") - preceding_tokens)
        .filter("wanted > 0 AND wanted <= tokens")
        .drop("tokens")
    )


def _explode_epochs(
    rows: DataFrame, cutoffs: DataFrame, doc_sizes: DataFrame, config: MixtureConfig
) -> DataFrame:
    extra_epoch = F.when(_shuffle_key(config) <= F.col("last_place"), 1).otherwise(0)
    return (
        lookup_join(rows, cutoffs, "leaf", key_census=doc_sizes)
        .withColumn("uses", (F.col("full_epochs") + extra_epoch).cast("int"))
        .filter("uses > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("uses") - 1)))
    )


def _get_document_sizes(
    docs: DataFrame, config: MixtureConfig, n_tokens: Column | None
) -> DataFrame:
    if n_tokens is None:
        n_tokens = F.regexp_count(corpus.text(), F.lit(corpus.WORD_PATTERN))
    return truncate_lineage(
        docs.select(
            corpus.doc_id().alias("doc_id"),
            _leaf_key(config).alias("leaf"),
            _document_hash().alias("identity"),
            F.greatest(n_tokens.cast("long"), F.lit(0)).alias("n_tokens"),
        )
    )


def _leaf_key(config: MixtureConfig) -> Column:
    return F.struct(
        _map_values("source", config.domains, OTHER_DOMAIN).alias("domain"),
        F.col("lang").cast("string").alias("lang"),
        F.col("source").cast("string").alias("source"),
    )


def _document_hash() -> Column:
    return F.xxhash64(corpus.doc_id(), corpus.text())


def _shuffle_key(config: MixtureConfig) -> Column:
    """Build the seeded hash that orders documents within their leaf's final, partial epoch."""
    return F.xxhash64(F.lit(config.seed), "full_epochs", "identity")


def _map_values(
    column: str, mapping: Mapping[str, str | float], default: str | float
) -> Column:
    if not mapping:
        return F.lit(default)
    lookup_map = F.create_map(
        *[F.lit(item) for entry in mapping.items() for item in entry]
    )
    return F.coalesce(
        F.try_element_at(lookup_map, F.col(column).cast("string")), F.lit(default)
    )
