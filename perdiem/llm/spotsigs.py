"""SpotSigs fingerprints (Theobald et al., 2008), using only built-in DataFrame functions.

A spot signature is a common word, the anchor, with a chain of the content words that follow it.
Anchors are frequent in prose and rare in navigation or advertising, so the signatures describe a
page's main content rather than its boilerplate. Case and punctuation are ignored.

The start of a text is also an anchor. A list, or a text in a language without configured anchors,
would have only that one signature, so every word starts a chain when anchors are too rare. A null,
empty or wordless text has no signature. Two empty sets count as equal, but are never reported as a
match.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perdiem.llm import corpus
from perdiem.llm.common_words import COMMON_WORDS
from perdiem.operators.joins import find_hot_keys, salted_join, tiled_join
from perdiem.workspace import truncate_lineage

DEFAULT_THRESHOLD = 0.8

# Tolerance so that floating-point rounding does not exclude values exactly on a bound.
_EPSILON = 1e-9
# Posting lists with more sets than this are split into tiles, on both sides of the join.
_SETS_PER_TILE = 2_048


@dataclass(frozen=True)
class SpotSigs:
    """Extracts chains of ``chain_length`` content words, every ``distance``-th after an anchor.

    If anchors make up less than ``least_anchor_share`` of a text, its other words start chains too.
    """

    anchors: Sequence[str] = COMMON_WORDS
    chain_length: int = 2
    distance: int = 1
    least_anchor_share: float = 0.02

    def signatures(self, text: Column) -> Column:
        """Return a text's sorted, distinct 64-bit signatures. Chains are truncated at its end."""
        lowered = F.lower(F.coalesce(text, F.lit("")))
        return _bind(
            F.regexp_extract_all(lowered, F.lit(r"[\p{L}\p{N}]+"), 0), self._of_words
        )

    def _of_words(self, words: Column) -> Column:
        nullable_positions = F.transform(
            words, lambda word, pos: F.when(word.isin(*self.anchors), pos)
        )
        anchor_positions = F.array_compact(nullable_positions)

        def build_chains(content: Column) -> Column:
            # The next content word's index is the anchor's position minus the anchors before it.
            anchor_chains = F.transform(
                anchor_positions,
                lambda pos, i: self._chain(words[pos], content, pos - i),
            )
            start_chain = F.array(self._chain(F.lit(""), content, F.lit(0)))
            fallback_chains = F.transform(
                content, lambda word, pos: self._chain(word, content, pos + 1)
            )
            too_few_anchors = (
                F.size(words) - F.size(content)
                < F.size(words) * self.least_anchor_share
            )
            return F.concat(
                start_chain,
                anchor_chains,
                F.when(too_few_anchors, fallback_chains).otherwise(F.array()),
            )

        hashes = _bind(
            F.filter(words, lambda word: ~word.isin(*self.anchors)), build_chains
        )
        return F.when(
            F.size(words) > 0, F.sort_array(F.array_distinct(hashes))
        ).otherwise(F.array())

    def _chain(self, anchor: Column, content: Column, first: Column) -> Column:
        offsets = range(
            self.distance - 1, self.chain_length * self.distance, self.distance
        )
        return F.xxhash64(
            anchor, *[F.get(content, first + offset) for offset in offsets]
        )


def fingerprint(signatures: Column) -> Column:
    """Format a set of signatures as space-separated hexadecimal numbers."""
    return F.array_join(
        F.transform(signatures, lambda signature: F.hex(signature)), " "
    )


def length_partition(size: Column, threshold: float) -> Column:
    """Partition sets by size so that matching sets fall in the same or adjacent partitions."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    return F.floor(F.log(F.greatest(size, F.lit(1))) / (_EPSILON - math.log(threshold)))


def likeness(first: Column, second: Column, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity of two signature sets, or 0 if it is below ``threshold``.

    The intersection is skipped when the set sizes alone make the threshold unreachable.
    """
    min_size = F.least(F.size(first), F.size(second))
    max_size = F.greatest(F.size(first), F.size(second))

    def compute_jaccard(overlap: Column) -> Column:
        similarity = overlap / (min_size + max_size - overlap)
        return F.when(similarity >= threshold, similarity).otherwise(0.0)

    return (
        F.when(max_size == 0, 1.0)
        .when(min_size / max_size < threshold, 0.0)
        .otherwise(_bind(F.size(F.array_intersect(first, second)), compute_jaccard))
    )


def compute_fingerprints(
    docs: DataFrame, extractor: SpotSigs = SpotSigs()
) -> DataFrame:
    """Return ``doc_id``, ``signatures`` and ``fingerprint`` for each row, including duplicates."""
    sets = docs.select(
        corpus.doc_id().alias("doc_id"),
        extractor.signatures(corpus.text()).alias("signatures"),
    )
    return sets.withColumn("fingerprint", fingerprint(F.col("signatures")))


def find_matches(
    docs: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    extractor: SpotSigs = SpotSigs(),
) -> tuple[DataFrame, DataFrame]:
    """Find all documents whose Jaccard similarity is at least ``threshold``.

    Documents with equal fingerprints form a class, identified by their minimum id. Returns the
    members, as ``doc_id`` and ``class_id``, and the matching class pairs, as ``first`` < ``second``
    with their similarity in ``likeness``. Rows without an id or signatures are excluded from both.
    """
    fingerprints = compute_fingerprints(
        docs.filter(corpus.doc_id().isNotNull()), extractor
    )
    sets = truncate_lineage(
        fingerprints.select(
            "doc_id", "signatures", F.unhex(F.md5("fingerprint")).alias("set")
        )
    ).filter(F.size("signatures") > 0)
    classes = truncate_lineage(
        sets.groupBy("set").agg(
            F.min("doc_id").alias("id"), F.first("signatures").alias("all")
        )
    )
    class_ids = classes.select("set", F.col("id").alias("class_id"))
    members = salted_join(
        sets.select("set", "doc_id"), class_ids, "set", find_hot_keys(sets, "set")
    )

    pairs = candidates = truncate_lineage(
        _find_candidate_pairs(_build_pruned_index(classes, threshold), threshold)
    )
    for side in ("one", "other"):
        class_lookup = classes.toDF(side, f"{side}_id", f"{side}_all")
        pairs = salted_join(pairs, class_lookup, side, find_hot_keys(candidates, side))
    scored_pairs = pairs.select(
        F.least("one_id", "other_id").alias("first"),
        F.greatest("one_id", "other_id").alias("second"),
        likeness(F.col("one_all"), F.col("other_all"), threshold).alias("likeness"),
    )
    return members.drop("set"), scored_pairs.filter("likeness > 0 AND first < second")


def _build_pruned_index(classes: DataFrame, threshold: float) -> DataFrame:
    """Build an inverted index of each set's rarest signatures, enough that any match shares one."""
    size = F.size("all").alias("size")
    postings = classes.select("set", size, F.explode("all").alias("signature"))
    counts = postings.groupBy("signature").agg(F.count("*").alias("sets"))
    with_counts = salted_join(
        postings, counts, "signature", find_hot_keys(postings, "signature")
    )
    frequency_rank = (
        F.row_number().over(Window.partitionBy("set").orderBy("sets", "signature")) - 1
    )
    return truncate_lineage(
        with_counts.withColumn("remaining", F.col("size") - frequency_rank)
        .filter((F.col("sets") > 1) & (F.col("remaining") / F.col("size") >= threshold))
        .withColumn("partition", length_partition(F.col("size"), threshold))
    )


def _find_candidate_pairs(index: DataFrame, threshold: float) -> DataFrame:
    """Probe each set's own length partition and the next for larger sets that can still match."""

    def select_entries(postings: DataFrame, side: str) -> DataFrame:
        entry = F.struct("size", "set", "remaining").alias(side)
        return postings.select(F.struct("partition", "signature").alias("list"), entry)

    probe_partitions = F.explode(F.array(F.col("partition"), F.col("partition") + 1))
    probes = select_entries(index.withColumn("partition", probe_partitions), "one")
    joined = tiled_join(probes, select_entries(index, "other"), "list", _SETS_PER_TILE)
    max_overlap = F.least("one.remaining", "other.remaining")
    can_match = (
        max_overlap / (F.col("one.size") + F.col("other.size") - max_overlap)
        >= threshold
    )
    return (
        joined.filter((F.col("one") < F.col("other")) & can_match)
        .select(F.col("one.set").alias("one"), F.col("other.set").alias("other"))
        .distinct()
    )


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, avoiding per-element evaluation in lambdas."""
    return F.transform(F.array(value), lambda x: func(x))[0]
