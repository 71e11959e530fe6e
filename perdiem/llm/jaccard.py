"""An exact Jaccard self-join on word n-grams, using prefix filtering (Xiao et al., 2008).

Shingles are sorted by ascending document frequency over the whole corpus. Two sets that meet the
threshold share a shingle in their short prefixes, so only prefixes are joined. Length, positional
and suffix filters form the join condition, and each remaining candidate pair is verified once.

Identical sets are grouped into one equivalence class before the join, so duplicates add no join
cost. Ids are only labels: repeated rows are ordinary duplicates, and rows with null ids match like
any other. A null, empty or blank text has no shingles and matches nothing. Empty input gives empty
results.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perdiem.llm import blocks, corpus, shingles
from perdiem.operators.graph import connected_components
from perdiem.operators.joins import find_hot_keys, lookup_join, salted_join
from perdiem.workspace import ScratchDirectory, truncate_lineage


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length (``words``) and minimum similarity (``jaccard``) for two texts to match.

    ``tile`` only affects performance: a task compares at most ``tile`` by ``tile`` sets per join key.
    """

    words: int = 5
    jaccard: float = 0.8
    tile: int = 512

    def __post_init__(self) -> None:
        if self.words < 1 or self.tile < 1 or not 0 < self.jaccard <= 1:
            raise ValueError(
                "Shingles need a word, and the similarity must be in (0, 1]."
            )

    @property
    def least(self) -> Fraction:
        """The Jaccard threshold as a fraction, so that bounds are checked in integer arithmetic."""
        return Fraction(self.jaccard).limit_denominator(1_000_000)


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size``.

    A connected component contains rows that match directly or transitively, and is identified by
    its smallest non-null id.
    """
    return _assign_components(docs, config).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest id, with all its columns."""
    keep_flags = (
        _assign_components(docs, config)
        .filter("component_size > 1")
        .select(_row_key().alias("key"), (_row_key() == F.col("first")).alias("stays"))
        .distinct()
    )
    rows = corpus.pack_columns(
        docs, doc_id=corpus.doc_id(), text_hash=F.xxhash64(corpus.text())
    )
    flagged_rows = lookup_join(
        rows.withColumn("key", _row_key()), truncate_lineage(keep_flags), "key", "left"
    )
    canonical_rows = flagged_rows.filter("stays").dropDuplicates(["key"])
    return corpus.unpack_columns(
        flagged_rows.filter("stays IS NULL").union(canonical_rows)
    )


def jaccard_similarity_join(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return the full self-join as equivalence class members and matching class pairs.

    Members have a ``doc_id`` and a ``class_id``, the smallest id with an identical set. Matches
    have the class ids ``first`` and ``second``, in ascending order, and their ``jaccard``. Matches
    grow quadratically in large groups of similar texts; ``find_near_duplicate_groups`` avoids
    enumerating them.
    """
    with blocks.working_space(docs.sparkSession) as scratch:
        prefix_join = _PrefixFilterJoin(docs, config, scratch)
        singleton_entries = prefix_join.entries.withColumn("component", F.col("class"))
        matches = prefix_join.verify(
            prefix_join.pairs_across(singleton_entries)
        ).select(
            F.least("one_first", "other_first")["doc_id"].alias("first"),
            F.greatest("one_first", "other_first")["doc_id"].alias("second"),
            "jaccard",
        )
        members = prefix_join.rows_with(prefix_join.classes.select("set", "first"))
        members = members.select("doc_id", F.col("first.doc_id").alias("class_id"))
        return truncate_lineage(members), truncate_lineage(matches)


def _assign_components(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Annotate each row with its component's canonical row key (``first``) and size.

    An all-pairs comparison within a large group of near duplicates would be quadratic and
    redundant. Each class is therefore first compared with one pivot per prefix shingle. The
    remaining pairs are then joined, skipping those whose classes are already connected.
    """
    with blocks.working_space(docs.sparkSession) as scratch:
        prefix_join = _PrefixFilterJoin(docs, config, scratch)
        pivot_pairs = scratch.store(prefix_join.pairs_with_pivots())
        pivot_components = connected_components(
            _to_edges(prefix_join.verify(pivot_pairs))
        )
        entries = _with_component(prefix_join.entries, pivot_components)
        remaining_pairs = prefix_join.pairs_across(entries).join(
            pivot_pairs, ["one", "other"], "left_anti"
        )

        cross_edges = scratch.store(_to_edges(prefix_join.verify(remaining_pairs)))
        for endpoint in cross_edges.columns:
            cross_edges = prefix_join.salted(
                cross_edges,
                pivot_components.toDF(endpoint, f"{endpoint}_star"),
                endpoint,
                "left",
            )
        endpoints = [
            F.coalesce(f"{endpoint}_star", endpoint).alias(endpoint)
            for endpoint in ("source", "target")
        ]
        merged_components = connected_components(cross_edges.select(*endpoints)).toDF(
            "component", "merged"
        )

        classes = _with_component(
            prefix_join.classes.select("class", "set", "first", "rows"),
            pivot_components,
        )
        classes = prefix_join.salted(classes, merged_components, "component", "left")
        classes = scratch.store(
            classes.withColumn("component", F.coalesce("merged", "component"))
        )
        component_stats = classes.groupBy("component").agg(
            F.min("first").alias("first"), F.sum("rows").alias("component_size")
        )
        rows = prefix_join.rows_with(
            prefix_join.salted(
                classes.select("set", "component"), component_stats, "component"
            )
        )
        return truncate_lineage(rows.drop("component").fillna({"component_size": 1}))


class _PrefixFilterJoin:
    """The materialised intermediate tables and steps of one prefix-filter join.

    ``rows`` holds every input row. ``classes`` holds each distinct set that could have a match.
    ``entries`` holds the prefix shingles shared by at least two classes, each with its ``pivot``:
    the class in which the shingle appears earliest. That class has the least unique content and so
    tends to be the original document.
    """

    def __init__(
        self, docs: DataFrame, config: SimilarityConfig, scratch: ScratchDirectory
    ):
        self.similarity, self.scratch = config, scratch
        self.rows = _build_ordered_sets(docs, config, scratch)
        self.classes = scratch.store(
            self.rows.filter(F.col("set").isNotNull())
            .groupBy("set", "size")
            .agg(
                F.min(_row_key()).alias("first"),
                F.count("*").alias("rows"),
                F.first("shared").alias("shared"),
            )
            .withColumn("class", F.monotonically_increasing_id())
        )
        self._n_classes = self.classes.count()

        sets = self.classes.select("class", "size", "shared")
        prefixes = sets.mapInArrow(
            partial(shingles.prefixes, config.least), shingles.PREFIXES_SCHEMA
        )
        entry = F.struct("position", "size", "class", "suffix").alias("entry")
        with ScratchDirectory(docs.sparkSession) as temp_dir:
            prefixes = temp_dir.store(prefixes).select("shingle", "class", entry)
            pivots = prefixes.groupBy("shingle").agg(
                F.min("entry").alias("pivot"), F.count("*").alias("classes")
            )
            joined = self.salted(prefixes, pivots.filter("classes > 1"), "shingle")
            candidate_pivot = F.when(
                self._can_link(F.col("entry"), F.col("pivot")), F.col("pivot.class")
            )
            self.entries = scratch.store(
                joined.withColumn("pivot", candidate_pivot).drop("classes")
            )

    def salted(
        self, rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Run a salted join, assuming no key occurs in ``rows`` more often than there are classes."""
        return salted_join(
            rows, lookup, key, find_hot_keys(rows, key, self._n_classes), how
        )

    def rows_with(self, set_attributes: DataFrame) -> DataFrame:
        """Join rows to ``set_attributes`` on ``set``. A row without a class is its own ``first``."""
        rows = self.rows.drop("shared")
        class_members = rows.filter(F.col("set").isNotNull())
        class_members = salted_join(
            class_members, set_attributes, "set", find_hot_keys(class_members, "set")
        )
        singletons = rows.filter(F.col("set").isNull()).withColumn("first", _row_key())
        return class_members.unionByName(singletons, allowMissingColumns=True).drop(
            "set"
        )

    def pairs_with_pivots(self) -> DataFrame:
        return _distinct_pairs(self.entries.filter("class != pivot"), "class", "pivot")

    def pairs_across(self, entries: DataFrame) -> DataFrame:
        """Return cross-component candidate pairs that share a shingle and pass all three filters.

        Each such pair has an entry outside the shingle's largest component, so only those entries
        form the probe side. Both sides are tiled to spread a hot shingle over many tasks.
        """
        entries = self.scratch.store(entries.select("shingle", "component", "entry"))
        entry_count = F.sum("count")
        shingle_stats = (
            entries.groupBy("shingle", "component")
            .count()
            .groupBy("shingle")
            .agg(
                F.max(F.struct("count", "component"))["component"].alias("largest"),
                F.ceil((entry_count - F.max("count")) / self.similarity.tile).alias(
                    "one_tiles"
                ),
                F.ceil(entry_count / self.similarity.tile).alias("other_tiles"),
            )
            .filter("one_tiles > 0")
        )
        candidate_entries = self.scratch.store(
            self.salted(entries, shingle_stats, "shingle")
        )

        def assign_tiles(rows: DataFrame, side: str, opposite_side: str) -> DataFrame:
            opposite_tiles = F.sequence(F.lit(0), F.col(f"{opposite_side}_tiles") - 1)
            return rows.select(
                "shingle",
                F.pmod(F.xxhash64("entry.class"), f"{side}_tiles").alias(
                    f"{side}_tile"
                ),
                F.explode(opposite_tiles).alias(f"{opposite_side}_tile"),
                F.struct("component", "largest", "entry").alias(side),
            )

        probes = assign_tiles(
            candidate_entries.filter("component != largest"), "one", "other"
        )
        joined = probes.join(
            assign_tiles(candidate_entries, "other", "one"),
            ["shingle", "one_tile", "other_tile"],
        )
        is_canonical_order = F.expr(
            "other.component = other.largest OR one.component < other.component"
        )
        candidates = joined.filter(
            is_canonical_order
            & self._can_link(F.col("one.entry"), F.col("other.entry"))
        )
        return self.scratch.store(
            _distinct_pairs(candidates, "one.entry.class", "other.entry.class")
        )

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Compute each class pair's exact Jaccard similarity and keep those meeting the threshold."""
        pairs_with_sets = pairs
        for side in ("one", "other"):
            columns = ["first", "size", "shared"]
            sets = self.classes.select("class", *columns)
            sets = sets.toDF(side, *[f"{side}_{column}" for column in columns])
            pairs_with_sets = salted_join(
                pairs_with_sets, sets, side, find_hot_keys(pairs, side, self._n_classes)
            )
        schema = pairs_with_sets.drop("one_shared", "other_shared").schema.add(
            "overlap", "long"
        )
        union_size = F.expr("one_size + other_size - overlap")
        threshold = self.similarity.least
        return (
            pairs_with_sets.mapInArrow(shingles.overlaps, schema)
            .filter(
                F.col("overlap") * threshold.denominator
                >= union_size * threshold.numerator
            )
            .withColumn("jaccard", F.col("overlap") / union_size)
        )

    def _can_link(self, left: Column, right: Column) -> Column:
        """Apply the length, positional and suffix filters, assuming this is the first shared shingle.

        A matching pair always passes on its actual first shared shingle, even if it fails on later
        ones.
        """
        threshold = self.similarity.least
        total_size = left["size"] + right["size"]
        length_bound = F.least(left["size"], right["size"])
        position_bound = F.least(
            left["size"] - left["position"], right["size"] - right["position"]
        )
        suffix_bound = F.lit(1).cast("long")
        for cell in range(shingles.SUFFIX_CELLS):
            suffix_bound += F.least(left["suffix"][cell], right["suffix"][cell])

        def meets_threshold(overlap: Column) -> Column:
            return (
                overlap * (threshold.numerator + threshold.denominator)
                >= total_size * threshold.numerator
            )

        return (
            meets_threshold(length_bound)
            & meets_threshold(position_bound)
            & meets_threshold(suffix_bound)
        )


def _build_ordered_sets(
    docs: DataFrame, config: SimilarityConfig, scratch: ScratchDirectory
) -> DataFrame:
    shingle_size = config.words
    threshold = config.least
    texts = corpus.select_id_and_text(docs).withColumn("text_hash", F.xxhash64("text"))
    with ScratchDirectory(docs.sparkSession) as temp_dir:
        sets = blocks.map_with_global_counts(
            blocks.store_blocks(texts, temp_dir),
            keys_of=lambda rows: shingles.build_shingle_sets(
                rows["text"], shingle_size
            )[0],
            keys_per_byte=1 / 5,
            work=lambda _, rows, counts: shingles.build_ordered_sets(
                rows, counts, shingle_size, threshold
            ),
            schema=shingles.SETS_SCHEMA,
        )
        return scratch.store(sets)


def _row_key() -> Column:
    """Build the key that identifies rows and sorts them by id, nulls last."""
    return F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")


def _distinct_pairs(rows: DataFrame, left_col: str, right_col: str) -> DataFrame:
    return rows.select(
        F.least(left_col, right_col).alias("one"),
        F.greatest(left_col, right_col).alias("other"),
    ).distinct()


def _to_edges(matches: DataFrame) -> DataFrame:
    return matches.select(F.col("one").alias("source"), F.col("other").alias("target"))


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    labelled = rows.join(components.toDF("class", "component"), "class", "left")
    return labelled.withColumn("component", F.coalesce("component", "class"))
