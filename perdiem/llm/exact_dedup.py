"""Exact deduplication that resolves the most frequent texts without shuffling their rows.

Misra-Gries summaries find candidate heavy-hitter digests. An exact count verifies them and selects
their canonical ids, which are broadcast. Only the other digests are shuffled, and none of those
covers more than ``1 / (num_counters + 1)`` of the rows. Uses only built-in DataFrame functions.

Texts are duplicates when they are identical after lower-casing A-Z; null is treated as empty. The
largest ``doc_id`` in a group is canonical, and null ids rank below all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perdiem.llm import corpus
from perdiem.workspace import truncate_lineage

DEFAULT_COUNTERS = 4_096

_SUMMARIES_PER_MERGE = 256

DUPLICATE_GROUPS_SQL = """
WITH digests AS (
    SELECT doc_id,
           sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                            'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept, text_sha256
FROM digests
WINDOW copies AS (PARTITION BY text_sha256)
"""


def find_duplicate_groups(
    docs: DataFrame, num_counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are read once and never shuffled. Each occurrence of a repeated row is counted and
    returned, with the same ``kept`` value. Empty input gives an empty result.
    """
    digests = _hash_documents(docs)
    joined = digests.join(
        F.broadcast(_select_frequent_canonical_ids(digests, num_counters)),
        "digest",
        "left",
    )
    frequent = joined.filter(F.col("group_size").isNotNull())
    infrequent = joined.filter(F.col("group_size").isNull()).select("digest", "doc_id")
    return frequent.unionByName(
        infrequent.join(_select_canonical_ids(infrequent), "digest")
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, num_counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Keep exactly one row per distinct text, with all its columns, even if that row is repeated."""
    canonical_ids = _select_frequent_canonical_ids(_hash_documents(docs), num_counters)
    rows = corpus.pack_columns(docs, doc_id=corpus.doc_id(), digest=_hash_text())
    remaining = rows.join(F.broadcast(canonical_ids), "digest", "left").filter(
        F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))
    )
    row_hash = F.xxhash64(F.col(corpus.ROW_COLUMN).cast("string"))
    row_number = F.row_number().over(
        Window.partitionBy("digest").orderBy(F.desc("doc_id"), row_hash)
    )
    return corpus.unpack_columns(
        remaining.withColumn("place", row_number).filter("place = 1")
    )


def misra_gries(rows: DataFrame, key: str, num_counters: int) -> DataFrame:
    """Return at most ``num_counters`` values of ``key``, each with a lower-bound count, ``weight``.

    The weight undercounts by at most ``1 / (num_counters + 1)`` of all rows, so every value more
    frequent than that is included. Each input partition is summarised independently, and the
    summaries are merged by tree aggregation (Agarwal et al., "Mergeable Summaries", 2012).
    """
    unit_weights = rows.select(
        F.spark_partition_id().alias("summary"), key, F.lit(1).alias("weight")
    )
    summaries = truncate_lineage(_merge_and_decrement(unit_weights, key, num_counters))
    max_summary_id = summaries.agg(F.max("summary")).first()[0]
    while max_summary_id:
        parent_id = F.floor(F.col("summary") / _SUMMARIES_PER_MERGE)
        summaries = _merge_and_decrement(
            summaries.withColumn("summary", parent_id), key, num_counters
        )
        max_summary_id //= _SUMMARIES_PER_MERGE
    return summaries.select(key, "weight")


def _merge_and_decrement(entries: DataFrame, key: str, num_counters: int) -> DataFrame:
    """Sum each summary's weights by key, then decrement until at most ``num_counters`` remain."""
    summary_window = Window.partitionBy("summary")
    overflow_weight = F.when(F.col("place") > num_counters, F.col("weight")).otherwise(
        0
    )
    return (
        entries.groupBy("summary", key)
        .agg(F.sum("weight").alias("weight"))
        .withColumn(
            "place", F.row_number().over(summary_window.orderBy(F.desc("weight"), key))
        )
        .filter(F.col("place") <= num_counters + 1)
        .withColumn(
            "weight", F.col("weight") - F.max(overflow_weight).over(summary_window)
        )
        .filter("weight > 0")
        .drop("place")
    )


def _select_frequent_canonical_ids(digests: DataFrame, num_counters: int) -> DataFrame:
    """Return canonical ids of verified heavy hitters: at most ``num_counters`` rows of 48 bytes."""
    candidates = misra_gries(digests, "digest", num_counters)
    candidate_groups = _select_canonical_ids(
        digests.join(F.broadcast(candidates), "digest", "left_semi")
    )
    return truncate_lineage(
        candidate_groups.filter(
            F.col("group_size") * (num_counters + 1) > digests.count()
        )
    )


def _select_canonical_ids(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )


def _hash_documents(docs: DataFrame) -> DataFrame:
    return truncate_lineage(
        docs.select(corpus.doc_id().alias("doc_id"), _hash_text().alias("digest"))
    )


def _hash_text() -> Column:
    return F.unhex(F.sha2(corpus.lower_ascii(corpus.text()), 256))
