"""Store a tokenised corpus as ORC files sorted by ascending ``doc_id``.

ORC stores token ids with integer run-length encoding, in stripes that tasks read independently.
Row indexes and Bloom filters on ``doc_id`` let readers skip to the requested documents.

``tokens/`` holds one file per shard (a ``doc_id`` range), with each document's offset in its shard.
``shards/`` holds each shard's start offset and is written last: a store without it is incomplete.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perdiem.llm import arrays, corpus, word_cache
from perdiem.llm.tokenizing import TextEncoder
from perdiem.operators.frames import repeat_rows_with_index
from perdiem.operators.joins import find_hot_keys, lookup_join

_TOKENS_SCHEMA = (
    "doc_id long, shard int, offset long, n_tokens long, token_ids array<int>"
)
_SHARDS_SCHEMA = "shard int, shard_start long"
_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class OrcLayout:
    """ORC writer settings for read parallelism (stripes) and data skipping (``index_rows``)."""

    stripe_bytes: int = 16 << 20
    index_rows: int = 1_000
    false_positives: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, object]:
        return {
            "compression": self.compression,
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": self.index_rows,
            "orc.create.index": True,
            "orc.row.index.stride": self.index_rows,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.false_positives,
        }


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenise each full text, append ``end_id``, and write the ids to a new store at ``path``.

    Texts are shuffled once and encoded in the write tasks. A null or empty text yields only
    ``end_id``. Null document ids sort first, ties are broken by text hash, and duplicate rows are
    kept. Empty input produces an empty store. Only the driver reads ``tokenizer_file``.
    """
    spark = docs.sparkSession
    get_encoder = word_cache.broadcast_encoder(
        spark, TextEncoder, Path(tokenizer_file).read_bytes()
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in arrays.slice_batches(batches, _SLICE_BYTES):
            ids, offsets = get_encoder().encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": batch["shard"],
                    "offset": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": arrays.to_list_array(ids, offsets),
                }
            )
            tokens_written += len(ids)

    sort_keys = ["doc_id", F.xxhash64("text"), "copy"]
    (
        _salt_hot_ids(corpus.select_id_and_text(docs))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("shard", F.spark_partition_id())
        .mapInArrow(encode_partition, _TOKENS_SCHEMA)
        .write.options(**layout.options())
        .orc(f"{path}/tokens")
    )
    shard_sizes = (
        _read_token_table(spark, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
    )
    shard_start = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.orc(
        f"{path}/shards"
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``token_ids``.

    Filters on ``doc_id`` are pushed down to ORC, whose indexes prune stripes and row groups.
    """
    shards = spark.read.schema(_SHARDS_SCHEMA).orc(f"{path}/shards")
    start = (F.col("shard_start") + F.col("offset")).alias("start")
    joined_df = lookup_join(_read_token_table(spark, path), shards, "shard")
    return joined_df.select("doc_id", start, "n_tokens", "token_ids")


def ids_crc32(token_ids: Column) -> Column:
    """Compute the unsigned CRC-32 of token ids serialised as little-endian 32-bit integers."""

    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.values.to_numpy().astype("<i4", copy=False)
        crcs = [
            zlib.crc32(ids[start:end])
            for start, end in pairwise(id_lists.offsets.to_pylist())
        ]
        return pa.array(crcs, pa.int64())

    return F.arrow_udf(compute_checksums, "long")(token_ids)


def _salt_hot_ids(texts: DataFrame) -> DataFrame:
    """Salt duplicate rows of hot ids with a ``copy`` index so they can be spread across shards."""
    hot_keys = find_hot_keys(texts, "doc_id")
    unsalted_df = texts.withColumn("copy", F.lit(0))
    if not hot_keys.by_salts:
        return unsalted_df
    is_hot = hot_keys.salts("doc_id") > 1
    hot_counts = (
        texts.filter(is_hot).groupBy("doc_id", "text").agg(F.count("*").alias("copy"))
    )
    return unsalted_df.filter(~is_hot).unionByName(
        repeat_rows_with_index(hot_counts, "copy")
    )


def _read_token_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).orc(f"{path}/tokens")
