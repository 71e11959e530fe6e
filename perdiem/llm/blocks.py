"""Store a corpus as compressed blocks of whole documents and count keys across all blocks.

Most n-grams and substrings of a corpus are unique and cannot match anything. Global counts let each
block process only its duplicate keys, at a shuffle cost of about four bytes per key. Counts are
pre-aggregated per block, so even a key present in every document is shuffled once per block, and
very large numbers of blocks use tree aggregation. A large corpus has more buckets than a block has
keys, so keys are routed through coarser intermediate buckets to keep the shuffle batched.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perdiem.llm import arrays
from perdiem.session import overridden
from perdiem.workspace import ScratchDirectory

BLOCK_BYTES = 2 << 20

CountLookup = Callable[[np.ndarray], np.ndarray]

_SUBKEY_BITS = 32
_KEYS_PER_ROW = 16
_KEYS_PER_BUCKET = 1 << 20
_BUCKETS_PER_PARTITION = 4
_BLOCKS_PER_SUM = 1 << 20
_PARTIAL_COUNTS_SCHEMA = "bucket long, block long, names binary, counts binary"
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 16 << 20,
    "parquet.enable.dictionary": False,
    "parquet.page.size.row.check.min": 1,
}


@contextmanager
def working_space(spark: SparkSession) -> Iterator[ScratchDirectory]:
    """Yield a scratch directory, with shuffle files cleaned up after each table is written."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with overridden(spark, cleanup_conf), ScratchDirectory(spark) as scratch:
        yield scratch


def store_blocks(
    rows: DataFrame, scratch: ScratchDirectory, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Pack rows with a ``text`` column into a table of ``block`` id, text ``size`` and ``content``.

    The table is materialized, so block ids and row positions are stable across tasks and retries.
    """

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in arrays.slice_batches(batches, block_bytes):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch)
            text_bytes = len(arrays.flatten_bytes(batch["text"])[0])
            yield pa.record_batch(
                {"size": [text_bytes], "content": [sink.getvalue().to_pybytes()]}
            )

    blocks_df = rows.mapInArrow(serialize_blocks, "size long, content binary")
    return scratch.store(
        blocks_df.withColumn("block", F.monotonically_increasing_id()),
        _LARGE_ROW_WRITE_OPTIONS,
    )


def map_blocks(
    blocks_df: DataFrame,
    side_input_df: DataFrame,
    work: Callable[[int, pa.RecordBatch, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup on ``block`` and call ``work`` with each block's id, rows and side input."""

    def process_block(block_table: pa.Table, side_input: pa.Table) -> pa.Table:
        rows = pa.ipc.open_stream(
            block_table["content"][0].as_buffer()
        ).read_next_batch()
        return work(block_table["block"][0].as_py(), rows, side_input)

    return (
        blocks_df.groupBy("block")
        .cogroup(side_input_df.groupBy("block"))
        .applyInArrow(process_block, schema)
    )


def map_with_global_counts(
    blocks_df: DataFrame,
    keys_of: Callable[[pa.RecordBatch], np.ndarray],
    keys_per_byte: float,
    work: Callable[[int, pa.RecordBatch, CountLookup], pa.Table],
    schema: str,
) -> DataFrame:
    """Count keys across all blocks, then call ``work`` for each block.

    ``keys_of`` must return uniformly distributed 64-bit keys. The last argument to ``work`` looks
    up the global counts of that block's keys. Keys are truncated for the shuffle, so about one
    count in 4,000 is inflated by a collision. Counts are never underestimated and are consistent
    across blocks. ``keys_per_byte`` is an estimate used only to size the tasks.
    """
    n_blocks, total_bytes = blocks_df.agg(F.count("*"), F.sum("size")).first()
    n_partitions = int(blocks_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    estimated_keys = (total_bytes or 0) * keys_per_byte
    n_buckets = max(
        n_partitions * _BUCKETS_PER_PARTITION, estimated_keys / _KEYS_PER_BUCKET
    )
    bucket_bits = math.ceil(math.log2(n_buckets))
    dropped_bits = 64 - _SUBKEY_BITS - bucket_bits
    level = _AggregationLevel(_SUBKEY_BITS + bucket_bits).narrowed(
        BLOCK_BYTES * keys_per_byte
    )

    def count_block_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, content in zip(batch["block"], batch["content"]):
                rows = pa.ipc.open_stream(content.as_buffer()).read_next_batch()
                keys, counts = np.unique(
                    keys_of(rows) >> dropped_bits, return_counts=True
                )
                yield from level.tallies(block_id, keys, counts).to_batches()

    def process_with_counts(
        block_id: int, rows: pa.RecordBatch, global_counts: pa.Table
    ) -> pa.Table:
        return work(
            block_id,
            rows,
            lambda keys: level.counts(global_counts, keys >> dropped_bits),
        )

    global_counts_df = _resolve_global_counts(
        blocks_df.mapInArrow(count_block_keys, _PARTIAL_COUNTS_SCHEMA), level, n_blocks
    )
    return map_blocks(blocks_df, global_counts_df, process_with_counts, schema)


def _resolve_global_counts(
    partial_counts_df: DataFrame, level: _AggregationLevel, n_blocks: int
) -> DataFrame:
    """Replace partial counts with global counts, keeping only keys that occur more than once.

    If a bucket has too many keys or source blocks for one task, blocks are grouped and aggregated
    recursively into finer buckets, and the totals are propagated back to each block.
    """
    n_groups = max(
        math.ceil(n_blocks / _BLOCKS_PER_SUM), 2 ** (level.name_bits - _SUBKEY_BITS)
    )
    if n_groups == 1:
        return partial_counts_df.groupBy("bucket").applyInArrow(
            lambda table: level.totalled(table), _PARTIAL_COUNTS_SCHEMA
        )
    next_level = level.narrowed(_KEYS_PER_BUCKET)

    def aggregate_group(partial_counts: pa.Table) -> pa.Table:
        keys, totals, _ = level.summed(partial_counts)
        return next_level.tallies(partial_counts["group"][0], keys, totals)

    def propagate_counts(partial_counts: pa.Table, global_counts: pa.Table) -> pa.Table:
        return level.answer(
            partial_counts, next_level.counts(global_counts, level.keys(partial_counts))
        )

    group_id = F.pmod(F.xxhash64("block"), F.lit(n_groups))
    grouped_partials = partial_counts_df.withColumn("group", group_id).groupBy(
        "bucket", "group"
    )
    global_counts_df = _resolve_global_counts(
        grouped_partials.applyInArrow(aggregate_group, _PARTIAL_COUNTS_SCHEMA),
        next_level,
        n_groups,
    )
    parent_bucket = F.shiftright("bucket", level.name_bits - next_level.name_bits)
    grouped_totals = global_counts_df.withColumn("wider", parent_bucket).groupBy(
        "wider", "block"
    )
    return grouped_partials.cogroup(grouped_totals).applyInArrow(
        propagate_counts, _PARTIAL_COUNTS_SCHEMA
    )


@dataclass(frozen=True)
class _AggregationLevel:
    """One level of the aggregation tree.

    The low ``name_bits`` of a key are its subkey (the ``names`` column); the rest are its bucket.
    """

    name_bits: int

    def narrowed(self, keys_per_block: float) -> _AggregationLevel:
        """Return the finest level at which a block has enough keys per bucket to justify a row."""
        extra_bucket_bits = max(
            1, math.floor(math.log2(keys_per_block / _KEYS_PER_ROW))
        )
        return _AggregationLevel(max(_SUBKEY_BITS, self.name_bits - extra_bucket_bits))

    def tallies(
        self, block_id: pa.Scalar, keys: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Pack sorted, distinct keys and their counts into one row per bucket."""
        starts = np.flatnonzero(arrays.mark_changes(keys >> self.name_bits))
        buckets = (keys[starts] >> self.name_bits).astype(np.int64)
        id_table = pa.table(
            {"bucket": buckets, "block": pa.repeat(block_id, len(starts))}
        )
        subkeys = keys & (2**self.name_bits - 1)
        return self._packed(id_table, subkeys, counts, np.append(starts, len(keys)))

    def keys(self, counts_table: pa.Table) -> np.ndarray:
        subkeys, _, offsets = self._unpacked(counts_table)
        buckets = counts_table["bucket"].to_numpy().astype(np.uint64)
        return np.repeat(buckets, np.diff(offsets)) << self.name_bits | subkeys

    def summed(
        self, partial_counts: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return one bucket's distinct keys, their total counts and the inverse indices."""
        subkeys, counts, _ = self._unpacked(partial_counts)
        unique_subkeys, inverse = np.unique(subkeys, return_inverse=True)
        bucket_prefix = np.uint64(partial_counts["bucket"][0].as_py() << self.name_bits)
        return (
            bucket_prefix | unique_subkeys,
            np.minimum(np.bincount(inverse, counts), 2**32 - 1),
            inverse,
        )

    def totalled(self, partial_counts: pa.Table) -> pa.Table:
        """Sum all partial counts of a bucket and return each block's duplicate keys with totals."""
        _, totals, inverse = self.summed(partial_counts)
        return self.answer(partial_counts, totals[inverse])

    def answer(self, partial_counts: pa.Table, totals: np.ndarray) -> pa.Table:
        subkeys, _, offsets = self._unpacked(partial_counts)
        duplicate_indices = np.flatnonzero(totals > 1)
        offsets = np.searchsorted(duplicate_indices, offsets)
        id_table = partial_counts.select(["bucket", "block"])
        global_counts = self._packed(
            id_table, subkeys[duplicate_indices], totals[duplicate_indices], offsets
        )
        return global_counts.filter(np.diff(offsets) > 0)

    def counts(self, global_counts: pa.Table, keys: np.ndarray) -> np.ndarray:
        """Look up keys in the global counts for one block or group. Missing keys default to 1."""
        if not len(global_counts):
            return np.ones(len(keys), np.uint32)
        global_counts = global_counts.sort_by("bucket")
        duplicate_keys, (_, counts, _) = self.keys(global_counts), self._unpacked(
            global_counts
        )
        indices = np.searchsorted(duplicate_keys[:-1], keys)
        return np.where(duplicate_keys[indices] == keys, counts[indices], 1)

    @property
    def _name_type(self) -> np.dtype:
        return np.min_scalar_type(2**self.name_bits - 1)

    def _packed(
        self,
        id_table: pa.Table,
        names: np.ndarray,
        counts: np.ndarray,
        offsets: np.ndarray,
    ) -> pa.Table:
        names = names.astype(self._name_type)
        counts = counts.astype(np.uint32)
        with_subkeys = id_table.append_column(
            "names", arrays.to_binary_array(names, offsets)
        )
        return with_subkeys.append_column(
            "counts", arrays.to_binary_array(counts, offsets)
        )

    def _unpacked(
        self, counts_table: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        subkeys, _ = arrays.flatten_bytes(counts_table["names"])
        counts, offsets = arrays.flatten_bytes(counts_table["counts"])
        return subkeys.view(self._name_type), counts.view(np.uint32), offsets // 4
