"""Exact substring deduplication of a corpus, using a partitioned suffix sort.

A single suffix array would be many times the size of the corpus, and nearly all of its suffixes
would be unique. Instead, suffixes are bucketed by an anchor q-gram within their window, and a
global count filters out singleton buckets. The rest are shuffled to their buckets as text
segments, where bucket-pointer refinement sorts them to the depth of the window.

A hot bucket, such as that of a common line, has too many segments to load in one task. Its
identical segments are deduplicated, and the distinct ones are repartitioned by a longer q-gram.
Once the q-gram spans the whole window, a bucket holds only identical windows. Very large groups of
identical segments are also salted across tasks; one representative per salt is passed on, and the
representatives are compared in a later round.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perdiem.llm import arrays, blocks, corpus, suffixes
from perdiem.operators.frames import union_all
from perdiem.operators.joins import get_hot_key_threshold, lookup_join
from perdiem.workspace import ScratchDirectory

DEFAULT_LENGTH = 200
DEFAULT_SEGMENTS_PER_BUCKET = 4_096

_SORTED_BYTES = 1 << 16
_BATCH_ROWS = 10_000
_SEGMENT_SCHEMA = (
    "anchor long, content binary, block long, starts array<long>, size long"
)
_SEGMENT_ARROW_TYPES = (
    pa.int64(),
    pa.binary(),
    pa.int64(),
    pa.list_(pa.int64()),
    pa.int64(),
)
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


class _Segment(NamedTuple):
    """A string of ``size`` bytes that occurs at each offset in ``starts`` within a block.

    If ``content`` is None, the segment is a confirmed duplicate. If ``starts`` is empty, it has
    already been reported and is retained only so that other segments can match it.
    """

    anchor: int | None
    content: bytes | None
    block: int
    starts: list[int]
    size: int


def remove_duplicate_substrings(
    docs: DataFrame,
    length: int = DEFAULT_LENGTH,
    bucket_pieces: int = DEFAULT_SEGMENTS_PER_BUCKET,
) -> DataFrame:
    """Remove each byte covered by a ``length``-byte substring that also occurs anywhere else.

    Texts are treated as UTF-8 bytes. Matches may overlap or occur in the same text, but never span
    texts. All are found on the original input, and every occurrence is removed, even the first.
    Returns each row's ``doc_id``, ``n_bytes``, the removed ``spans`` as ``start`` and exclusive
    ``end``, and the ``kept`` bytes. Span boundaries may split a multi-byte character.
    ``bucket_pieces`` limits segments per bucket to bound task memory; it does not affect results.

    Ids only label rows, so they may be null, and duplicate rows count as duplicate text. Nothing
    is removed from null texts or those under ``length`` bytes. Empty input gives an empty result.
    """
    if length < 1:
        raise ValueError("A repeat is at least one byte long.")
    result_scratch = ScratchDirectory(docs.sparkSession)
    stored_blocks = blocks.store_blocks(corpus.select_id_and_text(docs), result_scratch)
    partitioner = _AnchorPartitioner(length, max(1, length // 5), bucket_pieces)
    with blocks.working_space(docs.sparkSession) as scratch:
        segments = blocks.map_with_global_counts(
            stored_blocks,
            keys_of=partitioner.anchors,
            keys_per_byte=2 / (length - partitioner.gram + 2),
            work=partitioner.suspect_pieces,
            schema=f"{_SEGMENT_SCHEMA}, crowd long",
        )
        duplicates_by_round = []
        while True:
            round_output = scratch.store(
                _in_buckets(segments).mapInArrow(partitioner.settle, _SEGMENT_SCHEMA)
            )
            duplicates_by_round.append(
                round_output.filter("content IS NULL").select("block", "starts", "size")
            )
            segments = round_output.filter("content IS NOT NULL")
            if not segments.count():
                break
            partitioner = partitioner.finer()
            segments = _mark_hot_anchors(segments, partitioner, scratch)
        repeats = result_scratch.store(union_all(duplicates_by_round))
    return blocks.map_blocks(
        stored_blocks,
        repeats,
        lambda _, rows, spans: _remove_spans(rows, spans),
        _RESULT_SCHEMA,
    )


def _in_buckets(pieces: DataFrame) -> DataFrame:
    """Repartition segments by bucket, and sort them so that identical segments are adjacent.

    Hot buckets are split by a salted content hash. ``crowd`` is the size of a segment's bucket if
    that bucket is hot, and otherwise 0.
    """
    is_hot = F.col("crowd") > 0
    salt = F.pmod(
        F.xxhash64("block"),
        F.ceil(F.col("crowd") / get_hot_key_threshold(pieces.sparkSession)),
    )
    bucket = F.when(is_hot, F.xxhash64("content", salt)).otherwise(F.col("anchor"))
    return (
        pieces.withColumns({"anchor": bucket, "crowded": is_hot})
        .drop("crowd")
        .repartition("anchor")
        .sortWithinPartitions("anchor", "crowded", "content")
    )


def _mark_hot_anchors(
    pieces: DataFrame, partitioner: _AnchorPartitioner, scratch: ScratchDirectory
) -> DataFrame:
    if partitioner.is_finest:
        return pieces.withColumn("crowd", F.lit(0))
    bucket_sizes = pieces.groupBy("anchor").agg(F.count("*").alias("crowd"))
    hot_anchors = scratch.store(
        bucket_sizes.filter(F.col("crowd") > partitioner.bucket_pieces)
    )
    return lookup_join(pieces, hot_anchors, "anchor", "left").fillna({"crowd": 0})


@dataclass(frozen=True)
class _AnchorPartitioner:
    """Task logic for one round of bucketing ``length``-byte windows by ``gram``-byte anchors."""

    length: int
    gram: int
    bucket_pieces: int

    @property
    def is_finest(self) -> bool:
        return self.gram == self.length

    def finer(self) -> _AnchorPartitioner:
        return replace(self, gram=self.length - (self.length - self.gram) // 4)

    def anchors(self, rows: pa.RecordBatch) -> np.ndarray:
        """Return one key per anchor span in a block, plus one for spans that may self-match."""
        spans = self._stretches(*arrays.flatten_bytes(rows["text"]))
        return np.concatenate([spans.anchors, spans.periodic])

    def suspect_pieces(
        self, block: int, rows: pa.RecordBatch, get_counts: blocks.CountLookup
    ) -> pa.Table:
        """Extract the spans whose anchor is not unique, merging identical ones into one segment."""
        data, offsets = arrays.flatten_bytes(rows["text"])
        anchors, starts, ends, _ = self._stretches(data, offsets)
        candidates = np.stack([anchors.view(np.int64), starts, ends], axis=1)[
            get_counts(anchors) > 1
        ]
        text = data.tobytes()
        occurrences = defaultdict(list)
        for anchor, start, end in candidates.tolist():
            occurrences[anchor, text[start:end]].append(start)
        segments = _to_record_batch(
            [
                _Segment(*key, block, pos, len(key[1]))
                for key, pos in occurrences.items()
            ]
        )
        bucket_sizes = get_counts(segments["anchor"].to_numpy().view(np.uint64)).astype(
            np.int64
        )
        is_hot = (bucket_sizes > self.bucket_pieces) & (not self.is_finest)
        return pa.table(segments).append_column(
            "crowd", pa.array(bucket_sizes * is_hot)
        )

    def settle(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit the duplicates in sorted buckets, and re-anchor hot buckets for the next round."""
        buffer: list[_Segment] = []
        for segment in self._outcomes(_iter_segments(batches)):
            buffer.append(segment)
            if len(buffer) == _BATCH_ROWS:
                yield _to_record_batch(buffer)
                buffer = []
        yield _to_record_batch(buffer)

    def _outcomes(
        self, rows: Iterator[tuple[tuple[int, bool], _Segment]]
    ) -> Iterator[_Segment]:
        handlers = {False: self._sort_suffixes, True: self.finer()._deal_again}
        pending = defaultdict(list)
        pending_bytes = defaultdict(int)
        for (_, is_hot), bucket_rows in groupby(rows, itemgetter(0)):
            distinct = []
            for segment in _deduplicate_segments(segment for _, segment in bucket_rows):
                if segment.content is not None:
                    distinct.append(segment)
                elif segment.starts:
                    yield segment
            if is_hot or any(segment.starts for segment in distinct):
                pending[is_hot] += distinct
                pending_bytes[is_hot] += sum(segment.size for segment in distinct)
            if pending_bytes[is_hot] >= _SORTED_BYTES:
                yield from handlers[is_hot](pending.pop(is_hot))
                pending_bytes[is_hot] = 0
        for is_hot, segments in pending.items():
            yield from handlers[is_hot](segments)

    def _sort_suffixes(self, pieces: list[_Segment]) -> Iterator[_Segment]:
        data, offsets = arrays.flatten_bytes(
            pa.array([segment.content for segment in pieces])
        )
        starts, stops = arrays.find_true_runs(
            suffixes.mark_duplicate_windows(data, offsets, self.length), offsets
        )
        for subsegment in _slice_segments(
            pieces, offsets, starts, stops + self.length - 1
        ):
            yield _as_duplicate(subsegment)

    def _deal_again(self, pieces: list[_Segment]) -> Iterator[_Segment]:
        data, offsets = arrays.flatten_bytes(
            pa.array([segment.content for segment in pieces])
        )
        anchors, starts, ends, _ = self._stretches(data, offsets)
        subsegments = _slice_segments(pieces, offsets, starts, ends)
        for anchor, subsegment in zip(anchors.view(np.int64).tolist(), subsegments):
            yield subsegment._replace(anchor=anchor)

    def _stretches(self, data: np.ndarray, offsets: np.ndarray) -> suffixes.AnchorSpans:
        return suffixes.group_windows_by_anchor(data, offsets, self.length, self.gram)


def _deduplicate_segments(pieces: Iterable[_Segment]) -> Iterator[_Segment]:
    """Report segments with repeated content as duplicates, and yield each distinct content once."""
    for _, group in groupby(pieces, attrgetter("content")):
        first = next(group)
        is_duplicate = len(first.starts) > 1
        for segment in group:
            is_duplicate = True
            yield _as_duplicate(segment)
        if is_duplicate:
            yield _as_duplicate(first)
        yield first._replace(starts=[]) if is_duplicate else first


def _as_duplicate(segment: _Segment) -> _Segment:
    return _Segment(None, None, segment.block, segment.starts, segment.size)


def _slice_segments(
    pieces: list[_Segment], offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[_Segment]:
    """Yield a new segment for each byte range of the concatenated segment contents."""
    parent_indices = np.searchsorted(offsets, starts, "right") - 1
    ranges = np.column_stack(
        [parent_indices, starts - offsets[parent_indices], ends - starts]
    )
    for parent_idx, offset, size in ranges.tolist():
        parent = pieces[parent_idx]
        new_starts = [start + offset for start in parent.starts]
        yield _Segment(
            None, parent.content[offset : offset + size], parent.block, new_starts, size
        )


def _iter_segments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, bool], _Segment]]:
    for batch in batches:
        segments = map(
            _Segment, *(batch[field].to_pylist() for field in _Segment._fields)
        )
        for segment, is_hot in zip(segments, batch["crowded"].to_pylist()):
            yield (segment.anchor, is_hot), segment


def _to_record_batch(pieces: list[_Segment]) -> pa.RecordBatch:
    columns = (
        [segment[i] for segment in pieces] for i in range(len(_SEGMENT_ARROW_TYPES))
    )
    return pa.record_batch(
        list(map(pa.array, columns, _SEGMENT_ARROW_TYPES)), names=_Segment._fields
    )


def _remove_spans(rows: pa.RecordBatch, repeats: pa.Table) -> pa.Table:
    data, offsets = arrays.flatten_bytes(rows["text"])
    is_removed = np.zeros(len(data), bool)
    for positions, size in zip(
        repeats["starts"].to_pylist(), repeats["size"].to_pylist()
    ):
        for start in positions:
            is_removed[start : start + size] = True

    starts, ends = arrays.find_true_runs(is_removed, offsets)
    span_offsets = np.searchsorted(starts, offsets)
    text_start = offsets[arrays.parent_indices(span_offsets)]
    spans = pa.StructArray.from_arrays(
        [starts - text_start, ends - text_start], ["start", "end"]
    )
    kept_offsets = offsets - arrays.sizes_to_offsets(ends - starts)[span_offsets]
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "n_bytes": np.diff(offsets),
            "spans": arrays.to_list_array(spans, span_offsets),
            "kept": arrays.to_binary_array(data[~is_removed], kept_offsets),
        }
    )
