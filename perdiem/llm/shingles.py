"""Shingle sets (word n-grams as 64-bit hashes) and their prefixes in ascending frequency order."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from perdiem.llm import arrays
from perdiem.llm.blocks import CountLookup

SUFFIX_CELLS = 16

SETS_SCHEMA = "doc_id long, text_hash long, size long, set binary, shared binary"
PREFIXES_SCHEMA = (
    "shingle long, position long, size long, class long, suffix array<int>"
)


def build_shingle_sets(
    texts: pa.Array, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingles, and their offsets.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text of fewer than ``ngram_size``
    words produces a single shingle of all its words, and a text without words produces none.
    """
    data, text_offsets = arrays.flatten_bytes(texts)
    starts, ends = arrays.find_true_runs(~arrays.IS_SPACE[data], text_offsets)
    word_hashes = arrays.hash_spans(arrays.LOWER_ASCII[data], starts, ends)
    word_offsets = np.searchsorted(starts, text_offsets)
    n_words = np.diff(word_offsets)

    # Zero-pad each text so that shingles never span two texts and short texts fill one shingle.
    padded_offsets = arrays.sizes_to_offsets(n_words + ngram_size)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[
        np.arange(len(starts)) + ngram_size * arrays.parent_indices(word_offsets)
    ] = word_hashes
    ngram_hashes = padded
    for step in range(1, ngram_size):
        ngram_hashes = arrays.mix64(ngram_hashes[:-1]) + padded[step:]

    sizes = np.maximum(n_words - ngram_size + 1, np.minimum(n_words, 1))
    offsets = arrays.sizes_to_offsets(sizes)
    shingles = ngram_hashes[
        np.repeat(padded_offsets[:-1], sizes) + arrays.places(offsets)
    ]
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_new = arrays.mark_changes(shingles)
    is_new[offsets[:-1][sizes > 0]] = True
    distinct_idx = np.flatnonzero(is_new)
    return shingles[distinct_idx], np.searchsorted(distinct_idx, offsets)


def build_ordered_sets(
    rows: pa.RecordBatch, get_counts: CountLookup, ngram_size: int, least: Fraction
) -> pa.Table:
    """Return each row's shingle set ``size``, plus the set itself if it is a match candidate.

    In ascending frequency order, a set starts with the shingles unique to it. If they fill its
    whole prefix, it cannot reach the similarity threshold ``least``. Otherwise ``set`` holds its
    digest, and ``shared`` holds its non-unique shingles, ordered by document frequency.
    """
    shingles, offsets = build_shingle_sets(rows["text"], ngram_size)
    frequencies = get_counts(shingles)
    sizes = np.diff(offsets)
    n_shared = np.diff(np.searchsorted(np.flatnonzero(frequencies > 1), offsets))
    is_candidate = (sizes > 0) & (
        n_shared * least.denominator >= sizes * least.numerator
    )

    digests = [None] * len(rows)
    shared = [None] * len(rows)
    for row in np.flatnonzero(is_candidate):
        row_slice = slice(offsets[row], offsets[row + 1])
        frequency_order = np.argsort(frequencies[row_slice], kind="stable")
        digests[row] = xxhash.xxh3_128_digest(shingles[row_slice])
        shared[row] = shingles[row_slice][frequency_order[-n_shared[row] :]].tobytes()
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "text_hash": rows["text_hash"],
            "size": sizes,
            "set": pa.array(digests, pa.binary()),
            "shared": pa.array(shared, pa.binary()),
        }
    )


def prefixes(
    least: Fraction, classes: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit the shared shingles in each set's prefix of length ``size - ceil(least * size) + 1``.

    Each row includes the shingle's ``position`` and its ``suffix``: a histogram of the shingles
    after it, over ``SUFFIX_CELLS`` hash buckets.
    """
    for batch in arrays.slice_batches(classes, column="shared"):
        data, offsets = arrays.flatten_bytes(batch["shared"])
        shingles = data.view(np.int64)
        offsets = offsets // 8
        set_idx = arrays.parent_indices(offsets)
        size = batch["size"].to_numpy()[set_idx]
        end = offsets[1:][set_idx]
        remaining = end - np.arange(len(shingles))
        prefix_idx = np.flatnonzero(
            remaining * least.denominator >= size * least.numerator
        )

        buckets = shingles % SUFFIX_CELLS
        suffix = np.empty((len(prefix_idx), SUFFIX_CELLS), np.int32)
        for bucket in range(SUFFIX_CELLS):
            running_count = np.cumsum(buckets == bucket)
            suffix[:, bucket] = (
                running_count[end[prefix_idx] - 1] - running_count[prefix_idx]
            )
        yield pa.record_batch(
            {
                "shingle": shingles[prefix_idx],
                "position": (size - remaining)[prefix_idx],
                "size": size[prefix_idx],
                "class": batch["class"].take(set_idx[prefix_idx]),
                "suffix": arrays.to_list_array(
                    suffix.ravel(), np.arange(len(prefix_idx) + 1) * SUFFIX_CELLS
                ),
            }
        )


def overlaps(pairs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``one_shared`` and ``other_shared`` with their intersection size, ``overlap``."""
    shared_cols = ["one_shared", "other_shared"]
    for batch in pairs:
        left, right = (
            (np.frombuffer(value.as_buffer(), np.int64) for value in batch[col])
            for col in shared_cols
        )
        overlap_sizes = [
            len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(left, right)
        ]
        yield batch.drop_columns(shared_cols).append_column(
            "overlap", pa.array(overlap_sizes, pa.int64())
        )
