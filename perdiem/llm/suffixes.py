"""Suffix sorting by bucket-pointer refinement, and the anchors that partition it across tasks.

A window is a substring of the given ``length`` that lies within a single text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from perdiem.llm import arrays

_INITIAL_GRAM = 8
_SINGLETON_BUCKET = 0
_CHUNK_SIZE = 1 << 15
_BYTE_HASHES = arrays.mix64(np.arange(1, 257, dtype=np.uint64))
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def mark_duplicate_windows(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the positions whose window also occurs at another position.

    This is the suffix sort of Schuermann and Stoye (2007), stopped at depth ``length``. Suffixes
    are initially bucketed by their first q-gram, and each points to its bucket. Those that still
    share a bucket at the end start with identical windows. Only bytes are compared, never hashes.
    """
    bytes_left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    depth = min(_INITIAL_GRAM, length)
    suffixes = np.flatnonzero(bytes_left >= depth)
    pointers = _assign_bucket_pointers(
        len(data), suffixes, arrays.read_leading_bytes(data, suffixes, depth)
    )
    return _refine_buckets(pointers, bytes_left, depth, length) != _SINGLETON_BUCKET


def _refine_buckets(
    pointers: np.ndarray, bytes_left: np.ndarray, depth: int, length: int
) -> np.ndarray:
    """Split buckets of suffixes sharing a ``depth``-byte prefix until the depth is ``length``.

    A bucket is sorted by the pointers found at later offsets, as many as fit into one sort key.
    Each represents ``depth`` bytes, so reusing the updated pointers multiplies the depth on every
    pass. A suffix needs no more sorting once its own bucket or one at those offsets is a singleton.
    """
    if depth == length:
        return pointers
    bits = max(1, int(pointers.max(initial=0)).bit_length())
    next_depth = min(length, depth * (63 // bits))
    suffixes = np.flatnonzero(
        (pointers != _SINGLETON_BUCKET) & (bytes_left >= next_depth)
    )
    keys = pointers[suffixes]
    for offset in range(depth, next_depth, depth):
        offset_pointers = pointers[suffixes + min(offset, next_depth - depth)]
        is_tied = offset_pointers != _SINGLETON_BUCKET
        suffixes = suffixes[is_tied]
        keys = (keys << bits | offset_pointers)[is_tied]
    return _refine_buckets(
        _assign_bucket_pointers(len(pointers), suffixes, keys),
        bytes_left,
        next_depth,
        length,
    )


def _assign_bucket_pointers(
    size: int, suffixes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Sort suffixes by key, and number the non-singleton buckets starting from 1."""
    order = np.argsort(keys)
    is_start = arrays.mark_changes(keys[order])
    is_singleton = is_start & np.roll(is_start, -1)
    pointers = np.full(size, _SINGLETON_BUCKET)
    pointers[suffixes[order]] = np.where(
        is_singleton, _SINGLETON_BUCKET, np.cumsum(is_start & ~is_singleton)
    )
    return pointers


class AnchorSpans(NamedTuple):
    """Byte ranges of consecutive windows that share an anchor. Each window is in exactly one span.

    ``periodic`` lists the anchors for which a single span may contain the same window twice.
    """

    anchors: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    periodic: np.ndarray


def group_windows_by_anchor(
    data: np.ndarray, offsets: np.ndarray, length: int, gram_size: int
) -> AnchorSpans:
    """Group windows by anchor (minimizer): the minimum hash of their ``gram_size``-byte q-grams.

    Identical windows have the same anchor at any position, and adjacent windows usually share one.
    """
    change_points, anchors, periodic = _find_anchor_changes(data, length, gram_size)
    last_starts = offsets[1:] - length
    bounds = np.union1d(
        change_points, np.concatenate([offsets, np.maximum(last_starts + 1, 0)])
    )
    fits_in_text = (
        bounds[:-1] <= last_starts[np.searchsorted(offsets, bounds[:-1], "right") - 1]
    )
    starts = bounds[:-1][fits_in_text]
    stops = bounds[1:][fits_in_text]

    # Periodic text keeps the same anchor throughout, so split spans to bound their size.
    split_offsets = arrays.sizes_to_offsets(-((starts - stops) // length))
    span_idx = arrays.parent_indices(split_offsets)
    starts = starts[span_idx] + arrays.places(split_offsets) * length
    stops = np.minimum(stops[span_idx], starts + length)
    anchors = anchors[np.searchsorted(change_points, starts, "right") - 1]
    return AnchorSpans(
        arrays.mix64(anchors), starts, stops + length - 1, arrays.mix64(periodic)
    )


def _find_anchor_changes(
    data: np.ndarray, length: int, gram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return anchor change positions, the new anchors, and anchors that recur within a window."""
    empty = np.empty(0, np.uint64)
    change_points = [np.empty(0, np.int64)]
    anchors = [empty]
    periodic = [empty]
    for start in range(0, len(data) - length + 1, _CHUNK_SIZE):
        hashes = _BYTE_HASHES[data[start : start + _CHUNK_SIZE + length]]
        for step in _doubling_steps(gram_size):
            hashes = (
                hashes[:-step] * np.uint64(pow(_HASH_MULTIPLIER, step, 2**64))
                + hashes[step:]
            )
        min_hashes = hashes
        for step in _doubling_steps(length - gram_size + 1):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        changed = arrays.mark_changes(min_hashes)
        change_points.append(start + np.flatnonzero(changed))
        anchors.append(min_hashes[changed])
        recurs_in_window = (
            hashes[: len(min_hashes) - 1] == min_hashes[:-1]
        ) & ~changed[1:]
        periodic.append(np.unique(min_hashes[:-1][recurs_in_window]))
    change_points = np.concatenate(change_points)
    anchors = np.concatenate(anchors)
    changed = arrays.mark_changes(anchors)
    return change_points[changed], anchors[changed], np.concatenate(periodic)


def _doubling_steps(width: int) -> list[int]:
    """Return the shifts that grow a rolling aggregate from one element to ``width`` elements."""
    return [
        min(1 << bit, width - (1 << bit)) for bit in range((width - 1).bit_length())
    ]
