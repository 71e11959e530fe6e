"""Vectorized helpers for processing text in Arrow batches on executors.

Ragged data is a flat array with ``offsets``: item ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

SLICE_BYTES = 1 << 19
SLICE_ROWS = 1 << 14

_BYTES = [bytes([code]) for code in range(256)]
LOWER_ASCII = np.frombuffer(b"".join(_BYTES).lower(), np.uint8)
IS_SPACE = np.array([byte.isspace() for byte in _BYTES])
IS_WORD_BYTE = np.array([byte.isalnum() or not byte.isascii() for byte in _BYTES])

_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_SPAN_BYTES = 64


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Slice batches to at most ``max_bytes`` of ``column``. An oversized row gets its own slice."""
    for batch in batches:
        _, offsets = flatten_bytes(batch[column])
        start = 0
        while start < len(batch):
            rows_within_limit = (
                np.searchsorted(offsets, offsets[start] + max_bytes, "right")
                - 1
                - start
            )
            n_rows = int(np.clip(rows_within_limit, 1, SLICE_ROWS))
            yield batch.slice(start, n_rows)
            start += n_rows


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of non-null string or binary values."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def decode_strings(texts: pa.Array) -> list[str]:
    """Decode non-null texts to Python strings, replacing invalid UTF-8 with U+FFFD."""
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def to_binary_array(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each item's numbers into one binary value, which Spark transfers as opaque bytes."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * flat.itemsize)
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(flat))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(flat: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)


def sizes_to_offsets(sizes: Iterable[int] | np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent item's index for each element of the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def places(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each element of the flat array within its parent item."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def mark_changes(values: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first value and every value that differs from its predecessor."""
    is_changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_changed[1:])
    return is_changed


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of maximal runs of True, split at item boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def read_leading_bytes(
    data: np.ndarray, starts: np.ndarray, byte_counts: np.ndarray | int
) -> np.ndarray:
    """Read up to eight bytes at each start offset as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return uint64_view[starts] & _PREFIX_MASKS[np.minimum(byte_counts, 8)]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    sizes = ends - starts
    hashes = mix64(sizes.astype(np.uint64))
    active_spans = np.flatnonzero(sizes <= _LONG_SPAN_BYTES)
    for offset in range(0, _LONG_SPAN_BYTES, 8):
        remaining_bytes = sizes[active_spans] - offset
        chunk = read_leading_bytes(data, starts[active_spans] + offset, remaining_bytes)
        hashes[active_spans] = mix64(hashes[active_spans] ^ chunk)
        active_spans = active_spans[remaining_bytes > 8]
    for span in np.flatnonzero(sizes > _LONG_SPAN_BYTES):
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes
