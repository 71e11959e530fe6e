"""Cache token ids per distinct word, since a few words make up most of a corpus."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from perdiem.llm import arrays

Encoder = TypeVar("Encoder")

_BYTES_PER_ENTRY = 110
_WORDS_PER_CALL = 512


class WordCache:
    """Caches the packed 32-bit ids that ``encode`` returns per word, up to about ``max_bytes``."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]], max_bytes: int):
        self._encode, self._max_bytes = encode, max_bytes
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def ids(
        self, data: np.ndarray, offsets: np.ndarray, is_boundary: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text offsets. No token may cross an ``is_boundary`` position."""
        is_boundary = np.append(is_boundary, True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = arrays.to_binary_array(data, boundaries).dictionary_encode()
        distinct_word_ids = pa.array(
            self._ids_of(words.dictionary.to_pylist()), pa.large_binary()
        )
        ids, word_offsets = arrays.flatten_bytes(distinct_word_ids.take(words.indices))
        return (
            ids.view(np.int32),
            word_offsets[np.searchsorted(boundaries, offsets)] // 4,
        )

    def _ids_of(self, words: list[bytes]) -> list[bytes]:
        if self._known_bytes > self._max_bytes:
            self._known, self._known_bytes = {}, 0
        ids_per_word = list(map(self._known.get, words))
        miss_indices = [i for i, ids in enumerate(ids_per_word) if ids is None]
        for start in range(0, len(miss_indices), _WORDS_PER_CALL):
            batch_indices = miss_indices[start : start + _WORDS_PER_CALL]
            encoded = self._encode(
                [words[i].decode(errors="replace") for i in batch_indices]
            )
            for i, ids in zip(batch_indices, encoded):
                ids_per_word[i] = self._known[words[i]] = ids
                self._known_bytes += len(words[i]) + len(ids) + _BYTES_PER_ENTRY
        return ids_per_word


def broadcast_encoder(
    spark: SparkSession, encoder_factory: Callable[[bytes], Encoder], model: bytes
) -> Callable[[], Encoder]:
    """Broadcast a model and return a getter that lazily builds one encoder per worker.

    Python workers keep broadcast values between tasks, so the encoder's cache is reused too.
    """
    broadcast = spark.sparkContext.broadcast({"model": model})

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = encoder_factory(broadcast.value["model"])
        return broadcast.value["encoder"]

    return get_encoder
