"""Bloom filter for skipping the shuffle on rows that a join or aggregation would not change."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perdiem.operators.joins import get_broadcast_threshold
from perdiem.workspace import ScratchDirectory

_HASH_COLUMN = "_sieve_hash"
_WORD_COLUMN = "_sieve_word"
_BITS_COLUMN = "_sieve_bits"

# The low 18 bits of a key's hash select three bits in a 64-bit word; the rest are the word index.
_BIT_SHIFTS = (0, 6, 12)
_WORD_SHIFT = 18
_BROADCAST_BYTES_PER_WORD = 128


class BloomFilter:
    """A Bloom filter over the keys in ``rows``, or only the duplicate keys if ``repeated`` is set.

    Null is treated as a key. The filter is materialized as a table that stays within the broadcast
    threshold regardless of key count. More keys only raise the false positive rate, which is
    about 2% at three million keys.
    """

    def __init__(
        self,
        scratch: ScratchDirectory,
        rows: DataFrame,
        key: Sequence[str],
        repeated: bool = False,
    ):
        num_words = max(
            1, get_broadcast_threshold(scratch.spark) // _BROADCAST_BYTES_PER_WORD
        )
        self._hash = F.pmod(F.xxhash64(*key), F.lit(num_words << _WORD_SHIFT)).alias(
            _HASH_COLUMN
        )
        hashes_df = rows.select(self._hash)
        if repeated:
            hashes_df = (
                hashes_df.groupBy(_HASH_COLUMN).count().filter(F.col("count") > 1)
            )
        self._words = scratch.store(
            hashes_df.groupBy(_word_index()).agg(
                F.bit_or(_bit_mask()).alias(_BITS_COLUMN)
            )
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches, without a shuffle."""
        hashed_df = rows.select("*", self._hash).select("*", _word_index())
        joined_df = hashed_df.join(F.broadcast(self._words), _WORD_COLUMN, "left")
        might_match = (
            F.coalesce(_BITS_COLUMN, F.lit(0)).bitwiseAND(_bit_mask()) == _bit_mask()
        )
        return joined_df.filter(might_match).select(rows.columns), joined_df.filter(
            ~might_match
        ).select(rows.columns)


def _word_index() -> Column:
    return F.shiftright(_HASH_COLUMN, _WORD_SHIFT).alias(_WORD_COLUMN)


def _bit_mask() -> Column:
    bit_positions = (
        f"int(shiftright({_HASH_COLUMN}, {shift}) & 63)" for shift in _BIT_SHIFTS
    )
    return F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
