"""Encode text as token ids using a ``tokenizers`` definition file."""

from __future__ import annotations

import json
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from perdiem.llm import arrays
from perdiem.llm.word_cache import WordCache

_CACHE_BYTES = 96 << 20

_IS_ASCII_LETTER = np.array([bytes([code]).isalpha() for code in range(256)])
# UTF-8 whitespace is either an ASCII byte up to 0x20 or starts with one of these four lead bytes.
_IS_VISIBLE_LEAD_BYTE = ~np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


class TextEncoder:
    """Encodes full texts with ``tokenizers``, without adding or recognising special tokens.

    A plain byte-level tokenizer never merges across words, so each distinct word is encoded once
    and cached. Other tokenizers receive the texts unchanged.
    """

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_plain_byte_level(self._tokenizer)
        self._words = WordCache(self._encode_words, _CACHE_BYTES)
        # A byte-level token has one character per byte, so its length is its size in bytes.
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.bincount(
            [*vocabulary.values()], [*map(len, vocabulary)]
        ).astype(int)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated 32-bit token ids and the offsets of each text."""
        if self._by_word:
            data, offsets = arrays.flatten_bytes(texts)
            return self._words.ids(data, offsets, _mark_word_starts(data))
        encode = self._tokenizer.encode
        id_lists = [
            encode(text, add_special_tokens=False).ids
            for text in arrays.decode_strings(texts)
        ]
        return np.fromiter(chain(*id_lists), np.int32), arrays.sizes_to_offsets(
            list(map(len, id_lists))
        )

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode words, joining space-prefixed ones for speed since the tokenizer splits them."""
        texts = [""]
        for word in words:
            if word[0] == " " and word[1:2].isalnum():
                texts[-1] += word
            else:
                texts.append(word)
        encode = self._tokenizer.encode_batch_fast
        ids = np.array(
            encode([texts], is_pretokenized=True, add_special_tokens=False)[0].ids
        )
        word_offsets = arrays.sizes_to_offsets([len(word.encode()) for word in words])
        offsets = np.searchsorted(
            arrays.sizes_to_offsets(self._token_bytes[ids]), word_offsets
        )
        return arrays.to_binary_array(ids.astype(np.int32), offsets).to_pylist()


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Check that the tokenizer splits only on the byte-level regex and adds no token affixes."""
    if tokenizer.normalizer is not None or tokenizer.pre_tokenizer is None:
        return False
    pre_tokenizer_config = json.loads(tokenizer.pre_tokenizer.__getstate__())
    expected_config = {
        "type": "ByteLevel",
        "use_regex": True,
        "add_prefix_space": False,
    }
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        expected_config.items() <= pre_tokenizer_config.items()
        and all(token.special for token in added_tokens)
        and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
        and "".join(tokenizer.encode("xqzj", add_special_tokens=False).tokens) == "xqzj"
    )


def _mark_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of positions where the byte-level regex splits regardless of context.

    These are spaces before a visible character, and ASCII non-letters after an ASCII letter.
    """
    is_letter = _IS_ASCII_LETTER[data]
    is_start = np.zeros(len(data), bool)
    is_start[:-1] = (data[:-1] == ord(" ")) & _IS_VISIBLE_LEAD_BYTE[data[1:]]
    is_start[1:] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    return is_start
