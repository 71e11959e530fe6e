"""SentencePiece encoding and decoding of whole documents, without a shuffle.

The ``sentencepiece`` library provides the vocabulary and normalisation; ``viterbi`` handles
segmentation. Null texts and null id lists are treated as empty. Rows are processed independently,
so null document ids and repeated rows are preserved. Empty input gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from perdiem.llm import arrays, corpus, word_cache
from perdiem.llm.viterbi import StreamingViterbi, Vocabulary

_SPACE_MARKER = "▁"
_CACHE_BYTES = 32 << 20
_SLICE_BYTES = 1 << 20


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Return each row's ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` is true if the ids decode to exactly the original text. It is false when
    normalisation changes the text or the text contains U+2581, the space marker. No BOS or EOS
    token is added. ``model_file`` is read only on the driver.
    """
    get_codec = word_cache.broadcast_encoder(
        docs.sparkSession, SentencePieceCodec, Path(model_file).read_bytes()
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, _SLICE_BYTES):
            texts = arrays.decode_strings(batch["text"])
            token_ids = get_codec().encode(texts)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "token_ids": token_ids,
                    "n_tokens": token_ids.value_lengths().cast(pa.int64()),
                    "round_trip": [
                        text == decoded
                        for text, decoded in zip(texts, get_codec().decode(token_ids))
                    ],
                }
            )

    schema = "doc_id long, token_ids array<int>, n_tokens long, round_trip boolean"
    return corpus.select_id_and_text(docs).mapInArrow(encode_batches, schema)


def decode_documents(encoded_docs: DataFrame, model_file: str) -> DataFrame:
    """Decode ``token_ids`` and return each row's ``doc_id`` and ``text``.

    Control ids produce no output, null and out-of-vocabulary ids decode to the unknown piece, and
    invalid UTF-8 bytes decode to U+FFFD.
    """
    get_codec = word_cache.broadcast_encoder(
        encoded_docs.sparkSession, SentencePieceCodec, Path(model_file).read_bytes()
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array(get_codec().decode(batch["token_ids"]), pa.string())
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    token_ids = F.coalesce(F.col("token_ids").cast("array<int>"), F.array()).alias(
        "token_ids"
    )
    rows = encoded_docs.select(corpus.doc_id().alias("doc_id"), token_ids)
    return rows.mapInArrow(decode_batches, "doc_id long, text string")


class SentencePieceCodec:
    """Encoder and decoder for a serialised unigram or BPE model without user-defined symbols."""

    def __init__(self, model: bytes):
        self._model = SentencePieceProcessor(model_proto=model)
        self._pieces = self._model.id_to_piece(
            list(range(self._model.get_piece_size()))
        )
        self._surfaces = pa.array(
            map(self._surface, range(len(self._pieces))), pa.large_binary()
        )
        self._adds_blank = self._model.normalize("a").startswith(_SPACE_MARKER)

        vocabulary = self._vocabulary()
        segmenter = StreamingViterbi(vocabulary)
        self._words = word_cache.WordCache(
            lambda uncached_words: [*map(segmenter.encode, uncached_words)],
            _CACHE_BYTES,
        )
        self._parting = _find_splittable_byte_pairs(vocabulary)

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Encode each text as a list of token ids.

        Texts are split between byte pairs that no piece spans. Every segmentation has a boundary
        there, so the Viterbi search can run on each part independently.
        """
        normalised = [
            self._model.normalize(text).replace(_SPACE_MARKER, " ") for text in texts
        ]
        data, offsets = arrays.flatten_bytes(pa.array(normalised, pa.large_string()))
        is_boundary = self._parting[np.roll(data, 1).astype(np.uint16) << 8 | data]
        return arrays.to_list_array(*self._words.ids(data, offsets, is_boundary))

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        token_ids = id_lists.flatten().fill_null(-1).to_numpy()
        token_ids = np.where(
            (token_ids >= 0) & (token_ids < len(self._pieces)),
            token_ids,
            self._model.unk_id(),
        )
        data, byte_offsets = arrays.flatten_bytes(self._surfaces.take(token_ids))
        token_offsets = arrays.sizes_to_offsets(
            id_lists.value_lengths().to_numpy()
        ).tolist()
        texts = []
        for start, end in pairwise(token_offsets):
            first_nonempty = (
                np.searchsorted(byte_offsets, byte_offsets[start], "right") - 1
            )
            has_dummy_prefix = (
                self._adds_blank
                and first_nonempty < end
                and self._pieces[token_ids[first_nonempty]][0] == _SPACE_MARKER
            )
            text_bytes = data[
                byte_offsets[start] + has_dummy_prefix : byte_offsets[end]
            ]
            texts.append(text_bytes.tobytes().decode(errors="replace"))
        return texts

    def _surface(self, piece_id: int) -> bytes:
        if self._model.is_byte(piece_id):
            return bytes.fromhex(self._pieces[piece_id][3:5])
        if self._model.is_control(piece_id) or self._model.is_unknown(piece_id):
            return self._model.decode([piece_id]).encode()
        return self._pieces[piece_id].replace(_SPACE_MARKER, " ").encode()

    def _vocabulary(self) -> Vocabulary:
        model = self._model
        piece_ids = list(range(len(self._pieces)))
        predicates = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        is_special = np.any([predicate(piece_ids) for predicate in predicates], axis=0)
        normal_ids = np.flatnonzero(~is_special).tolist()
        piece_to_id = {
            self._pieces[piece_id].replace(_SPACE_MARKER, " "): piece_id
            for piece_id in normal_ids
        }
        scores = dict(zip(piece_to_id, model.get_score(list(piece_to_id.values()))))
        byte_ids = model.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        byte_ids = byte_ids if all(model.is_byte(byte_ids)) else ()
        return Vocabulary(
            piece_to_id, scores, self._is_byte_pair(), model.unk_id(), byte_ids
        )

    def _is_byte_pair(self) -> bool:
        """Return whether this is a BPE model.

        The library does not expose the model type, but only unigram models support n-best encoding.
        """
        try:
            self._model.nbest_encode_as_ids("a", 2)
        except RuntimeError:
            return True
        return False


def _find_splittable_byte_pairs(vocabulary: Vocabulary) -> np.ndarray:
    """Return a mask of byte pairs found in no piece whose second byte starts a UTF-8 character."""
    is_splittable = np.tile((np.arange(256) & 0xC0) != 0x80, 256)
    pairs = (pair for piece in vocabulary.ids for pair in pairwise(piece.encode()))
    is_splittable[[first << 8 | second for first, second in pairs]] = False
    return is_splittable
