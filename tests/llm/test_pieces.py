"""Tests for streaming Viterbi against SentencePiece, exhaustive search and round-trip decoding."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from perdiem.llm import pieces, queries, viterbi
from perdiem.llm.viterbi import StreamingViterbi, Vocabulary
from tests.llm.support import make_documents, in_order, edge_case_rows
from tests.support import make_dataframe, tuples

SCORES = st.dictionaries(st.text("abc", min_size=2, max_size=4), st.integers(-9, -1))


def vocabulary(scores: dict[str, int], byte_pair: bool) -> Vocabulary:
    scores = {"a": -4, "b": -5, "c": -6, **scores}
    return Vocabulary(
        {piece: n for n, piece in enumerate(scores)}, scores, byte_pair, len(scores)
    )


def segment_text(encoder: StreamingViterbi, vocab: Vocabulary, text: str) -> list[str]:
    return [
        [*vocab.ids, "?"][token_id]
        for token_id in np.frombuffer(encoder.encode(text), np.int32)
    ]


@pytest.fixture(scope="module")
def library(piece_model) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=piece_model)


@pytest.fixture(scope="module")
def codec(piece_model) -> pieces.SentencePieceCodec:
    return pieces.SentencePieceCodec(Path(piece_model).read_bytes())


@settings(deadline=None, max_examples=200)
@given(SCORES, st.lists(st.text("abc", max_size=30)))
def test_unigram_segmentation_is_optimal(scores, texts):
    vocab = vocabulary(scores, byte_pair=False)
    encoder = StreamingViterbi(vocab)
    for text in texts:
        best_scores = [0]
        for end in range(1, len(text) + 1):
            best_scores.append(
                max(
                    best_scores[start] + vocab.scores.get(text[start:end], -999)
                    for start in range(end)
                )
            )
        segments = segment_text(encoder, vocab, text)
        assert (
            "".join(segments) == text
            and sum(map(vocab.scores.get, segments)) == best_scores[-1]
        )


@settings(deadline=None, max_examples=200)
@given(SCORES, st.lists(st.text("abc?", max_size=30)))
def test_bpe_segmentation_matches_pair_merging(scores, texts):
    vocab = vocabulary(scores, byte_pair=True)
    encoder = StreamingViterbi(vocab)
    assert [segment_text(encoder, vocab, text) for text in texts] == list(
        map(vocab.merge_pairs, texts)
    )


def test_ids_are_emitted_exactly_when_all_paths_converge():
    encoder = StreamingViterbi(vocabulary({"ab": -1, "ba": -1}, byte_pair=False))
    ambiguous_text = "ab" * 5_000
    assert [len(ids) // 4 for ids in encoder.stream([ambiguous_text, "c", "a"])] == [
        0,
        5_001,
        0,
        1,
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text(st.sampled_from(" \nthenir.!é-") | st.characters(codec="utf-8")))
)
def test_arbitrary_text_ids_match_sentencepiece(library, codec, texts):
    ids = codec.encode(texts)
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert codec.decode(ids) == [text.replace("▁", " ") for text in texts]


def test_cache_eviction_does_not_change_ids(monkeypatch, library, piece_model, sample):
    monkeypatch.setattr(viterbi, "_REMEMBERED_STEPS", 50)
    monkeypatch.setattr(pieces, "_CACHE_BYTES", 1_000)
    codec = pieces.SentencePieceCodec(Path(piece_model).read_bytes())
    for text in sample.text[:10]:
        assert codec.encode([text]).to_pylist() == [library.encode(text)]


def test_sample_corpus_ids_match_sentencepiece(spark, library, sample_dir, sample):
    expected = zip(sample.index, library.encode(sample.text.tolist()))
    encoded = queries.piece_ids(spark, sample_dir)
    assert tuples(encoded) == [
        (doc_id, ids, len(ids), True) for doc_id, ids in expected
    ]


def test_edge_case_documents_round_trip(spark, library, piece_model):
    rows = [(doc_id, text or "") for doc_id, text in edge_case_rows()]
    encoded = pieces.encode_documents(
        make_documents(spark, [*edge_case_rows(), (99, "a▁b")]), piece_model
    )
    assert tuples(encoded.filter("NOT round_trip"), "doc_id") == [(99,)]
    lossless = encoded.filter("round_trip")
    assert tuples(lossless, "doc_id", "token_ids") == in_order(
        (n, library.encode(t)) for n, t in rows
    )
    assert tuples(pieces.decode_documents(lossless, piece_model)) == in_order(rows)


def test_decode_handles_null_special_and_invalid_ids(spark, library, piece_model):
    ids_with_bos_eos = [library.bos_id(), *library.encode("Hello"), library.eos_id()]
    id_lists = [
        None,
        [],
        ids_with_bos_eos,
        [None, -5, 10**6],
        [library.piece_to_id("<0xC3>")],
    ]
    encoded = make_dataframe(
        spark, "doc_id long, token_ids array<int>", enumerate(id_lists)
    )
    expected_texts = ["", "", "Hello", library.decode([library.unk_id()] * 3), "�"]
    assert tuples(pieces.decode_documents(encoded, piece_model)) == list(
        enumerate(expected_texts)
    )


def test_empty_input_round_trips(spark, piece_model):
    encoded = pieces.encode_documents(make_documents(spark, []), piece_model)
    assert pieces.decode_documents(encoded, piece_model).collect() == []
