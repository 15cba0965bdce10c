"""Test that encoding finds the optimal segmentation and decoding restores the original text exactly."""

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from graftwood.llm.double_array import DoubleArrayTrie
from graftwood.llm.jobs import PIECE_MODEL, piece_encodings
from graftwood.llm.sentence_pieces import (
    PieceVocabulary,
    decode_pieces,
    encode_pieces,
    load_vocabulary,
)
from tests.llm import brute_force
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_TEXTS, documents, read_rows

BYTE_TOKENS = [f"<0x{byte:02X}>" for byte in range(256)]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


@pytest.fixture(scope="module")
def vocabulary(model_file):
    return load_vocabulary(model_file)


def test_every_document_round_trips(spark, corpus, model_file):
    rows = piece_encodings(spark, corpus).toArrow().to_pylist()
    docs = read_rows(corpus, "documents")
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["token_ids"]) for row in rows
    )
    reference_tokenizer = sentencepiece.SentencePieceProcessor(model_file=model_file)
    decoded = [
        (str(row["doc_id"]), reference_tokenizer.decode(row["token_ids"]) or "")
        for row in rows
    ]
    assert sorted(decoded) == sorted(
        (str(doc["doc_id"]), doc["text"] or "") for doc in docs
    )


def test_stored_token_ids_decode_in_separate_job(spark, vocabulary, tmp_path):
    encode_pieces(documents(spark, EDGE_CASE_TEXTS), vocabulary).drop(
        "text"
    ).write.parquet(str(tmp_path / "ids"))
    decoded_df = decode_pieces(
        spark.read.parquet(str(tmp_path / "ids")), vocabulary
    ).select("doc_id", "decoded")
    assert [row.decoded for row in sorted(decoded_df.collect())] == [
        text or "" for text in EDGE_CASE_TEXTS
    ]


def test_segmentation_is_optimal_for_corpus_texts(tiny, vocabulary, model_file):
    reference_tokenizer = sentencepiece.SentencePieceProcessor(model_file=model_file)
    scores = {
        reference_tokenizer.id_to_piece(n)
        .replace("▁", " ")
        .encode(): vocabulary.scores[n]
        for n in range(259, 32_000)
    }
    texts = [doc["text"].encode() for doc in read_rows(tiny, "documents")[:10]] + [
        "  日本語 𓀀\t▁   x".encode()
    ]
    fallback_score = vocabulary.scores[vocabulary.byte_ids[0]]
    expected = [
        brute_force.compute_best_segmentation_score(b" " + text, scores, fallback_score)
        for text in texts
    ]
    assert vocabulary.encode(texts)["log_score"] == pytest.approx(expected)


@settings(max_examples=150, deadline=None)
@given(
    st.dictionaries(
        st.text("abé▁", min_size=1, max_size=4), st.floats(-12, -0.5), max_size=20
    ),
    st.lists(st.text("abé ▁\n", max_size=25), min_size=1, max_size=4),
)
def test_encoding_is_optimal_and_round_trips_for_any_vocabulary(pieces, texts):
    custom_vocab = PieceVocabulary(
        [*BYTE_TOKENS, *pieces], [0] * 256 + list(pieces.values())
    )
    encoded = custom_vocab.encode([text.encode() for text in texts])
    scores = {
        piece.replace("▁", " ").encode(): score for piece, score in pieces.items()
    }
    prefixed_texts = [f" {text}".encode() if text else b"" for text in texts]
    expected = [
        brute_force.compute_best_segmentation_score(
            data, scores, custom_vocab.scores[0]
        )
        for data in prefixed_texts
    ]
    assert [
        custom_vocab.scores[ids].sum() for ids in encoded["token_ids"].to_pylist()
    ] == pytest.approx(expected)
    assert custom_vocab.decode(encoded["token_ids"]) == texts


@given(st.sets(st.binary(min_size=1, max_size=3), max_size=60))
def test_trie_occurrences_match_brute_force(keys):
    entries = {key: index for index, key in enumerate(keys)}
    data = b"".join(keys)
    occurrences = DoubleArrayTrie(entries).occurrences(
        np.frombuffer(data, np.uint8), np.full(len(data), len(data))
    )
    actual = {
        (start, value)
        for _, starts, values in occurrences
        for start, value in zip(starts, values)
    }
    assert actual == {
        (start, entries[key])
        for start in range(len(data))
        for key in keys
        if data.startswith(key, start)
    }


@settings(max_examples=100, deadline=None)
@given(
    st.dictionaries(
        st.text("ab▁", min_size=1, max_size=5),
        st.sampled_from([-1.0, -2.0, -0.1, -0.3]),
        max_size=15,
    ),
    st.lists(st.text("ab ", max_size=120), min_size=1, max_size=6),
    st.integers(1, 70),
)
def test_windowed_encoding_matches_full_lattice(pieces, texts, window_bytes):
    full_lattice_vocab, windowed_vocab = (
        PieceVocabulary(
            [*BYTE_TOKENS, *pieces], [0] * 256 + list(pieces.values()), size
        )
        for size in (10**6, window_bytes)
    )
    data = [text.encode() for text in texts]
    assert (
        windowed_vocab.encode(data)["token_ids"]
        == full_lattice_vocab.encode(data)["token_ids"]
    )


def test_long_text_encoding_matches_per_word_encoding(vocabulary):
    data = LONG_TEXT[:300_000].encode()
    encoded_texts = vocabulary.encode([b"a", data, b""])
    encoded_words = vocabulary.encode(data.split(b" "))
    assert encoded_texts["token_ids"][1].values == encoded_words["token_ids"].flatten()
    assert encoded_texts["log_score"][1] == pytest.approx(
        encoded_words["log_score"].sum()
    )


@pytest.mark.parametrize(
    ("letters", "n_bytes"),
    [(b"-", 100_000), (b"abcdefghijklmnopqrstuvwxyz", 4_000_000)],
)
def test_peak_memory_is_bounded_for_text_without_spaces(vocabulary, letters, n_bytes):
    data = bytes(random.Random(1).choices(letters, k=n_bytes))
    tracemalloc.start()
    decoded = vocabulary.decode(vocabulary.encode([data])["token_ids"])
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert decoded == [data.decode()] and peak_bytes < 40 * 2**20 + 10 * n_bytes


def test_tie_break_prefers_longer_last_piece():
    custom_vocab = PieceVocabulary(
        [*BYTE_TOKENS, "▁", "a", "b", "ab"], [0] * 256 + [-1, -1, -1, -2]
    )
    encoded = custom_vocab.encode([b"ab", b"c"])
    assert encoded["token_ids"].to_pylist() == [[256, 259], [256, ord("c")]]
    assert encoded["n_fallback"].tolist() == [0, 1]


def test_decode_handles_edge_case_token_ids(vocabulary):
    token_ids = pa.array(
        [None, [], [1, 2], [-1, 99_999, None], [vocabulary.byte_ids[0xC3]]],
        pa.list_(pa.int32()),
    )
    assert vocabulary.decode(token_ids) == ["", "", "", "\ufffd" * 3, "\ufffd"]
    assert (
        vocabulary.decode(token_ids[2:3]) == [""]
        and vocabulary.decode(vocabulary.encode([])["token_ids"]) == []
    )


def test_vocabulary_requires_byte_fallback():
    with pytest.raises(ValueError, match="byte fallback"):
        PieceVocabulary(["a"], [-1.0])
