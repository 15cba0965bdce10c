"""Test that sequence packing includes every token exactly once and leaves little unused capacity."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from graftwood.llm.first_fit import compact_bins, first_fit_decreasing
from graftwood.llm.jobs import PACKING_TOKENIZER, packed_pieces
from graftwood.llm.packing import TOKEN_TYPE, PackingSettings, pack_documents
from graftwood.llm.token_ids import TextEncoder
from tests.llm import brute_force
from tests.llm.corpora import document, documents, make_df, generate_text, read_rows

FRAGMENTS = [
    *"as,.'1 \n\té\xa0\u2003\u3000\x85\x1c日😀",
    " the",
    "'ll",
    "  ",
    "<|endoftext|>",
]
LENGTHS = st.lists(st.integers(1, 70), max_size=60)


def load_reference_encoder(filename):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], filename))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def ids_of():
    return load_reference_encoder(PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return TextEncoder(tokenizer_file)


def test_pieces_cover_every_token_once_without_gaps(spark, corpus, ids_of):
    pieces = packed_pieces(spark, corpus).collect()
    ids_by_doc = defaultdict(list)
    sequences = defaultdict(list)
    for doc in read_rows(corpus, "documents"):
        ids = np.array([*ids_of(doc["text"]), 1], TOKEN_TYPE)
        ids_by_doc[doc["doc_id"], len(ids)].append(ids)
    coverage = {key: np.zeros(key[1], int) for key in ids_by_doc}
    for piece in pieces:
        key, token_slice = (piece.doc_id, piece.doc_tokens), slice(
            piece.start, piece.start + piece.length
        )
        assert piece.ids_crc32 in [
            zlib.crc32(ids[token_slice]) for ids in ids_by_doc[key]
        ]
        coverage[key][token_slice] += 1
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    assert all((coverage[key] == len(rows)).all() for key, rows in ids_by_doc.items())
    for offsets, lengths in (zip(*sorted(spans)) for spans in sequences.values()):
        assert offsets == (0, *np.cumsum(lengths)[:-1]) and sum(lengths) <= 2048
    assert 2048 * (len(sequences) - 1) <= sum(piece.length for piece in pieces) / 0.99


def test_packing_round_trips_regardless_of_partitioning(spark, tokenizer_file, ids_of):
    texts = [generate_text(n, n % 40) for n in range(300)]
    docs = documents(spark, texts).withColumns(
        dict.fromkeys(("group", "draw", "tokens", "pieces"), lit("clash"))
    )
    config = PackingSettings(capacity=100, pad_id=7, group_bytes=10_000)
    baseline_df, repartitioned_df = (
        pack_documents(df, TextEncoder(tokenizer_file), config)
        for df in (docs, docs.repartition(3))
    )
    sequences = sorted(baseline_df.collect())
    pieces_by_doc = defaultdict(dict)
    assert (
        sequences == sorted(repartitioned_df.collect())
        and len({row.sequence_id >> 32 for row in sequences}) > 5
    )
    for row in sequences:
        tokens = np.frombuffer(row.tokens, TOKEN_TYPE).tolist()
        assert tokens[row.n_tokens :] == [7] * row.n_padding and len(
            tokens
        ) == config.padded_length(row.n_tokens)
        for piece in row.pieces:
            pieces_by_doc[piece.doc_id][piece.start] = tokens[
                piece.offset : piece.offset + piece.length
            ]
    reassembled = [
        [token for _, part in sorted(pieces_by_doc[n].items()) for token in part]
        for n in range(300)
    ]
    assert reassembled == [[*ids_of(text), 1] for text in texts]


def test_different_seeds_produce_different_groups(spark, tokenizer_file):
    def collect_groups(seed):
        config = PackingSettings(group_bytes=2_000, seed=seed)
        rows = pack_documents(
            documents(spark, ["same"] * 100), TextEncoder(tokenizer_file), config
        ).collect()
        return {frozenset(piece.doc_id for piece in row.pieces) for row in rows}

    assert collect_groups(1).isdisjoint(collect_groups(2))


def test_duplicate_rows_are_distributed_across_groups(spark, tokenizer_file):
    docs = make_df(spark, "documents", [document(None, "again")] * 2_000)
    rows = pack_documents(
        docs, TextEncoder(tokenizer_file), PackingSettings(group_bytes=7_000)
    ).collect()
    assert (
        sum(len(row.pieces) for row in rows) == 2_000
        and max(len(row.pieces) for row in rows) < 150
    )


def test_pads_to_capacity_unless_length_is_power_of_two():
    assert [
        PackingSettings().padded_length(n) for n in (1, 3, 512, 513, 2047, 2048)
    ] == [1, 2048, 512, 2048, 2048, 2048]


@given(LENGTHS)
def test_first_fit_decreasing_matches_brute_force(lengths):
    bins = first_fit_decreasing(lengths, 30)
    assert [
        [piece.length for piece in pieces] for pieces in bins
    ] == brute_force.first_fit_decreasing(lengths, 30)


def test_first_fit_decreasing_breaks_ties_by_input_order():
    assert [
        [piece.document for piece in pieces]
        for pieces in first_fit_decreasing([2, 3, 2, 3], 5)
    ] == [[1, 0], [3, 2]]


@given(LENGTHS, st.sampled_from([0, 0.8, 0.95, 1]))
def test_compaction_preserves_tokens_and_splits_only_below_min_fill(lengths, min_fill):
    before = first_fit_decreasing(lengths, 30)
    after = compact_bins(before, 30, min_fill)
    coverage = Counter(
        (piece.document, piece.start + n)
        for pieces in after
        for piece in pieces
        for n in range(piece.length)
    )
    assert coverage == Counter(
        (doc_index, n)
        for doc_index, length in enumerate(lengths)
        for n in range(length)
    )
    assert all(0 < sum(piece.length for piece in pieces) <= 30 for pieces in after)
    assert sum(lengths) >= min(min_fill * 30 * len(after), 30 * (len(after) - 1) + 1)
    assert after == before or sum(lengths) < min_fill * 30 * len(before)


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=6)
)
def test_cached_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    ids, counts = encoder.encode([text.encode() for text in texts])
    expected = list(map(ids_of, texts))
    assert (ids.tolist(), counts.tolist()) == (
        [token for tokens in expected for token in tokens],
        list(map(len, expected)),
    )


@pytest.mark.parametrize("letters", ["-", " ", "ab", "the", "日本語é", "'s!", "0 \n"])
def test_windowed_encoding_matches_whole_word_encoding(tokenizer_file, ids_of, letters):
    text = "".join(random.Random(1).choices(letters, k=20_000))
    ids, _ = TextEncoder(tokenizer_file, window_bytes=256).encode([text.encode()])
    assert ids.tolist() == ids_of(text)


def test_normalizing_tokenizer_encodes_full_texts():
    texts = ["Two  WORDS, then more.", ""]
    reference_encode = load_reference_encoder("word_bpe_49k.json")
    ids, counts = TextEncoder(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ).encode([text.encode() for text in texts])
    assert (ids.tolist(), counts.tolist()) == (
        reference_encode(texts[0]),
        [len(ids), 0],
    )
