"""Test the array routines used by the operators against plain Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from graftwood.llm import blocks, varints
from graftwood.llm.arrays import distinct, lengths_to_offsets, value_counts
from graftwood.llm.suffix_array import SuffixArray
from graftwood.llm.words import TokenizedTexts
from tests.llm.corpora import documents
from tests.support import rows_of


@given(
    st.lists(
        st.lists(st.sampled_from([b"a", b"A", b"\0", b" ", b"\n", b"12345678"])).map(
            b"".join
        ),
        max_size=5,
    )
)
def test_tokenizes_and_hashes_words(texts):
    tokenized = TokenizedTexts(texts, fold=True)
    expected = [word for text in texts for word in text.lower().split()]
    assert tokenized.spellings().to_pylist() == expected
    assert tokenized.counts.tolist() == [len(text.split()) for text in texts]
    hashes = tokenized.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


@given(st.lists(st.lists(st.integers(0, 2**63 - 1), min_size=1).map(sorted)))
def test_varint_packing_round_trips(lists):
    values = np.array([value for sublist in lists for value in sublist], np.int64)
    offsets = lengths_to_offsets(np.array([len(sublist) for sublist in lists], int))
    for pack, unpack in [
        (varints.pack, varints.unpack),
        (varints.pack_ascending, varints.unpack_ascending),
    ]:
        assert [part.tolist() for part in unpack(pack(values, offsets))] == [
            values.tolist(),
            offsets.tolist(),
        ]


@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 13))
def test_suffixes_are_sorted_up_to_depth(tokens, depth):
    index = SuffixArray(np.array(tokens, np.int64), depth)
    prefixes = [tokens[start : start + depth] for start in range(len(tokens))]
    assert [prefixes[start] for start in index.order] == sorted(prefixes)
    assert sorted(index.repeated) == [
        start for start, prefix in enumerate(prefixes) if prefixes.count(prefix) > 1
    ]


def test_blocks_look_up_totals_and_values_from_replicated_shards(spark, monkeypatch):
    monkeypatch.setattr(blocks, "_ASKED_KEYS_PER_TASK", 10)
    keys = [n * n % 97 for n in range(300)]
    schema = pa.schema({"doc_id": pa.int64(), "answer": pa.int64()})

    def get_keys(block):
        return np.asarray(block["text"].cast(pa.int64()))

    def build_output(block, lookup):
        unique_keys = distinct(get_keys(block))
        return {
            "doc_id": block["doc_id"],
            "answer": lookup(unique_keys)[
                np.searchsorted(unique_keys, get_keys(block))
            ],
        }

    lookup_df = spark.range(50).selectExpr("id AS key", "id * 1000 AS value")
    with blocks.stored_blocks(
        documents(spark, map(str, keys)).select("doc_id", "text"), block_bytes=64
    ) as block_store:
        totals = rows_of(
            block_store.with_totals(
                lambda block: value_counts(get_keys(block)), 5, build_output, schema
            )
        )
        values = rows_of(
            block_store.with_values(
                lambda block: distinct(get_keys(block)), lookup_df, build_output, schema
            )
        )
    assert sorted(totals) == [(n, keys.count(key)) for n, key in enumerate(keys)]
    assert sorted(values) == [
        (n, key * 1000 * (key < 50)) for n, key in enumerate(keys)
    ]
