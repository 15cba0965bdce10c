"""Test that tries find exactly the word pairs at edit distance one, however the vocabulary is partitioned."""

import itertools
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from graftwood.llm import spelling_variants as variants_module
from graftwood.llm.frequency_trie import FrequencyTrie
from graftwood.llm.jobs import spelling_variants
from graftwood.llm.spelling_variants import (
    TRIE_WORDS,
    SpellingSettings,
    count_words,
    group_spelling_variants,
)
from graftwood.llm.sql_definitions import SPELLING_VARIANTS
from tests.llm import brute_force
from tests.llm.corpora import documents
from tests.llm.measures import run_duckdb_query
from tests.support import assert_same_rows, session_settings


def make_texts_from_counts(word_counts):
    return [f"{word}, " * n for word, n in word_counts.items()]


@pytest.mark.parametrize(
    "data_dir", ["small", "odd_corpus", "no_corpus"], indirect=True
)
def test_variants_match_reference_sql(spark, data_dir):
    assert_same_rows(
        spelling_variants(spark, data_dir),
        run_duckdb_query(SPELLING_VARIANTS, data_dir, "documents"),
    )


def test_bucket_splitting_does_not_drop_or_duplicate_pairs(spark, large_scale_plans):
    rng = random.Random(3)
    words = ["".join(rng.choices("aaabé", k=rng.randint(2, 7))) for _ in range(3_000)]
    with session_settings(spark, {TRIE_WORDS.setting: 5}):
        actual_df = group_spelling_variants(
            documents(spark, [" ".join(words)]),
            SpellingSettings(min_length=3, min_count=1),
        )
    assert_same_rows(actual_df, brute_force.find_spelling_variants(words, 3, 1))


def test_variants_link_to_forms_at_least_twice_as_frequent_and_resolve_to_root(spark):
    word_counts = {
        "colour": 24,
        "COLOR": 12,
        "colar": 6,
        "cÀlar": 3,
        "dolor": 7,
        "rarer": 2,
        "four": 9,
    }
    word_counts |= {
        "tiedz": 6,
        "tiedé": 6,
        "tieda": 3,
        "x" * 70_000: 3,
        "x" * 70_001: 6,
    }
    docs_df = documents(
        spark, [*make_texts_from_counts(word_counts), None, ""]
    ).withColumns({"word": lit(1), "n": lit("clash")})
    assert_same_rows(
        group_spelling_variants(docs_df),
        [
            ("colour", None, "colour", 24, 1, None),
            ("color", "colour", "colour", 12, 3, 24),
            ("colar", "color", "colour", 6, 2, 12),
            ("cÀlar", "colar", "colour", 3, 1, 6),
            ("dolor", None, "dolor", 7, 1, None),
            ("tiedz", None, "tiedz", 6, 2, None),
            ("tiedé", None, "tiedé", 6, 2, None),
            ("tieda", "tiedz", "tiedz", 3, 2, 6),
            ("x" * 70_000, "x" * 70_001, "x" * 70_001, 3, 1, 6),
            ("x" * 70_001, None, "x" * 70_001, 6, 1, None),
        ],
    )


def test_words_with_long_common_prefix_are_split_across_buckets(spark):
    words = [
        f"{'common' * 4}{''.join(suffix)}"
        for suffix in itertools.product("abcde", repeat=5)
    ]
    with session_settings(spark, {TRIE_WORDS.setting: 100}):
        bucketed_df = variants_module._assign_buckets(
            count_words(documents(spark, [" ".join(words)] * 3))
        )
    assert bucketed_df.groupBy("bucket").count().agg(F.max("count")).first()[0] <= 100


@settings(deadline=None)
@given(
    st.integers(1, 5), st.sampled_from(["ab", "abcé", "abcdefghijklm😀"]), st.randoms()
)
def test_trie_pairs_match_brute_force(word_length, alphabet, rng):
    entries = {
        (
            rng.randrange(2),
            "".join(rng.choices(alphabet, k=word_length + rng.randrange(2))),
        )
        for _ in range(80)
    }
    buckets, words = zip(*sorted(entries))
    trie = FrequencyTrie(
        list(words),
        np.array(buckets),
        np.array([len(word) > word_length for word in words]),
    )
    actual = [
        (*sorted((left, right)), edit_position)
        for batch in trie.near_pairs()
        for left, right, edit_position in zip(*batch)
    ]
    assert sorted(actual) == [
        (a, b, len(os.path.commonprefix([words[a], words[b]])))
        for a, b in itertools.combinations(range(len(words)), 2)
        if buckets[a] == buckets[b]
        and word_length in (len(words[a]), len(words[b]))
        and brute_force.is_one_edit_apart(words[a], words[b])
    ]


def test_trie_search_prunes_most_candidate_pairs(monkeypatch):
    original_verify = FrequencyTrie._verified
    candidate_counts = []
    rng = random.Random(1)
    monkeypatch.setattr(
        FrequencyTrie,
        "_verified",
        lambda *args: candidate_counts.append(len(args[1])) or original_verify(*args),
    )
    words = list(
        {"".join(rng.choices("abcdefghijklmnopqrst", k=8)) for _ in range(2_000)}
    )
    list(
        FrequencyTrie(
            words, np.zeros(len(words), int), np.zeros(len(words), bool)
        ).near_pairs()
    )
    assert 0 < sum(candidate_counts) < 0.02 * len(words) ** 2 / 2
