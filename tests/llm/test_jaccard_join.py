"""Test that the signature-tree Jaccard join finds exactly the same links as an all-pairs comparison."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from graftwood.llm import jaccard_join as join_module
from graftwood.llm.components import connected_components
from graftwood.llm.jaccard_join import (
    TREE_SHINGLES,
    SimilaritySettings,
    drop_near_duplicates,
    jaccard_join,
)
from graftwood.llm.jobs import near_duplicate_groups
from graftwood.llm.shingles import shingle_sets
from graftwood.llm.signature_tree import Leaves, links_between, links_within
from graftwood.llm.sql_definitions import NEAR_DUPLICATE_GROUPS
from graftwood.llm.tiles import TILE_ROWS
from graftwood.operators.small_tables import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import (
    document,
    documents,
    apply_random_edits,
    make_df,
    generate_text,
    read_rows,
)
from tests.llm.measures import run_duckdb_query
from tests.support import assert_same_rows, rows_of, session_settings

SET_LISTS = st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=40)


def make_near_duplicate_corpus():
    """Build near-duplicates on both sides of the threshold, exact duplicates, a chain, and texts sharing a passage."""
    base = generate_text("base", 120)
    chain = generate_text("chain", 400).split()
    passage = generate_text("passage", 60)
    return [
        *(apply_random_edits(base, n, 1 + n % 4) for n in range(120)),
        *[base] * 20,
        *(" ".join(chain[start : start + 100]) for start in range(300, -1, -12)),
        *(f"{passage} {generate_text(n, 3 + n)}" for n in range(30)),
    ]


def test_groups_match_brute_force(spark, corpus):
    docs = [(doc["doc_id"], doc["text"]) for doc in read_rows(corpus, "documents")]
    assert_same_rows(
        near_duplicate_groups(spark, corpus), brute_force.cluster_by_jaccard(docs)
    )


def test_groups_match_reference_sql(spark, small):
    assert_same_rows(
        near_duplicate_groups(spark, small),
        run_duckdb_query(NEAR_DUPLICATE_GROUPS, small, "documents"),
    )


@pytest.mark.parametrize("count_links", [True, False])
def test_groups_spanning_multiple_trees_keep_all_links(
    spark, large_scale_plans, count_links
):
    texts = make_near_duplicate_corpus()
    with session_settings(spark, {TREE_SHINGLES.setting: 6000, TILE_ROWS.setting: 4}):
        actual = jaccard_join(documents(spark, texts), count_links=count_links)
    assert_same_rows(
        actual,
        [
            row[: 3 + count_links]
            for row in brute_force.cluster_by_jaccard(list(enumerate(texts)))
        ],
    )


@pytest.fixture
def traversals(monkeypatch):
    """Record the number of trees and tree pairs passed to each `_traverse` call."""
    original_traverse = join_module._traverse
    counts = []

    def traverse_spy(trees, pairs, percent):
        counts.append((trees.count(), pairs.count()))
        return original_traverse(trees, pairs, percent)

    monkeypatch.setattr(join_module, "_traverse", traverse_spy)
    return counts


def test_shared_template_yields_few_candidate_tree_pairs(spark, traversals):
    """Texts are about 80% template. 100 have a near-duplicate, and one is short enough to match many others."""
    texts = [
        f"{generate_text('template', 84)} {generate_text(n, 17 + n % 12)}"
        for n in range(600)
    ]
    texts += [
        *(f"{text} again" for text in texts[:100]),
        f"{generate_text('template', 84)} {generate_text('short', 5)}",
    ]
    with session_settings(spark, {TREE_SHINGLES.setting: 6000}):
        actual = jaccard_join(documents(spark, texts))
    assert_same_rows(actual, brute_force.cluster_by_jaccard(list(enumerate(texts))))
    ((n_trees, n_pairs),) = traversals
    assert n_pairs < n_trees and n_trees > 40


def test_large_near_duplicate_group_needs_few_traversals_per_tree(spark, traversals):
    words = [f"word{position}" for position in range(60)]
    texts = [
        " ".join([*words[: n % 60], f"edit{n}", *words[n % 60 + 1 :]])
        for n in range(2400)
    ]
    with session_settings(spark, {TREE_SHINGLES.setting: 6000}):
        assert [
            row.doc_id
            for row in drop_near_duplicates(documents(spark, texts)).collect()
        ] == [0]
    assert sum(n_pairs / n_trees for n_trees, n_pairs in traversals) < 2


def test_unrelated_pairs_sharing_a_passage_get_distinct_anchors(spark):
    texts = [
        f"{generate_text('passage', 60)} {generate_text(n // 2, 35)} {n}"
        for n in range(40)
    ]
    with shingle_sets(
        documents(spark, texts).select("doc_id", "text"), 5, 75
    ) as shingles_df:
        assert {
            size for _, size in shingles_df.groupBy("anchor").count().collect()
        } == {2}


def test_null_and_blank_texts_have_no_links(spark):
    assert sorted(rows_of(jaccard_join(documents(spark, [None, " "])))) == [
        (0, 0, 0, 0),
        (1, 0, 1, 0),
    ]


def test_similarity_threshold_is_inclusive(spark):
    texts = ["a b c", "a b c d", "k l m n o", "k l m n o p q"]
    groups = jaccard_join(
        documents(spark, texts), SimilaritySettings(width=1, percent=75)
    )
    assert sorted(rows_of(groups)) == [
        (0, 3, 0, 1),
        (1, 4, 0, 1),
        (2, 5, 2, 0),
        (3, 7, 3, 0),
    ]


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    first, second, third = (generate_text(n, 100) for n in range(3))
    expected = [
        document(2, first),
        document(None, second),
        document(2, third),
        document(9, None),
        document(9, None),
    ]
    duplicates = [
        document(2, first),
        document(5, apply_random_edits(first, 1, 1)),
        document(None, first),
        document(None, second),
    ]
    assert_same_rows(
        drop_near_duplicates(make_df(spark, "documents", duplicates + expected)),
        expected,
    )


@settings(deadline=None)
@given(SET_LISTS, SET_LISTS, st.integers(1, 100))
def test_dual_traversal_matches_all_pairs(left, right, percent):
    def build_leaves(sets):
        sizes = np.array([len(token_set) for token_set in sets])
        leaves, order = Leaves.arrange(
            np.array([token for token_set in sets for token in token_set]), sizes, sizes
        )
        return leaves, [sets[index] for index in order]

    def compare_all_pairs(left_sets, right_sets):
        return np.array(
            [
                [100 * len(a & b) >= percent * len(a | b) for b in right_sets]
                for a in left_sets
            ]
        )

    (left_leaves, left), (right_leaves, right) = build_leaves(left), build_leaves(right)
    assert np.array_equal(
        links_between(left_leaves, right_leaves, percent),
        compare_all_pairs(left, right),
    )
    assert np.array_equal(
        links_within(left_leaves, percent), np.triu(compare_all_pairs(left, left), 1)
    )


def test_connected_components_on_long_path_and_star_graphs(spark):
    path = [(step * 37 % 101, (step + 1) * 37 % 101) for step in range(100)]
    edges = create_local_df(
        spark,
        [*path, *((300, leaf) for leaf in range(200, 220)), (7, 7), (500, 500)],
        "a int, b int",
    )
    expected = [
        *((node, 0) for node in range(101)),
        *((node, 200) for node in [*range(200, 220), 300]),
    ]
    assert_same_rows(connected_components(edges), expected)
