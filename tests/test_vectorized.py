"""Vectorized functions match brute-force reference implementations on arbitrary trees and votes."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from graftwood.functions.vectorized import (
    PackedTrees,
    as_matrix,
    count_pairwise_intersections,
    distinct_columns,
    cumulative_predictions,
    sum_weighted_votes,
)
from tests import brute_force

deterministic_settings = settings(deadline=None, derandomize=True, database=None)

values = st.sampled_from([-1.5, -0.0, 0.0, 1.0, 1e300])
nodes = st.tuples(st.integers(0, 2) | st.none(), values | st.none(), st.integers(0, 13))
trees = st.dictionaries(st.integers(1, 15) | st.just(2**31 - 1), nodes, min_size=1)
flows = arrays(float, st.tuples(st.integers(0, 9), st.just(3)), elements=values)
matrices = arrays(
    np.int32,
    array_shapes(min_dims=2, max_dims=2, max_side=70),
    elements=st.integers(0, 3),
)


def pack_trees(pool):
    column_types = dict(
        tree_no="int64",
        node_pos="int64",
        feature="int32",
        threshold="float64",
        prediction="int32",
    )
    rows = [
        (tree_no, position, *node)
        for tree_no, tree in pool.items()
        for position, node in tree.items()
    ]
    return PackedTrees(
        pa.Table.from_pylist(
            [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
        )
    )


@deterministic_settings
@given(st.dictionaries(st.integers(0, 2**40), trees), flows)
def test_tree_traversal_matches_brute_force(pool, vectors):
    rooted_trees = [tree for _, tree in sorted(pool.items()) if 1 in tree]
    traversals = pack_trees(pool).walk(vectors)
    assert traversals.positions.tolist() == [
        [brute_force.find_terminal_node(tree, vector) for vector in vectors]
        for tree in rooted_trees
    ]
    assert traversals.classes.tolist() == [
        [brute_force.predict(tree, vector) for vector in vectors]
        for tree in rooted_trees
    ]


@deterministic_settings
@given(matrices, st.data())
def test_cumulative_predictions_match_weighted_majority_vote(classes, data):
    weights = data.draw(
        arrays(
            np.int64,
            len(classes),
            elements=st.sampled_from([0, 1, 2, 2**53, 2**53 + 1]),
        )
    )
    for ensemble_size, predictions in enumerate(
        cumulative_predictions(classes, weights), 1
    ):
        assert predictions.tolist() == [
            brute_force.get_majority_class(votes[:ensemble_size], weights)
            for votes in classes.T
        ]
    assert (
        sum_weighted_votes(classes, weights).argmax(axis=1).tolist()
        == predictions.tolist()
    )


@deterministic_settings
@given(matrices)
def test_pairwise_intersection_counts_match_matrix_product(matrix):
    left_mask, right_mask = matrix > 0, matrix < 3
    pairs = np.indices((len(matrix), len(matrix))).reshape(2, -1).T
    assert (
        count_pairwise_intersections(left_mask, right_mask, pairs).tolist()
        == (left_mask.astype(int) @ right_mask.T).ravel().tolist()
    )


@deterministic_settings
@given(matrices)
def test_distinct_columns_are_counted(matrix):
    distinct, counts = distinct_columns(matrix)
    assert dict(zip(map(tuple, distinct.T), counts, strict=True)) == Counter(
        map(tuple, matrix.T)
    )


def test_traversal_rejects_out_of_range_feature_index():
    with pytest.raises(ValueError, match="tests feature 3"):
        pack_trees({0: {1: (3, 0.0, 0)}}).walk(np.zeros((2, 3)))


@pytest.mark.parametrize(
    "vectors", [[[1.0], [1.0, 2.0, 3.0]], [[1.0], None], [[1.0], [None]]]
)
def test_as_matrix_rejects_ragged_or_null_vectors(vectors):
    with pytest.raises(ValueError, match="equally long"):
        as_matrix(pa.array(vectors))
