"""Training has no fixed expected output, so forests are checked for structure, reproducibility and holdout accuracy."""

import math

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import desc

from graftwood.operators.training import extract_node_table, train_forests, training_set
from graftwood.operators.tree_audit import find_corrupt_trees
from graftwood.plans import forests
from graftwood.plans.preparation import train_test_split
from graftwood.settings import ForestSettings
from graftwood.sources.inputs import FLOW_KEY, read_valid_flows
from tests import brute_force
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    load,
    rows_of,
    session_settings,
)


def collect_trees(nodes):
    return brute_force.build_trees(nodes.toArrow().to_pylist())


def commonest_share(data_dir):
    return brute_force.compute_majority_baseline(
        flow["label"] for flow in brute_force.load_valid_flows(data_dir)
    )


def load_holdout_flows(spark, data_dir):
    holdout_ids = {
        row.flow_id
        for row in train_test_split(spark, data_dir).filter("split = 'test'").collect()
    }
    return [
        flow
        for flow in brute_force.load_valid_flows(data_dir)
        if flow["flow_id"] in holdout_ids
    ]


def test_node_table_predictions_match_mllib_trees(spark, tiny):
    with training_set(read_valid_flows(spark, tiny), FLOW_KEY) as training:
        model = RandomForestClassifier(numTrees=3, maxDepth=7, seed=1).fit(
            training.rows
        )
    trees = collect_trees(extract_node_table(spark, model))
    vectors = [flow["features"] for flow in brute_force.load_valid_flows(tiny)]
    for tree_no, tree in enumerate(model.trees):
        assert len(trees[tree_no]) == tree.numNodes
        assert [brute_force.predict(trees[tree_no], vector) for vector in vectors] == [
            tree.predict(Vectors.dense(vector)) for vector in vectors
        ]


def test_forest_is_valid_diverse_and_accurate(spark, small):
    nodes = forests.train_forest(spark, small)
    trees = collect_trees(nodes)
    flows = brute_force.load_valid_flows(small)
    assert sorted(trees) == list(range(10))
    assert find_corrupt_trees(nodes, ["tree_no"]).isEmpty()
    assert max(position for tree in trees.values() for position in tree) <= 31
    assert len({frozenset(tree.items()) for tree in trees.values()}) == 10

    constant_features = {
        index
        for index in range(80)
        if len({flow["features"][index] for flow in flows}) == 1
    }
    assert constant_features and not constant_features & {
        feature for tree in trees.values() for feature, _, _ in tree.values()
    }

    ensemble = [brute_force.Tree(tree_no, tree, 1) for tree_no, tree in trees.items()]
    assert (
        brute_force.count_correct_predictions(ensemble, flows) / len(flows)
        > commonest_share(small) + 0.08
    )


def test_same_seed_gives_same_trees_regardless_of_partitioning(spark, medium):
    def train_node_rows(flows, seed):
        with training_set(flows, FLOW_KEY) as training:
            return sorted(
                rows_of(train_forests(training, ForestSettings(num_trees=3), seed=seed))
            )

    flows = read_valid_flows(spark, medium)
    baseline = train_node_rows(flows, seed=5)
    with session_settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert (
            train_node_rows(
                flows.repartition(5, "host").sortWithinPartitions(desc("label")), seed=5
            )
            == baseline
        )
    assert train_node_rows(flows, seed=6) != baseline


def test_training_rejects_empty_input(spark, empty):
    with pytest.raises(ValueError, match="no examples"):
        forests.train_forest(spark, empty)


def test_pool_is_saved_and_scored_on_holdout_flows(spark, small, tmp_path):
    scores = forests.train_forest_pool(spark, small, str(tmp_path / "out")).collect()
    pool = load(tmp_path / "out", "pool_nodes")
    holdout_flows = load_holdout_flows(spark, small)
    expected_schema = load(small, "pool_nodes").schema
    assert (pool.schema.names, pool.schema.types) == (
        expected_schema.names,
        expected_schema.types,
    )
    expected = [
        (
            tree_no,
            tree_no // 10 + 1,
            len(tree),
            max(tree).bit_length() - 1,
            len(holdout_flows),
            brute_force.fitness(tree, holdout_flows),
        )
        for tree_no, tree in brute_force.build_trees(pool.to_pylist()).items()
    ]
    assert_same_rows(list(map(tuple, scores)), expected)
    assert (
        len(
            {
                tuple(row.fitness for row in sorted(scores)[start : start + 10])
                for start in range(0, 50, 10)
            }
        )
        == 5
    )
    assert (
        max(row.fitness for row in scores) / len(holdout_flows)
        > commonest_share(small) + 0.08
    )


def test_accuracy_with_scarce_labels(spark, small):
    curve = {
        row.labeled_percent: row
        for row in forests.scarce_label_curve(spark, small).collect()
    }
    test_count = len(load_holdout_flows(spark, small))
    train_count = len(brute_force.load_valid_flows(small)) - test_count
    assert sorted(curve) == [1, 10, 50, 100] and curve[100].train_rows == train_count
    for percent, row in curve.items():
        assert row.test_rows == test_count
        assert (
            abs(row.train_rows - train_count * percent / 100)
            <= 2.5 * math.sqrt(train_count) + 1
        )
    assert min(curve[50].accuracy, curve[100].accuracy) > commonest_share(small) + 0.08


def test_accuracy_is_null_for_empty_training_sample(spark, tmp_path):
    append_parquet_file(
        tmp_path,
        "labeled_flows",
        [(n, None, None, [float(n % 2)] * 80, n % 2) for n in range(12)],
    )
    curve = forests.scarce_label_curve(spark, str(tmp_path)).collect()
    assert {row.train_rows == 0 for row in curve} == {True, False}
    assert all((row.accuracy is None) == (row.train_rows == 0) for row in curve)


def test_hyperparameters_are_compared_on_same_split(spark, small):
    rows = sorted(
        forests.tune_tree_settings(spark, small).collect(), key=lambda row: row.place
    )
    rows_by_setting = {row.setting: row for row in rows}
    assert set(rows_by_setting) == set(forests.VARIATIONS)
    assert rows == sorted(rows, key=lambda row: (-row.accuracy, row.setting))
    assert {row.test_rows for row in rows} == {len(load_holdout_flows(spark, small))}
    assert rows_by_setting.pop("depth_0").n_nodes == 10
    assert (
        min(row.accuracy for row in rows_by_setting.values())
        > commonest_share(small) + 0.05
    )
    assert rows_by_setting["depth_8"].accuracy > rows_by_setting["base"].accuracy


def test_training_supports_other_feature_and_class_counts(spark, tiny, tmp_path):
    valid_rows = load(tiny, "embeddings")
    append_parquet_file(tmp_path, "embeddings", valid_rows)
    invalid_rows = [
        (None, 1),
        ([0.0] * 63, 1),
        ([math.nan] * 64, 1),
        ([0.0] * 64, 10),
        ([0.0] * 64, None),
    ]
    append_parquet_file(
        tmp_path,
        "embeddings",
        [(-index, *row) for index, row in enumerate(invalid_rows, 1)],
    )

    rows = forests.forest_on_embeddings(spark, str(tmp_path)).collect()
    assert sorted(row.vec_id for row in rows) == sorted(
        valid_rows["vec_id"].to_pylist()
    )
    assert all(0 <= row.prediction <= 9 and 1 <= row.votes <= 10 for row in rows)
    train_rows = [row for row in rows if row.split == "train"]
    accuracy = sum(row.prediction == row.label for row in train_rows) / len(train_rows)
    assert accuracy > brute_force.compute_majority_baseline(
        row.label for row in train_rows
    )
