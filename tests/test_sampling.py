"""Random splits and quantile sketches are reproducible and stay within their statistical bounds."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow.compute as pc
import pytest

from graftwood.plans import analysis, preparation, scoring
from tests import brute_force
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    load,
    rows_of,
    run_reference_sql,
)


def assert_near_quantile(sorted_values, estimate, probability, relative_error):
    count = len(sorted_values)
    lower_rank = np.searchsorted(sorted_values, estimate, "left")
    upper_rank = np.searchsorted(sorted_values, estimate, "right")
    assert lower_rank < upper_rank, "the answer is not one of the values"
    assert (
        upper_rank >= (probability - relative_error) * count - 1
        and lower_rank <= (probability + relative_error) * count + 1
    )


def test_train_test_split_ratio_holds_within_each_group(spark, small):
    flows = sorted(
        brute_force.load_valid_flows(small), key=lambda flow: flow["flow_id"]
    )
    splits = {
        row.flow_id: row.split
        for row in preparation.train_test_split(spark, small).collect()
    }
    assert sorted(splits) == [flow["flow_id"] for flow in flows] and set(
        splits.values()
    ) == {"train", "test"}
    groups = defaultdict(list)
    for index, flow in enumerate(flows):
        day = flow["started_at"] and flow["started_at"].date()
        for group_key in enumerate(
            ["all", flow["label"], flow["host"], day, index * 10 // len(flows)]
        ):
            groups[group_key].append(splits[flow["flow_id"]])
    for assignments in groups.values():
        assert (
            abs(assignments.count("train") - 0.7 * len(assignments))
            <= 2.5 * math.sqrt(len(assignments)) + 1
        )


@pytest.mark.parametrize(
    "job", [preparation.train_test_split, preparation.labeled_fraction]
)
def test_split_assignment_is_independent_of_file_layout(spark, job, tiny, tmp_path):
    flows = load(tiny, "labeled_flows").sort_by("host")
    for offset in range(0, len(flows), 170):
        append_parquet_file(tmp_path, "labeled_flows", flows.slice(offset, 170))
    assert_same_rows(job(spark, str(tmp_path)), job(spark, tiny))
    assert sorted(rows_of(job(spark, tiny, seed=1))) != sorted(
        rows_of(job(spark, tiny))
    )


def test_labeled_fraction_keeps_ten_percent_of_training_labels(spark, medium):
    roles_df = preparation.labeled_fraction(spark, medium)
    counts = Counter(dict(roles_df.groupBy("role").count().collect()))
    for role, fraction in {"test": 0.3, "labeled": 0.07, "withheld": 0.63}.items():
        assert (
            abs(counts[role] - counts.total() * fraction)
            <= 5 * math.sqrt(counts.total() * fraction * (1 - fraction)) + 2
        )
    joined_df = roles_df.join(preparation.train_test_split(spark, medium), "flow_id")
    assert joined_df.filter("(role = 'test') != (split = 'test')").isEmpty()


def test_duplicate_lines_are_assigned_to_same_split(spark, small):
    lines_by_key = {
        (file_name, line_no): line
        for file_name, line_no, line in rows_of(load(small, "flow_lines"))
    }
    result_df = preparation.split_keyless_lines(spark, small)
    assert_same_rows(
        result_df.drop("split"),
        run_reference_sql("labeled_points", small).drop_columns("features"),
    )

    rows = result_df.collect()
    assignments = {
        (lines_by_key[row.file_name, row.line_no], row.split) for row in rows
    }
    assert len(assignments) == len(dict(assignments)) < len(rows)
    counts = Counter(split for _, split in assignments)
    for split, fraction in {"train": 0.7, "validation": 0.15, "test": 0.15}.items():
        assert (
            abs(counts[split] - fraction * len(assignments))
            <= 2.5 * math.sqrt(len(assignments)) + 1
        )


def test_sampled_fitness_approximates_accuracy_of_each_tree(spark, small):
    flows = brute_force.load_valid_flows(small)
    accuracies = {
        tree.tree_no: tree.fitness / len(flows)
        for tree in brute_force.score_tree_pool(small, flows)
    }
    rows = scoring.sampled_tree_fitness(spark, small).collect()
    (sample_size,) = {row.sample_size for row in rows}
    assert (
        len(rows) == len(accuracies)
        and abs(sample_size - 0.1 * len(flows)) <= 1.5 * math.sqrt(len(flows)) + 2
    )
    assert all(
        abs(row.est_accuracy - accuracies[row.tree_no]) <= 2.5 / math.sqrt(sample_size)
        for row in rows
    )


def test_empty_sample_returns_null_estimate(spark, empty):
    assert {
        row[1:] for row in scoring.sampled_tree_fitness(spark, empty).collect()
    } == {(0, 0, None)}


@pytest.mark.parametrize("data_dir", ["medium", "awkward", "empty"], indirect=True)
def test_bin_edges_approximate_exact_quantiles(spark, data_dir):
    flows = load(data_dir, "labeled_flows")
    flows = flows.filter(
        (pc.list_value_length(pc.field("features")) == 80)
        & pc.field("label").isin(range(14))
    )
    vectors = pc.list_flatten(flows["features"]).to_numpy().reshape(-1, 80)
    vectors = vectors[np.isfinite(vectors).all(axis=1)]
    sorted_columns = np.sort(vectors.T.copy())
    rows = sorted(rows_of(preparation.feature_bin_edges(spark, data_dir)))
    expected_keys = [
        (feature, edge_no)
        for feature in range(80)
        for edge_no in range(1, 100)
        if len(vectors)
    ]
    assert [row[:2] for row in rows] == expected_keys
    assert [(feature, edge) for feature, _, edge, _ in rows] == sorted(
        (row[0], row[2]) for row in rows
    )
    for feature, edge_no, edge, n in rows:
        assert n == len(vectors)
        assert_near_quantile(sorted_columns[feature], edge, edge_no / 100, 0.002)


def test_approximate_quartiles_are_within_error_bounds(spark, medium):
    groups = defaultdict(list)
    for row in load(medium, "run_results").to_pylist():
        if row["accuracy"] is not None and math.isfinite(row["accuracy"]):
            groups[row["training_split"], row["num_trees"], row["num_forests"]].append(
                row["accuracy"]
            )
    box_stats = analysis.approx_box_by_config(spark, medium).collect()
    assert len(box_stats) == len(groups)
    for stats in box_stats:
        accuracies = sorted(groups[stats[:3]])
        assert (stats.n, stats.min_accuracy, stats.max_accuracy) == (
            len(accuracies),
            accuracies[0],
            accuracies[-1],
        )
        for probability, estimate in {
            0.25: stats.q1,
            0.5: stats.median,
            0.75: stats.q3,
        }.items():
            assert_near_quantile(accuracies, estimate, probability, 0.01)
