"""The best saved ensembles are selected independently of the evaluation files. All test data is synthetic."""

import math

import pytest

from graftwood.limits import MODEL_NODES
from graftwood.operators.fitness import evaluate_ensembles_by_run
from graftwood.operators.small_tables import create_local_df
from graftwood.plans.retesting import RETEST_STAGE, retest_best_ensembles
from graftwood.sources.inputs import read_valid_flows
from graftwood.sources.tables import read_table
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    rows_of,
    session_settings,
    text_of,
)
from tests.test_by_hand import FLOWS, G1, run, make_stump


def line(first_feature, label):
    return ",".join([str(first_feature), *["0"] * 79, str(label)])


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    """Runs 1-3 have perfect holdout accuracy. Run 1 has fewer flows; run 2's strong tree outvotes its weak tree."""
    warehouse_dir = tmp_path_factory.mktemp("retest")
    holdout_ids = {
        1: [1, 3],
        2: [1, 2, 3, 3, 5],
        3: [1, 2, 3],
        4: [1, 4],
        5: [1],
        6: [6],
    }
    training_splits = {1: 70.0, 2: 70.0, 3: 70.0, 4: 50.0, 5: math.nan, 6: 90.0}
    nodes = [
        node for run_id in holdout_ids for node in make_stump((run_id, 1), 0, 2.5, 0, 1)
    ]
    append_parquet_file(
        warehouse_dir, "saved_nodes", [*nodes, *make_stump((2, 0), 0, 0.0, 0, 0)]
    )
    append_parquet_file(
        warehouse_dir,
        "stage_predictions",
        [
            (run_id, G1, flow_id, 9, 9)
            for run_id, flow_ids in holdout_ids.items()
            for flow_id in flow_ids
        ],
    )
    append_parquet_file(
        warehouse_dir,
        "experiment_runs",
        [run(run_id, split=split) for run_id, split in training_splits.items()],
    )
    append_parquet_file(warehouse_dir, "labeled_flows", FLOWS)
    lines = ["header", line(1, 0), line(1, 0), line(3, 0), line(3, 1), line("NaN", 1)]
    append_parquet_file(
        warehouse_dir,
        "flow_lines",
        [("a.csv", line_no, text) for line_no, text in enumerate(lines, 1)],
    )
    return str(warehouse_dir)


def test_best_run_per_training_split_is_evaluated_on_flow_lines(spark, warehouse):
    metrics = 4, 0.75, (3 * 1 + 1 / 2) / 4, 0.75, (3 * 4 / 5 + 2 / 3) / 4, (1 / 3) / 4
    expected = [(70.0, "a.csv", 2, 1.0, *metrics), (50.0, "a.csv", 4, 0.5, *metrics)]
    assert_same_rows(retest_best_ensembles(spark, warehouse), expected)


def test_trees_exceeding_node_limit_are_included_in_vote(spark, warehouse):
    """Only run 2's weak tree has a nonzero weight, and it classifies the two benign flows correctly."""
    nodes_df, holdout_df = (
        read_table(spark, warehouse, table)
        for table in ("saved_nodes", "stage_predictions")
    )
    weights_df = create_local_df(
        spark, [(2, 0, 5), (2, 1, 0)], "run_id bigint, tree_no bigint, weight bigint"
    )
    with session_settings(spark, {MODEL_NODES.setting: 2}):
        scores_df = evaluate_ensembles_by_run(
            nodes_df.filter("run_id = 2"),
            weights_df,
            holdout_df,
            read_valid_flows(spark, warehouse),
        )
    assert_same_rows(scores_df, [(2, 3, 2 / 3)])


def test_evaluation_files_affect_metrics_but_not_model_selection(
    spark, warehouse, tmp_path
):
    (tmp_path / "captures").mkdir()
    (tmp_path / "captures" / "b.csv").write_text(f"header\n{line(3, 0)}\n1,2\n")
    (tmp_path / "captures" / "c.csv").write_text(
        f"header\n{line(3, 1)}\n{line(3, 14)}\n"
    )
    result_df = retest_best_ensembles(
        spark, warehouse, str(tmp_path / "captures"), str(tmp_path / "out")
    )
    assert_same_rows(
        result_df,
        [
            (training_split, file_name, run_id, holdout_accuracy, 1, *[score] * 4, None)
            for training_split, run_id, holdout_accuracy in (
                (70.0, 2, 1.0),
                (50.0, 4, 0.5),
            )
            for file_name, score in (("b.csv", 0.0), ("c.csv", 1.0))
        ],
    )
    rejected_df = spark.read.parquet(str(tmp_path / "out" / "rejected")).select(
        "file_name", "line_no", "verdict"
    )
    assert sorted(rows_of(rejected_df)) == [
        ("b.csv", 3, "wrong_width"),
        ("c.csv", 3, "bad_label"),
    ]
    assert sorted(
        path.name for path in (tmp_path / "out" / "reports").glob("run_id=*")
    ) == ["run_id=2", "run_id=4"]
    report = text_of(tmp_path / "out" / "reports" / "run_id=2").splitlines()
    assert (report[0], report[2:5]) == (
        f"Name={RETEST_STAGE}",
        ["0 1", "0 1", "Accuracy=0.5"],
    )
