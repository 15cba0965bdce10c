"""End-to-end experiment tests covering returned results, output files and input validation."""

import math
import time
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest

from graftwood.operators.experiment import train_trial
from graftwood.operators.training import training_set
from graftwood.plans import analysis, bookkeeping, cross_validation, experiments, sweep
from graftwood.plans.preparation import prepare_labeled_csv
from graftwood.settings import ForestSettings, RunArguments
from graftwood.sources.inputs import FLOW_KEY, read_valid_flows
from graftwood.sources.labeled_csv import InvalidLineError
from graftwood.sources.tables import table_path
from tests import brute_force
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    load,
    rows_of,
    run_reference_sql,
    text_of,
    write_text_files,
)

EVOLVED_STAGES = [
    "BEST TREES SELECTION MODEL",
    *(f"GENERATION-{generation}" for generation in range(1, 16)),
]
TIMING_COLUMNS = ["train_seconds", "test_seconds"]


def load_saved_model(model_dir):
    return brute_force.build_model(pq.read_table(model_dir).to_pylist())


def get_report_values(report, key):
    return [
        line.split("=")[1] for line in report.splitlines() if line.startswith(f"{key}=")
    ]


def test_experiment_results_match_for_table_and_csv_input(spark, small, tmp_path):
    labels = run_reference_sql("labeled_points", small)["label"].to_pylist()
    rows = experiments.run_experiment(spark, small, str(tmp_path / "out")).collect()

    assert [row.stage for row in rows] == [
        f"RANDOM FOREST {forest_no}" for forest_no in (1, 2, 3)
    ] + EVOLVED_STAGES
    assert [row.n_trees for row in rows] == [10] * 3 + [11] * 16
    assert {(row.valid_rows, row.test_rows) for row in rows} == {
        (len(labels), rows[0].test_rows)
    }
    assert (
        abs(rows[0].test_rows - 0.3 * len(labels)) <= 2.5 * math.sqrt(len(labels)) + 1
    )
    assert all(
        row.weighted_recall
        == row.accuracy
        > brute_force.compute_majority_baseline(labels) + 0.08
        for row in rows
    )
    best_fitness = [row.best_fitness for row in rows]
    assert best_fitness[3:] == sorted(best_fitness[3:]) and best_fitness[3] == max(
        best_fitness[:3]
    )

    report = text_of(tmp_path / "out/report")
    assert get_report_values(report, "Name") == [row.stage for row in rows]
    assert list(map(float, get_report_values(report, "Accuracy"))) == [
        row.accuracy for row in rows
    ]
    assert all(
        float(seconds) > 0
        for seconds in get_report_values(report, "TrainingTime")
        + get_report_values(report, "TestingTime")
    )
    assert (
        len(set(get_report_values(report, "TestingTime")[:4])) == 4
        and len(set(get_report_values(report, "TrainingTime")[2:])) == 17
    )
    assert "one fit" in get_report_values(report, "Shared")[0]
    model = load_saved_model(tmp_path / "out/model")
    assert len(model) == 11 and max(tree.fitness for tree in model) == best_fitness[-1]
    lines = load(small, "flow_lines")
    header_count = lines["line_no"].to_pylist().count(1)
    assert len(pq.read_table(tmp_path / "out/rejected")) == len(
        lines
    ) - header_count - len(labels)

    arguments = RunArguments.suggested(
        write_text_files(lines, tmp_path / "csv"), str(tmp_path / "out")
    )
    with pytest.raises(FileExistsError):
        experiments.run(spark, arguments)
    assert (
        experiments.run(spark, arguments, overwrite=True)
        .drop(*TIMING_COLUMNS)
        .collect()
        == rows
    )
    assert len(get_report_values(text_of(tmp_path / "out/report"), "Name")) == len(rows)


def test_run_reads_csv_prepared_from_feed(spark, small, tmp_path):
    written_count = (
        prepare_labeled_csv(spark, small, str(tmp_path))
        .filter("status = 'written'")
        .count()
    )
    arguments = RunArguments(
        14,
        4,
        1,
        "entropy",
        3,
        32,
        str(tmp_path / "csv"),
        str(tmp_path / "run"),
        2,
        "all",
        50,
    )
    rows = experiments.run(
        spark, arguments, strict=True, validation_percent=40
    ).collect()
    assert [(row.valid_rows, row.n_trees) for row in rows] == [(written_count, 4)] * 4
    assert rows[-1].best_fitness > 2 * rows[-1].test_rows


def test_arguments_are_validated_before_reading_input(spark, tmp_path):
    arguments = RunArguments.suggested("missing", str(tmp_path / "out"))
    invalid_arguments = replace(
        arguments,
        impurity="Gini",
        max_depth=31,
        generations=None,
        training_split=math.nan,
    )
    with pytest.raises(
        ValueError,
        match="impurity='Gini', max_depth=31, generations=None, training_split=nan",
    ):
        experiments.run(spark, invalid_arguments)
    with pytest.raises(ValueError, match="no lines to test on"):
        experiments.run(spark, arguments, validation_percent=30)
    assert not (tmp_path / "out").exists()


def test_strict_mode_fails_on_invalid_line(spark, awkward, tmp_path):
    arguments = RunArguments.suggested(
        table_path(awkward, "flow_lines"), str(tmp_path / "out")
    )
    with pytest.raises(InvalidLineError, match="mixed.csv, line"):
        experiments.run(spark, arguments, strict=True)
    assert not (tmp_path / "out").exists()


def test_saved_baseline_reproduces_returned_predictions(spark, small, tmp_path):
    result_df = experiments.forest_baseline(spark, small, str(tmp_path / "out"))
    model = load_saved_model(tmp_path / "out/model")
    expected = [
        (
            file_name,
            line_no,
            label,
            brute_force.predict_ensemble(model, features, weighted=False),
        )
        for file_name, line_no, features, label in rows_of(
            run_reference_sql("labeled_points", small)
        )
    ]
    assert len(model) == 10
    assert_same_rows(result_df.drop("split"), expected)

    test_pairs = rows_of(
        result_df.filter("split = 'test'").select("label", "prediction")
    )
    (accuracy,) = map(
        float, get_report_values(text_of(tmp_path / "out/report"), "Accuracy")
    )
    assert accuracy == brute_force.compute_summary_metrics(test_pairs)[0]
    assert (
        accuracy
        > brute_force.compute_majority_baseline(label for label, _ in test_pairs) + 0.08
    )


def test_feed_predictions_match_saved_model(spark, small, tmp_path):
    result_df = experiments.train_evolve_classify(spark, small, str(tmp_path / "out"))
    model = load_saved_model(tmp_path / "out/model")
    feed = {flow["flow_id"]: flow for flow in load(small, "flow_feed").to_pylist()}
    valid_features = {
        flow_id: flow["features"]
        for flow_id, flow in feed.items()
        if brute_force.is_valid_vector(flow["features"])
    }
    predictions = {
        flow_id: brute_force.predict_ensemble(model, features)
        for flow_id, features in valid_features.items()
    }
    assert_same_rows(
        result_df,
        [
            (flow_id, flow_id in predictions, predictions.get(flow_id))
            for flow_id in feed
        ],
    )

    benign_flow_predictions = [
        prediction
        for flow_id, prediction in predictions.items()
        if feed[flow_id]["class_name"] == "benign"
    ]
    assert benign_flow_predictions.count(0) > 0.85 * len(benign_flow_predictions)
    assert list(predictions.values()).count(0) <= 0.9 * len(predictions)


def test_sweep_collects_all_runs_and_matches_standalone_run(spark, tiny, tmp_path):
    results_df = sweep.experiment_sweep(spark, tiny, str(tmp_path / "grid"))
    runs = {}
    for row in results_df.collect():
        runs.setdefault(row[:3], {})[row.stage] = row
    assert len(runs) == 8 and results_df.count() == 140
    for (split, num_forests, num_trees), stages in runs.items():
        assert len({row.test_rows for row in stages.values()}) == 1
        assert {stages[name].n_voters for name in EVOLVED_STAGES} == {
            num_trees + (num_forests > 1)
        }
        best_fitness = [stages[name].best_fitness for name in EVOLVED_STAGES]
        assert best_fitness == sorted(best_fitness)
        (report,) = map(
            text_of,
            tmp_path.glob(
                f"grid/runs/split{split}-forests{num_forests}-trees{num_trees}.*/report"
            ),
        )
        accuracies = dict(
            zip(
                get_report_values(report, "Name"),
                map(float, get_report_values(report, "Accuracy")),
            )
        )
        assert accuracies == {name: row.accuracy for name, row in stages.items()}

    last_run = RunArguments.suggested(
        table_path(tiny, "labeled_flows"), "alone", num_forests=2
    )
    standalone_df = sweep.sweep(spark, [last_run], str(tmp_path / "alone")).select(
        "stage", "best_fitness", "accuracy"
    )
    assert_same_rows(
        standalone_df,
        [
            (row.stage, row.best_fitness, row.accuracy)
            for row in runs[70, 2, 10].values()
        ],
    )


def test_restarted_sweep_skips_completed_runs(spark, tiny, tmp_path):
    first_run = RunArguments.suggested(
        table_path(tiny, "labeled_flows"), "first", num_forests=1, generations=1
    )
    second_run = replace(first_run, out_name="second", num_trees=3)
    initial_rows = sweep.sweep(spark, [first_run], str(tmp_path)).collect()
    restarted_df = sweep.sweep(spark, [first_run, second_run], str(tmp_path))
    assert restarted_df.filter("out_name = 'first'").collect() == initial_rows
    assert (
        restarted_df.count() == 6 and len(list((tmp_path / "results").iterdir())) == 2
    )


def test_sweep_validates_all_runs_before_starting(spark, tiny, tmp_path):
    valid_run = RunArguments.suggested(table_path(tiny, "labeled_flows"), "sound")
    for invalid_run in (
        replace(valid_run, out_name="broken", max_bins=1),
        replace(valid_run, num_trees=3),
    ):
        with pytest.raises(ValueError):
            sweep.sweep(spark, [valid_run, invalid_run], str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_every_sweep_stage_beats_majority_baseline(spark, medium):
    baseline = brute_force.compute_majority_baseline(
        label for (label,) in rows_of(read_valid_flows(spark, medium).select("label"))
    )
    assert (
        min(row.accuracy for row in sweep.experiment_sweep(spark, medium).collect())
        > baseline + 0.05
    )


def test_forests_report_full_duration_of_shared_fit(spark, tiny):
    with training_set(read_valid_flows(spark, tiny), FLOW_KEY) as training:
        start_time = time.perf_counter()
        trial = train_trial(training, ForestSettings(), num_forests=3)
        assert trial.forest_seconds > 0.9 * (time.perf_counter() - start_time)


@pytest.fixture
def narrow_csv(tmp_path):
    """Write a CSV file with 78 features, each of which fully determines the label, plus one malformed line."""
    lines = [",".join([str(i % 9)] * 78 + [str(int(i % 9 > 4))]) for i in range(200)]
    (tmp_path / "narrow.csv").write_text(
        "\n".join([",".join(f"f{index}" for index in range(79)), *lines, "1,2"])
    )
    return str(tmp_path / "narrow.csv")


def test_failed_run_reports_cause_and_can_be_retried(spark, narrow_csv, tmp_path):
    arguments = RunArguments.suggested(
        narrow_csv, str(tmp_path / "out"), num_forests=1, generations=1
    )
    with pytest.raises(ValueError, match="0 lines are valid and 201 are wrong_width"):
        experiments.run(spark, arguments, width=80)
    rows = experiments.run(spark, arguments, run_id=12, algo='a "series"').collect()
    assert [(row.valid_rows, row.accuracy) for row in rows] == [(200, 1)] * 3
    parsed_df = bookkeeping.reports_to_results(
        spark, str(tmp_path), reports=arguments.out_name
    )
    assert_same_rows(
        parsed_df.select("run_id", "algo", "training_split", "stage"),
        [(12, 'a "series"', 70.0, row.stage) for row in rows],
    )


def test_csv_sweep_can_be_charted_from_reports_or_results_table(
    spark, narrow_csv, tmp_path
):
    runs = [
        RunArguments.suggested(narrow_csv, f"run{n}", num_forests=n, generations=2)
        for n in (1, 2)
    ]
    results_df = sweep.sweep(spark, runs, str(tmp_path / "sweep"))
    parsed_df = bookkeeping.reports_to_results(
        spark, "none", str(tmp_path / "out"), reports=str(tmp_path / "sweep/runs")
    )
    assert_same_rows(parsed_df, results_df.select(*parsed_df.columns))
    for location in ("out/sheet", "sweep/results"):
        box_plot_df = analysis.write_chart_tables(
            spark, str(tmp_path / location)
        ).filter("chart = 'by_stage'")
        assert dict(rows_of(box_plot_df.select("stage_label", "n"))) == {
            "RF1": 2,
            "RF2": 1,
            "BTSM": 2,
            "G1": 2,
            "G2": 2,
        }
    assert rows_of(pq.read_table(tmp_path / "sweep/rejected")) == [
        ("narrow.csv", 202, "1,2", "wrong_width")
    ]


def test_sweep_to_charts_summarizes_repeated_runs_and_is_idempotent(
    spark, small, tmp_path
):
    rows = sweep.sweep_to_charts(spark, small, str(tmp_path)).collect()
    labels = run_reference_sql("labeled_points", small)["label"].to_pylist()
    assert len({(row.run_id, row.stage_label) for row in rows}) == len(rows) == 108
    for row in rows:
        num_forests = 1 if row.run_id <= 3 else 3
        assert (row.algo, row.num_forests, row.valid_rows) == (
            f"forests={num_forests}",
            num_forests,
            len(labels),
        )
        assert (
            abs(row.test_rows - 0.3 * len(labels)) <= 2.5 * math.sqrt(len(labels)) + 1
        )
        assert row.accuracy > brute_force.compute_majority_baseline(labels) + 0.05
        group_accuracies = [
            other.accuracy
            for other in rows
            if (other.num_forests, other.stage_label) == (num_forests, row.stage_label)
        ]
        assert [row.q1, row.median, row.q3] == pytest.approx(
            np.quantile(group_accuracies, [0.25, 0.5, 0.75])
        )
    assert len({row.test_rows for row in rows}) > 3
    (tmp_path / "runs/stray.txt").write_text("Name=GENERATION-1\nAccuracy=0.1\n")
    assert_same_rows(
        sweep.sweep_to_charts(spark, small, str(tmp_path)), list(map(tuple, rows))
    )
    assert pq.read_table(tmp_path / "set_aside")["reason"].to_pylist() == [
        "unknown_run"
    ]


def test_listed_trees_match_reported_fitness_and_withheld_rows_are_unused(
    spark, small, tmp_path
):
    rows = (
        experiments.run_and_list_trees(spark, small, str(tmp_path / "out"))
        .toArrow()
        .to_pylist()
    )
    points = run_reference_sql("labeled_points", small).to_pylist()
    buckets = [
        brute_force.draw(f"42:{point['file_name']}:{point['line_no']}") % 10_000
        for point in points
    ]
    test_points = [point for point, bucket in zip(points, buckets) if bucket >= 7000]
    assert {(row["train_rows"], row["test_rows"]) for row in rows} == {
        (sum(b < 3500 for b in buckets), len(test_points))
    }
    trees = brute_force.build_trees(
        row | {"tree_no": (row["generation"], row["place"])} for row in rows
    )
    fitness = {
        key: brute_force.fitness(nodes, test_points) for key, nodes in trees.items()
    }
    assert sorted(trees) == [
        (generation, rank) for generation in (0, 15) for rank in range(1, 12)
    ]
    assert all(
        row["fitness"] == fitness[row["generation"], row["place"]] for row in rows
    )
    assert all(fitness[15, rank] >= fitness[0, rank] for rank in range(1, 12))
    assert (
        fitness[15, 1] / len(test_points)
        > brute_force.compute_majority_baseline(point["label"] for point in points)
        + 0.05
    )
    rules = [
        line
        for line in text_of(tmp_path / "out/report").splitlines()
        if line.startswith("Generation ")
    ]
    assert len(rules) == sum(row["feature"] is None for row in rows)
    assert rules[0].startswith(
        f"Generation 0, tree 1, accuracy {fitness[0, 1] / len(test_points)}: if f"
    )


def test_cross_validation_predicts_each_flow_without_label_leakage(
    spark, small, empty, tmp_path
):
    rows = cross_validation.cross_validate_evolution(
        spark, small, str(tmp_path / "out")
    ).collect()
    flows = brute_force.load_valid_flows(small)
    folds = {
        flow["flow_id"]: brute_force.draw(f"42:{flow['flow_id']}") % 5 for flow in flows
    }
    expected = [
        (flow["flow_id"], folds[flow["flow_id"]], flow["label"]) for flow in flows
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    baseline = brute_force.compute_majority_baseline(row.label for row in rows)
    summary = {
        row["ensemble"]: row
        for row in pq.read_table(tmp_path / "out/summary").to_pylist()
    }
    for name in cross_validation.ENSEMBLES:
        fold_accuracies = [
            np.mean(
                [
                    row[f"{name}_prediction"] == row.label
                    for row in rows
                    if row.fold == k
                ]
            )
            for k in range(5)
        ]
        assert (
            summary[name]["mean_accuracy"] == pytest.approx(np.mean(fold_accuracies))
            and np.mean(fold_accuracies) > baseline + 0.08
        )

    relabeled = [
        flow | {"label": 1} if folds[flow["flow_id"]] == 2 else flow for flow in flows
    ]
    append_parquet_file(
        tmp_path, "labeled_flows", [tuple(flow.values()) for flow in relabeled]
    )
    rerun_df = (
        cross_validation.cross_validate_evolution(spark, str(tmp_path))
        .filter("fold = 2")
        .drop("label")
    )
    assert_same_rows(rerun_df, [(*row[:2], *row[3:]) for row in rows if row.fold == 2])
    assert cross_validation.cross_validate_evolution(spark, empty).collect() == []
