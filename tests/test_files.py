"""Job outputs round-trip, and file-based inputs produce the same results as tables."""

import csv
import os

import pyarrow.parquet as pq
import pytest

from graftwood.operators.report_reading import blocks, parse_confusion_cells
from graftwood.plans import (
    analysis,
    bookkeeping,
    evaluation,
    preparation,
    saved_ensembles,
    scoring,
)
from graftwood.sources.labeled_csv import (
    InvalidLineError,
    parse_valid_examples,
    with_verdict,
)
from graftwood.sources.lines import read_lines
from graftwood.sources.models import load_run_models, save_run_models
from graftwood.sources.report_files import read_reports
from graftwood.sources.results_csv import (
    parse_result_lines,
    read_results,
    write_results_csv,
)
from graftwood.sources.tables import read_table
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    assert_same_rows,
    load,
    rows_of,
    session_settings,
    run_reference_sql,
    text_of,
    write_text_files,
)


def test_read_lines_numbers_lines_across_file_splits(spark, awkward, tmp_path):
    lines = load(awkward, "result_lines")
    input_dir = write_text_files(lines, tmp_path / "a folder+")
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 4000,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        assert_same_rows(read_lines(spark, input_dir), lines)


def test_read_lines_splits_large_file_into_partitions(spark, tmp_path):
    (tmp_path / "long.csv").write_bytes(
        b"".join(b"%d\r\n" % line_no for line_no in range(1, 3001))
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        lines_df = read_lines(spark, str(tmp_path / "long.csv"))
        assert lines_df.rdd.getNumPartitions() > 10
        assert_same_rows(
            lines_df,
            [("long.csv", line_no, str(line_no)) for line_no in range(1, 3001)],
        )


def test_read_lines_distinguishes_files_with_same_basename(spark, tmp_path):
    for day in ("monday", "tuesday"):
        (tmp_path / day).mkdir()
        (tmp_path / day / "flows.csv").write_text(f"{day}\n")
    expected = [("monday/flows.csv", 1, "monday"), ("tuesday/flows.csv", 1, "tuesday")]
    assert_same_rows(read_lines(spark, str(tmp_path)), expected)


def test_audit_of_labeled_csv_directory_matches_table(spark, awkward, tmp_path):
    lines = load(awkward, "flow_lines")
    input_dir = write_text_files(lines, tmp_path / "csv")
    audit_df = preparation.audit_labeled_csv(spark, input_dir, str(tmp_path / "out"))
    assert_matches_sql(audit_df, "scan_labeled_csv", awkward)

    rejected = rows_of(pq.read_table(tmp_path / "out/rejected"))
    assert len(rejected) == sum(
        row.n_lines
        for row in audit_df.collect()
        if row.verdict not in ("header", "valid")
    )
    assert {row[:3] for row in rejected} <= set(rows_of(lines))
    assert {row[3] for row in rejected} == {
        "blank",
        "wrong_width",
        "bad_feature",
        "bad_label",
    }
    with pytest.raises(InvalidLineError):
        preparation.audit_labeled_csv(spark, input_dir, strict=True)


@pytest.mark.parametrize("data_dir", ["tiny", "awkward"], indirect=True)
def test_prepare_labeled_csv_is_idempotent(spark, data_dir, tmp_path):
    for _ in range(2):
        statuses = preparation.prepare_labeled_csv(
            spark, data_dir, str(tmp_path)
        ).collect()
    features_by_id = {
        flow["flow_id"]: flow["features"]
        for flow in load(data_dir, "flow_feed").to_pylist()
    }
    reloaded_df = parse_valid_examples(
        with_verdict(read_lines(spark, str(tmp_path / "csv")))
    ).select("features", "label")
    expected = [
        (features_by_id[row.flow_id], row.label)
        for row in statuses
        if row.status == "written"
    ]
    assert sorted(rows_of(reloaded_df)) == sorted(expected)
    rejected = pq.read_table(tmp_path / "set_aside", columns=["flow_id", "status"])
    assert_same_rows(rejected, [row[:2] for row in statuses if row.status != "written"])


def test_encode_labels_saves_label_mapping(spark, awkward, tmp_path):
    encoded_df = preparation.encode_labels(spark, awkward, str(tmp_path / "out"))
    assert_same_rows(
        pq.read_table(tmp_path / "out/class_numbers"),
        encoded_df.groupBy("tag", "class_no").count(),
    )


def test_predict_unlabeled_preserves_columns_and_writes_no_duplicates(
    spark, awkward, tmp_path
):
    for _ in range(2):
        scoring.predict_unlabeled(spark, awkward, str(tmp_path))
    feed = load(awkward, "flow_feed")
    stored_df = spark.read.parquet(str(tmp_path / "classified"))
    assert stored_df.columns == [*feed.column_names, "prediction", "predicted_name"]
    assert_same_rows(
        stored_df.select(*feed.column_names),
        list({row[0]: row for row in rows_of(feed)}.values()),
    )


def test_results_csv_directory_matches_table(spark, awkward, tmp_path):
    input_dir = write_text_files(load(awkward, "result_lines"), tmp_path / "sheets")
    assert_matches_sql(
        parse_result_lines(read_lines(spark, input_dir)).drop("run_id"),
        "scan_results_csv",
        awkward,
    )


def test_chart_tables_from_csv_are_written_in_axis_order(spark, small, tmp_path):
    write_results_csv(
        read_table(spark, small, "run_results").repartition(3), str(tmp_path / "sheets")
    )
    box_stats_df = analysis.write_chart_tables(
        spark, str(tmp_path / "sheets"), str(tmp_path / "out")
    )
    assert_matches_sql(box_stats_df, "analyze_results", small)

    ranks = {
        row["stage_label"]: row["place"]
        for row in run_reference_sql("stage_order", small).to_pylist()
    }
    for chart, row_count in box_stats_df.groupBy("chart").count().collect():
        rows = pq.read_table(tmp_path / "out" / chart).to_pylist()
        sort_keys = [
            (
                ranks[row.get("stage_label")],
                row.get("num_trees") or 0,
                row.get("num_forests") or 0,
            )
            for row in rows
        ]
        assert len(rows) == row_count and sort_keys == sorted(sort_keys)
    trend = pq.read_table(tmp_path / "out/trend")
    sort_keys = [
        (row["algo"] or "", ranks[row["stage_label"]]) for row in trend.to_pylist()
    ]
    assert len(trend) == len(
        run_reference_sql("accuracy_trend", small)
    ) and sort_keys == sorted(sort_keys)


def test_trend_output_is_sorted_with_large_scale_plans(
    spark, tiny, tmp_path, large_scale_plans
):
    analysis.analyze_results(spark, tiny, str(tmp_path / "out"))
    points = [
        (row["algo"] or "", row["point_no"])
        for row in pq.read_table(tmp_path / "out/trend").to_pylist()
    ]
    assert len(points) == len(
        run_reference_sql("accuracy_trend", tiny)
    ) and points == sorted(points)


def test_input_format_is_detected_from_content_not_extension(spark, tiny, tmp_path):
    results_df = read_table(spark, tiny, "run_results")
    results_df.write.partitionBy("num_forests").parquet(str(tmp_path / "results"))
    write_results_csv(results_df, str(tmp_path / "sheets.parquet"))
    for name in ("results", "sheets.parquet"):
        assert_matches_sql(
            analysis.write_chart_tables(spark, str(tmp_path / name)),
            "analyze_results",
            tiny,
        )
    with pytest.raises(ValueError, match="needs the columns stage, accuracy"):
        read_results(spark, f"{tiny}/pool_nodes.parquet")


def test_invalid_results_csv_lines_are_quarantined(spark, tmp_path):
    # The malformed lines are synthetic.
    lines = [
        "Name,Accuracy",
        "GENERATION-1,0.5",
        "GENERATION-1,0,5",
        'GENERATION-1,0"5',
        "GENERATION-1,half",
    ]
    (tmp_path / "sheet.csv").write_text("\n".join(lines))
    box_stats_df = analysis.write_chart_tables(
        spark, str(tmp_path / "sheet.csv"), str(tmp_path / "out")
    )
    assert {row.n for row in box_stats_df.collect()} == {1}
    reasons = enumerate(["wrong_width", "stray_quote", "no_accuracy"], 3)
    expected = [
        ("sheet.csv", line_no, lines[line_no - 1], reason)
        for line_no, reason in reasons
    ]
    assert_same_rows(pq.read_table(tmp_path / "out/set_aside"), expected)


def test_reads_all_rows_from_unpartitioned_reports_directory(spark, tmp_path):
    # The reports are synthetic.
    files = {
        "first.txt": "Name=A\nAccuracy=0.1\nName=B\nAccuracy=0.2\n",
        "second": "Name=A\nAccuracy=0.3\n",
        "job-17.txt": "Name=A\nAccuracy=0.4\n",
        "copied.txt": 'Run={"run_id": 5, "algo": "x", "num_trees": 3}\nName=A\nAccuracy=0.5\n',
        "notes.txt": "to do\n",
    }
    reports_dir = tmp_path / "reports"
    reports_dir.mkdir()
    for name, text in files.items():
        (reports_dir / name).write_text(text)
    options = {"reports": str(reports_dir), "run_id_pattern": r"/job-([0-9]+)\."}
    results_df = bookkeeping.reports_to_results(
        spark, str(tmp_path), str(tmp_path / "out"), **options
    )
    rows = results_df.orderBy("accuracy").collect()
    assert [row.accuracy for row in rows] == [0.1, 0.2, 0.3, 0.4, 0.5] and len(
        {row.run_id for row in rows}
    ) == 4
    assert [(row.run_id, row.algo, row.num_trees) for row in rows[3:]] == [
        (17, None, None),
        (5, "x", 3),
    ]

    def list_rejections(rejected):
        return sorted(
            (path.rpartition("/")[2], reason) for path, reason in rows_of(rejected)
        )

    assert list_rejections(pq.read_table(tmp_path / "out/set_aside")) == [
        ("notes.txt", "no_block")
    ]
    strict_result = read_reports(spark, str(reports_dir), keep_unnamed=False)
    assert [row.run_id for row in strict_result.rows.collect()] == [5]
    assert [reason for _, reason in list_rejections(strict_result.set_aside)].count(
        "unknown_run"
    ) == 3


def test_reports_are_written_in_stage_order_and_round_trip(spark, tmp_path):
    stages = [
        "RANDOM FOREST 2",
        "RANDOM FOREST 10",
        "BEST TREES SELECTION MODEL",
        "GENERATION-2",
        "GENERATION-10",
        "A",
    ]
    pairs = [(0, 0)] * 4 + [(0, 1), (0, 3), (1, 1), (1, 1), (1, 0), (2, 1)]
    predictions = [
        (1, stage, flow_id, *pair)
        for stage in reversed(stages)
        for flow_id, pair in enumerate(pairs)
    ]
    append_parquet_file(
        tmp_path, "stage_predictions", [*predictions, (2, "lone class", 1, 5, 5)]
    )
    append_parquet_file(tmp_path, "experiment_runs", [])
    data_dir = str(tmp_path)
    output_dir = str(tmp_path / "out")
    evaluation.write_report(spark, data_dir, output_dir)

    lines = text_of(tmp_path / "out/reports/run_id=1").splitlines()
    assert [line[5:] for line in lines if line.startswith("Name=")] == stages
    assert lines[1:7] == [
        "Confusion matrix (predicted classes are in columns):",
        *["4 1 0", "1 2 0", "0 1 0", "Accuracy=0.6", "Precision(0.0)=0.8"],
    ]
    assert text_of(tmp_path / "out/reports/run_id=2").endswith(
        "\nWeightedFalsePositiveRate=NaN\n"
    )

    metrics_df = evaluation.stage_metrics(spark, data_dir).drop("n", "n_classes")
    reloaded_df = bookkeeping.reports_to_results(
        spark, data_dir, reports=f"{output_dir}/reports"
    )
    assert sorted(rows_of(reloaded_df.select(*metrics_df.columns))) == sorted(
        rows_of(metrics_df)
    )
    cells_df = parse_confusion_cells(
        blocks(read_reports(spark, f"{output_dir}/reports").rows).select(
            "run_id", "stage", "block"
        )
    )
    assert_same_rows(
        cells_df,
        evaluation.confusion_matrix(spark, data_dir).filter(
            "n > 0 AND prediction != 3"
        ),
    )

    with pytest.raises(FileExistsError):
        evaluation.write_report(spark, data_dir, output_dir)
    evaluation.write_report(spark, data_dir, output_dir, overwrite=True)
    assert text_of(tmp_path / "out/reports/run_id=1").splitlines() == lines


def test_reports_directory_produces_same_results_csv_as_table(spark, awkward, tmp_path):
    for report in load(awkward, "run_reports").to_pylist():
        path = tmp_path / f"reports/run_id={report['run_id']}/{report['report_id']}.txt"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes((report["body"] or "\n").encode())
        os.utime(path, (0, report["written_at"].timestamp() + report["report_id"]))
    results_df = bookkeeping.reports_to_results(
        spark, awkward, str(tmp_path / "out"), reports=str(tmp_path / "reports")
    )
    assert_matches_sql(results_df, "reports_to_results", awkward)

    reloaded_df = read_results(spark, str(tmp_path / "out/sheet")).rows
    csv_replacements = {"GENERATION-1\r": "GENERATION-1 ", "": None}
    assert_same_rows(
        reloaded_df, results_df.select(*reloaded_df.columns).replace(csv_replacements)
    )
    csv_rows = list(csv.DictReader(text_of(tmp_path / "out/sheet").splitlines()))
    assert {
        "Name",
        "Algo",
        "NumTrees",
        "NumForests",
        "TrainingSplit",
        "Accuracy",
    } <= set(csv_rows[0])
    assert ' "quoted", with comma ' in {row["Algo"] for row in csv_rows}


def test_charts_rebuilt_from_files_match_logged_accuracies(spark, small, tmp_path):
    runs_by_id = {
        run["run_id"]: run for run in load(small, "experiment_runs").to_pylist()
    }
    config_cols = ["algo", "num_trees", "num_forests", "training_split"]
    results = [
        (
            row["run_id"],
            row["stage"],
            *map(runs_by_id.get(row["run_id"], {}).get, config_cols),
            row["accuracy"],
        )
        for row in run_reference_sql("stage_metrics", small).to_pylist()
    ]
    append_parquet_file(tmp_path, "run_results", results)
    assert_matches_sql(
        analysis.chart_logged_predictions(spark, small), "analyze_results", tmp_path
    )


def test_invalid_trees_are_quarantined_with_reason(spark, awkward, tmp_path):
    valid_df = saved_ensembles.model_roundtrip(spark, awkward, str(tmp_path / "out"))
    invalid_df = spark.read.parquet(str(tmp_path / "out/unsound"))
    assert_same_rows(
        valid_df.unionByName(invalid_df.drop("reason")), load(awkward, "saved_nodes")
    )
    assert dict(
        invalid_df.filter("run_id = 1").select("tree_no", "reason").distinct().collect()
    ) == {
        **dict.fromkeys([12, 14], "child_of_leaf"),
        16: "no_root",
        **dict.fromkeys([18, 20, 22, 24], "missing_child"),
        26: "missing_parent",
    }


def test_load_run_models_prunes_other_partitions(spark, small, tmp_path):
    nodes_df = read_table(spark, small, "saved_nodes")
    store_dir = str(tmp_path / "store")
    save_run_models(nodes_df, store_dir, expected_nodes=20_000_000)
    run_id, partition = spark.read.parquet(store_dir).select("run_id", "shelf").first()
    other_files = [
        path
        for path in tmp_path.glob("store/*/*/*.parquet")
        if path.parent.name != f"shelf={partition}"
    ]
    assert other_files
    for path in other_files:
        path.write_text("made up for the test: reading this file fails")
    assert_same_rows(
        load_run_models(spark, store_dir, run_id),
        nodes_df.filter(nodes_df.run_id == run_id),
    )


def test_describe_trees_writes_human_readable_rules(spark, tmp_path):
    leaf = None, None
    tree = {1: (3, 0.5, 0), 2: (7, 2.0, 0), 3: (*leaf, 1), 4: (*leaf, 0), 5: (*leaf, 4)}
    append_parquet_file(
        tmp_path,
        "saved_nodes",
        [(8, 1, 1, *leaf, 2), *((8, 0, pos, *node) for pos, node in tree.items())],
    )
    saved_ensembles.describe_trees(spark, str(tmp_path), str(tmp_path / "out"))
    assert text_of(tmp_path / "out/rules").splitlines() == [
        "run 8 tree 0: if f3 <= 0.5 and f7 <= 2.0 then class 0",
        "run 8 tree 0: if f3 <= 0.5 and f7 > 2.0 then class 4",
        "run 8 tree 0: if f3 > 0.5 then class 1",
        "run 8 tree 1: always class 2",
    ]
