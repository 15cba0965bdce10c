"""Jobs that validate submitted runs and parse their text reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct

from graftwood.folders import Output, checkpoint, glob_paths
from graftwood.functions.report_text import CLASS_METRICS
from graftwood.functions.stages import generation_stage
from graftwood.operators.boxes import compute_box_stats
from graftwood.operators.charts import BEFORE_AND_AFTER
from graftwood.operators.report_reading import (
    STAGE_VALUE_CAPTIONS,
    blocks,
    class_values,
    filter_latest_blocks,
    parse_latest_stage_values,
    parse_confusion_cells,
    with_class_lines,
)
from graftwood.operators.runs import (
    check_arguments,
    check_completeness,
    summarize_training_time,
)
from graftwood.sources.report_files import RUN_PARTITION_PATTERN, Reports, read_reports
from graftwood.sources.results_csv import write_results_csv
from graftwood.sources.tables import read_table, table_path

_SHEET_SETTINGS = ("algo", "num_trees", "num_forests", "training_split")


def validate_run_arguments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag submitted runs as runnable if their arguments are valid and their output name is not already in use."""
    return check_arguments(read_table(spark, data_dir, "experiment_runs"))


def run_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which runs need resubmitting because stages are missing from both results and reports."""
    return check_completeness(
        read_table(spark, data_dir, "experiment_runs"),
        read_table(spark, data_dir, "run_results"),
        read_table(spark, data_dir, "run_reports"),
    )


def run_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the reported training time of forests and generations by forest count and tree count."""
    return summarize_training_time(
        read_table(spark, data_dir, "run_reports"),
        read_table(spark, data_dir, "experiment_runs"),
    )


def reports_to_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
    reports: str | None = None,
    run_id_pattern: str = RUN_PARTITION_PATTERN,
) -> DataFrame:
    """Parse each run's latest report, join its settings, and write the results as CSV to ``sheet``.

    ``reports`` points to a table or a directory of text reports to read instead of ``run_reports``. The
    ``experiment_runs`` table is optional if the reports include their own settings.
    """
    output = Output.claim(spark, output_dir, overwrite)
    if reports is None:
        report_data = Reports(read_table(spark, data_dir, "run_reports"))
    else:
        report_data = read_reports(spark, reports, run_id_pattern)
    use_runs_table = report_data.runs is None or glob_paths(
        spark, table_path(data_dir, "experiment_runs")
    )
    return write_results_sheet(
        report_data,
        output,
        read_table(spark, data_dir, "experiment_runs") if use_runs_table else None,
    )


def write_results_sheet(
    reports: Reports, output: Output, submitted_runs: DataFrame | None = None
) -> DataFrame:
    """Write parsed results to ``sheet`` and rejected files to ``set_aside``. A report's own settings take precedence."""
    results = parse_latest_stage_values(reports.rows)
    sources = [runs for runs in (reports.runs, submitted_runs) if runs is not None]
    for index, runs in enumerate(sources):
        settings = runs.select(
            "run_id", struct(*_SHEET_SETTINGS).alias(f"settings_{index}")
        )
        results = results.join(settings, "run_id", "left")
    resolved_settings = coalesce(
        *(f"settings_{index}" for index in range(len(sources)))
    )
    results = checkpoint(
        results.withColumn("known", resolved_settings).select(
            "run_id", "stage", "known.*", *STAGE_VALUE_CAPTIONS
        )
    )
    write_results_csv(results, output.path("sheet"), output.mode)
    if reports.set_aside is not None:
        output.write_table("set_aside", reports.set_aside)
    return results


def report_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the per-class metrics from every report block."""
    lines = with_class_lines(
        blocks(read_table(spark, data_dir, "run_reports")), CLASS_METRICS
    )
    metrics = class_values(lines, CLASS_METRICS)
    return metrics.select(
        "report_id", "block_no", "run_id", "stage", "label", *CLASS_METRICS
    )


def report_confusion_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the confusion matrix cells from every report block, including partially printed matrices."""
    report_blocks = blocks(read_table(spark, data_dir, "run_reports"))
    return parse_confusion_cells(
        report_blocks.select("report_id", "block_no", "stage", "block")
    )


def class_recall_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of per-class recall before and after evolution, using each run's latest report."""
    reports = read_table(spark, data_dir, "run_reports")
    stage_blocks = blocks(reports).filter(
        col("stage").isin(*map(generation_stage, BEFORE_AND_AFTER))
    )
    recalls = class_values(
        filter_latest_blocks(with_class_lines(stage_blocks, ["recall"]), reports),
        ["recall"],
    )
    non_null_recalls = checkpoint(recalls.select("stage", "label", "recall")).dropna()
    return compute_box_stats(non_null_recalls, ["stage", "label"], "recall")
