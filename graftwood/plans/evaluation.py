"""Jobs that evaluate the predictions logged by runs. Rows without a label or a prediction are excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graftwood.folders import Output, checkpoint
from graftwood.operators.metrics import (
    count_alarms,
    confusion_counts,
    compute_summary_metrics,
    compute_per_class_metrics,
    densify_confusion_matrix,
)
from graftwood.operators.prediction_log import (
    RUN_STAGE,
    compare_recall,
    compute_family_confusion,
    count_errors_by_host,
    count_flips,
    rank_hardest_flows,
)
from graftwood.operators.report_writing import build_report_lines
from graftwood.sources.report_files import write_report_files
from graftwood.sources.tables import read_table


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dense, square confusion matrix for each run and stage, one row per cell."""
    return densify_confusion_matrix(_counts(spark, data_dir), RUN_STAGE)


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall, false-positive rate and F1 for each run and stage."""
    return compute_per_class_metrics(_counts(spark, data_dir), RUN_STAGE).drop("cells")


def stage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and the four support-weighted metrics for each run and stage."""
    return compute_summary_metrics(_counts(spark, data_dir), RUN_STAGE)


def attack_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detected attacks, missed attacks and false alarms for each run and stage, ignoring the attack type."""
    return count_alarms(_counts(spark, data_dir), RUN_STAGE)


def write_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Write each run's evaluation as a text file under ``reports``, and return all report lines."""
    output = Output.claim(spark, output_dir, overwrite)
    lines = checkpoint(build_report_lines(_counts(spark, data_dir), RUN_STAGE))
    write_report_files(lines, output.path("reports"), output.mode)
    return lines


def family_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion between traffic families for each stage, aggregated over all runs."""
    return compute_family_confusion(
        _read_prediction_log(spark, data_dir),
        read_table(spark, data_dir, "traffic_classes"),
    )


def stage_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flows whose prediction became correct or incorrect between consecutive generations."""
    return count_flips(_read_prediction_log(spark, data_dir))


def class_recall_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each class's recall at selection with its recall in the last generation."""
    return compare_recall(_read_prediction_log(spark, data_dir))


def hardest_flows(spark: SparkSession, data_dir: str, per_class: int = 20) -> DataFrame:
    """Return the flows in each class that the most runs never classify correctly, for manual review."""
    return rank_hardest_flows(
        _read_prediction_log(spark, data_dir),
        read_table(spark, data_dir, "labeled_flows"),
        per_class,
    )


def errors_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count false alarms and missed attacks per host, using each run's final ensemble."""
    return count_errors_by_host(
        _read_prediction_log(spark, data_dir),
        read_table(spark, data_dir, "labeled_flows"),
    )


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stage_predictions")


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return confusion_counts(_read_prediction_log(spark, data_dir), RUN_STAGE)
