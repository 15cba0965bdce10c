"""Jobs that compare accuracy across runs. Results without a finite accuracy are excluded."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from graftwood.concurrency import run_concurrently
from graftwood.folders import Output, checkpoint
from graftwood.operators.boxes import (
    approximate_box_stats,
    compute_box_stats,
    mark_outliers,
)
from graftwood.operators.charts import (
    AXIS_ORDER,
    BOX_CHARTS,
    CHART_KEYS,
    CONFIGURATION,
    BoxChart,
    compute_chart_box_stats,
    filter_known_stages,
    label_stages,
    filter_measured_results,
    build_setting_axes,
    build_stage_axis,
    build_trend_points,
)
from graftwood.operators.outcomes import (
    find_convergence,
    compute_gain_by_configuration,
    rank_configurations,
    pivot_generations,
)
from graftwood.plans.bookkeeping import reports_to_results
from graftwood.plans.evaluation import write_report
from graftwood.settings import GENERATIONS
from graftwood.sources.results_csv import parse_result_lines, read_results
from graftwood.sources.tables import read_table


def write_chart_tables(
    spark: SparkSession,
    location: str,
    output_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Write one table per box plot, named after the chart, plus ``trend``; return all box plot statistics.

    ``location`` is a results CSV, a directory of CSVs or a Parquet table. Box statistics are written in axis order,
    and the points of each series in stage order. CSV lines that yield no data point are written to ``set_aside``.
    """
    output = Output.claim(spark, output_dir, overwrite)
    results = read_results(spark, location)
    if results.set_aside is not None:
        output.write_table("set_aside", results.set_aside)
    return _write_charts(results.rows, output)


def _write_charts(results: DataFrame, output: Output) -> DataFrame:
    spark = results.sparkSession

    def write_chart(box_stats: DataFrame, chart: BoxChart) -> None:
        ordered = box_stats.filter(col("chart") == chart.name).orderBy(*AXIS_ORDER)
        output.write_table(
            chart.name,
            label_stages(ordered.drop("chart", *set(CHART_KEYS) - set(chart.keys))),
        )

    def write_box_charts() -> DataFrame:
        box_stats = checkpoint(compute_chart_box_stats(results))
        run_concurrently(
            spark,
            *[partial(write_chart, box_stats, chart) for chart in BOX_CHARTS],
            parallelism=len(BOX_CHARTS),
        )
        return label_stages(box_stats)

    def write_trend() -> None:
        output.write_table(
            "trend", build_trend_points(results).orderBy("algo", "point_no")
        )

    return run_concurrently(spark, write_box_charts, write_trend)[0]


def analyze_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Write the tables for all accuracy charts from the stored run results."""
    return _write_charts(
        _read_results(spark, data_dir), Output.claim(spark, output_dir, overwrite)
    )


def chart_logged_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Rebuild the text ``reports``, the results ``sheet`` and the ``charts`` from the prediction log alone.

    Each step reads the previous step's output files. Returns the box plot statistics for all charts.
    """
    output = Output.claim(spark, output_dir, overwrite)
    write_report(spark, data_dir, output.folder, overwrite=True)
    reports_to_results(
        spark, data_dir, output.folder, overwrite=True, reports=output.path("reports")
    )
    return write_chart_tables(
        spark, output.path("sheet"), output.path("charts"), overwrite=True
    )


def scan_results_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ingested results CSV lines into one typed table, using each file's own header."""
    return parse_result_lines(read_table(spark, data_dir, "result_lines")).drop(
        "run_id"
    )


def stage_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stage names in the results with their sort order and labels, including names that charts would drop."""
    return build_stage_axis(_read_results(spark, data_dir))


def natural_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct tree counts and forest counts in numeric order, with their frequencies."""
    return build_setting_axes(_read_results(spark, data_dir))


def select_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each run's accuracy at selection and in its first two and last two generations into columns."""
    return pivot_generations(_read_results(spark, data_dir))


def accuracy_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy by stage as one series per algorithm, with one point per result."""
    return build_trend_points(_read_results(spark, data_dir))


def box_by_stage_and_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of accuracy by stage and tree count."""
    return label_stages(
        compute_box_stats(
            filter_known_stages(_read_results(spark, data_dir)),
            ["stage_rank", "num_trees"],
            "accuracy",
        )
    )


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outliers in the configuration chart, to help trace failed runs and data entry errors."""
    points = filter_measured_results(_read_results(spark, data_dir)).select(
        "run_id", "stage", *CONFIGURATION, "accuracy"
    )
    return (
        mark_outliers(points, CONFIGURATION, "accuracy")
        .filter(col("side").isNotNull())
        .drop("median")
    )


def approx_box_by_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate accuracy quartiles per configuration in one pass, without sorting."""
    return approximate_box_stats(
        filter_measured_results(_read_results(spark, data_dir)),
        CONFIGURATION,
        "accuracy",
    )


def evolution_gain(
    spark: SparkSession, data_dir: str, generation: int = GENERATIONS
) -> DataFrame:
    """Compare the evolved trees with the selected trees and the best baseline forest, per configuration."""
    return compute_gain_by_configuration(_read_results(spark, data_dir), generation)


def best_configurations(
    spark: SparkSession, data_dir: str, per_split: int = 3
) -> DataFrame:
    """Return the configurations with the best typical final accuracy for each training split."""
    return rank_configurations(
        _read_results(spark, data_dir),
        read_table(spark, data_dir, "experiment_runs"),
        per_split,
    )


def convergence_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each run converged: the generations in which its accuracy peaked and last changed."""
    return find_convergence(_read_results(spark, data_dir))


def _read_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_results")
