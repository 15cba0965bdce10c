"""Re-evaluate the best saved ensembles on files that were not used for model selection."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, struct

from graftwood.folders import Output, checkpoint
from graftwood.operators.ensemble import Ensemble
from graftwood.operators.fitness import evaluate_ensembles_by_run, evaluate_trees_by_run
from graftwood.operators.lookups import join_lookup
from graftwood.operators.metrics import (
    SUMMARY_METRICS,
    confusion_counts,
    compute_summary_metrics,
)
from graftwood.operators.report_writing import build_report_lines
from graftwood.operators.small_tables import create_local_df
from graftwood.operators.tree_audit import SAVED_TREE_KEY
from graftwood.operators.voting import vote
from graftwood.settings import FLOWS_SHAPE
from graftwood.sources.inputs import read_valid_flows
from graftwood.sources.labeled_csv import parsed_csv
from graftwood.sources.report_files import write_report_files
from graftwood.sources.tables import read_table, table_path

RETEST_STAGE = "SAVED ENSEMBLE RETEST"

_COUNTS_SCHEMA = "run_id bigint, file_name string, label int, prediction int, n bigint"


def retest_best_ensembles(
    spark: SparkSession,
    data_dir: str,
    input_path: str | None = None,
    output_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Select the best saved ensemble per training split and evaluate it on each labeled CSV file without retraining.

    Each run's tree weights and ``own_accuracy`` are computed on its holdout flows. Selecting on that accuracy biases
    it upward, so the CSV files are only used after selection. ``input_path`` is a CSV file, a directory of CSV files
    or a table of their lines, and defaults to the ``flow_lines`` table in ``data_dir``.

    Writes the ``chosen`` runs, their ``confusion`` counts by file, the ``rejected`` lines with their reasons, and under
    ``reports`` one report per selected run, covering all valid lines.
    """
    output = Output.claim(spark, output_dir, overwrite)
    nodes = read_table(spark, data_dir, "saved_nodes")
    holdout_dfs = read_table(spark, data_dir, "stage_predictions"), read_valid_flows(
        spark, data_dir
    )
    weights = checkpoint(
        evaluate_trees_by_run(nodes, *holdout_dfs).select(
            *SAVED_TREE_KEY, col("fitness").alias("weight")
        )
    )
    metrics = evaluate_ensembles_by_run(nodes, weights, *holdout_dfs)
    best_runs = output.write_table(
        "chosen",
        _select_best_run_per_split(
            metrics, read_table(spark, data_dir, "experiment_runs")
        ),
    )
    ensemble = _merge_ensembles(
        nodes, join_lookup(weights, best_runs.select("run_id"), ["run_id"], "left_semi")
    )
    with parsed_csv(
        spark,
        input_path or table_path(data_dir, "flow_lines"),
        FLOWS_SHAPE.classes,
        FLOWS_SHAPE.width,
    ) as parsed:
        counts = output.write_table(
            "confusion", _compute_confusion_by_file(parsed.examples, ensemble)
        )
        output.write_table("rejected", parsed.rejected)
    grouped_counts = counts.groupBy(
        "run_id", lit(RETEST_STAGE).alias("stage"), "label", "prediction"
    )
    lines = build_report_lines(
        grouped_counts.agg(F.sum("n").alias("n")), ["run_id", "stage"]
    )
    write_report_files(lines, output.path("reports"), output.mode)
    return join_lookup(
        compute_summary_metrics(counts, ["run_id", "file_name"]), best_runs, ["run_id"]
    ).select(
        "training_split",
        "file_name",
        "run_id",
        "own_accuracy",
        col("n").alias("n_lines"),
        *SUMMARY_METRICS,
    )


def _select_best_run_per_split(metrics: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the most accurate run per finite ``training_split``, breaking ties by most flows, then lowest run ID."""
    run_splits = runs.filter(F.abs("training_split") < float("inf")).select(
        "run_id", "training_split"
    )
    sort_key = struct(
        -col("accuracy"), -col("n_flows"), "run_id", "accuracy", "n_flows"
    )
    return (
        metrics.join(run_splits, "run_id")
        .groupBy("training_split")
        .agg(F.min(sort_key).alias("best"))
        .select(
            "training_split",
            "best.run_id",
            col("best.accuracy").alias("own_accuracy"),
            "best.n_flows",
        )
    )


def _merge_ensembles(nodes: DataFrame, weights: DataFrame) -> Ensemble:
    """Combine the weighted trees of all runs under new unique IDs, so every run can be evaluated in one pass."""
    weights_with_id = weights.withColumn("voter_no", monotonically_increasing_id())
    return Ensemble(
        join_lookup(nodes, weights_with_id, SAVED_TREE_KEY)
        .drop("tree_no")
        .withColumnRenamed("voter_no", "tree_no")
    )


def _compute_confusion_by_file(examples: DataFrame, ensemble: Ensemble) -> DataFrame:
    spark = examples.sparkSession
    weights_by_run = defaultdict(dict)
    for tree_no, root in ensemble.roots.items():
        weights_by_run[root["run_id"]][tree_no] = root["weight"]
    if not weights_by_run:
        return create_local_df(spark, [], _COUNTS_SCHEMA)
    predictions = vote(
        examples,
        ensemble,
        dict(enumerate(weights_by_run.values())),
        ["file_name", "label"],
    )
    runs = create_local_df(
        spark, enumerate(weights_by_run), "ballot_no int, run_id bigint"
    )
    return runs.join(
        confusion_counts(predictions, ["ballot_no", "file_name"]), "ballot_no"
    ).drop("ballot_no")
