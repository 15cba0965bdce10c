"""Monitor experiments as their inputs, predictions and reports arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, dense_rank, desc, struct

from graftwood.concurrency import run_concurrently
from graftwood.operators.ensemble import Ensemble
from graftwood.operators.examples import filter_valid_examples
from graftwood.operators.fitness import count_correct_by_class
from graftwood.operators.metrics import (
    confusion_counts,
    summary_aggregates,
    compute_per_class_metrics,
)
from graftwood.operators.prediction_log import RUN_STAGE
from graftwood.operators.report_reading import summarize_runs
from graftwood.settings import POPULATION_SIZE
from graftwood.sources.inputs import load_pool
from graftwood.sources.labeled_csv import (
    filter_rejected_lines,
    parse_valid_examples,
    with_verdict,
)
from graftwood.sources.parts import PartitionedTable, SumTable
from graftwood.sources.tables import LINES_SCHEMA, stream_table
from graftwood.streaming.job import AggregateJob, StreamJob


class ExampleLoader(StreamJob):
    """Appends valid CSV lines to ``examples`` and invalid ones to ``quarantine``, and counts both."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        example_schema = (
            "file_name string, line_no bigint, features array<double>, label int"
        )
        self.examples = PartitionedTable(
            spark, f"{self.folder}/examples", example_schema
        )
        self.quarantine = PartitionedTable(
            spark, f"{self.folder}/quarantine", f"{LINES_SCHEMA}, verdict string"
        )
        count_schema = "file_name string, label int, n_lines bigint"
        self.counts = SumTable(
            spark, f"{self.folder}/counts", count_schema, ["file_name", "label"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_verdict(stream_df)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self.examples.add(batch_id, parse_valid_examples(batch)),
            lambda: self.quarantine.add(batch_id, filter_rejected_lines(batch)),
        )
        written_df = self.examples.read([batch_id]).unionByName(
            self.quarantine.read([batch_id]), allowMissingColumns=True
        )
        self.counts.apply(
            written_df.groupBy("file_name", "label").agg(count("*").alias("n_lines")),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.counts.read()


class TreeFitness(StreamJob):
    """Accumulates correct predictions per tree and class in ``counts``, without rescoring earlier flows."""

    def __init__(
        self, pool: Ensemble, folder: str | None = None, size: int = POPULATION_SIZE
    ):
        super().__init__(pool.nodes.sparkSession, folder)
        self._pool, self._size = pool, size
        schema = "tree_no bigint, label int, n_flows bigint, n_right bigint"
        self.counts = SumTable(
            self.spark, f"{self.folder}/counts", schema, ["tree_no", "label"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_examples(stream_df).select("features", "label")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.counts.apply(count_correct_by_class(batch, self._pool), batch_id)

    def read(self) -> DataFrame:
        fitness_rank = dense_rank().over(Window.orderBy(desc("fitness"), "tree_no"))
        return (
            self.counts.read()
            .withColumn("fitness", F.sum("n_right").over(Window.partitionBy("tree_no")))
            .withColumn("selected", fitness_rank <= self._size)
        )


class StageMetrics(AggregateJob):
    """Maintains confusion counts per run and stage, and reports summary metrics and the lowest-recall class."""

    schema = "run_id bigint, stage string, label int, prediction int, n bigint"
    keys = [*RUN_STAGE, "label", "prediction"]

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return confusion_counts(stream_df, RUN_STAGE)

    def read(self) -> DataFrame:
        return (
            compute_per_class_metrics(self.totals.read(), RUN_STAGE)
            .groupBy(*RUN_STAGE)
            .agg(
                *summary_aggregates(),
                F.min(struct("recall", "label"))["label"].alias("worst_label"),
            )
            .select(*RUN_STAGE, "n", "accuracy", "weighted_f1", "worst_label")
        )


class LatestReports(AggregateJob):
    """Summarizes each run's latest report by ``written_at``, so a late-arriving old report never replaces a newer one."""

    schema = (
        "run_id bigint, n_reports bigint, report_id bigint, n_scored int, last_stage string, "
        "last_accuracy double, best_accuracy double"
    )
    keys = ["run_id"]

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return summarize_runs(stream_df)


def stream_labeled_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest CSV lines as examples and count them per file and class. Invalid lines have a null label."""
    return ExampleLoader(spark, output_dir).drain(
        stream_table(spark, data_dir, "flow_lines")
    )


def stream_tree_fitness(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size: int = POPULATION_SIZE,
) -> DataFrame:
    """Update each pool tree's fitness as labeled flows arrive, and flag the top ``size`` trees as selected."""
    job = TreeFitness(load_pool(spark, data_dir), output_dir, size)
    return job.drain(stream_table(spark, data_dir, "labeled_flows"))


def stream_stage_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each stage's confusion counts and summary metrics as predictions are logged."""
    return StageMetrics(spark, output_dir).drain(
        stream_table(spark, data_dir, "stage_predictions")
    )


def stream_latest_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a summary of each run's latest text report as reports arrive."""
    return LatestReports(spark, output_dir).drain(
        stream_table(spark, data_dir, "run_reports")
    )
