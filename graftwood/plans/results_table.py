"""A persistent table of accuracy by run and stage, updated by upserting newly collected reports."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from graftwood.folders import new_temp_path
from graftwood.functions.numbers import finite_or_null
from graftwood.functions.report_text import ACCURACY, block_value
from graftwood.operators.report_reading import blocks
from graftwood.operators.small_tables import create_local_df
from graftwood.sources.parts import MergedTable
from graftwood.sources.tables import read_table

_SCHEMA = (
    "run_id bigint, stage string, written_at timestamp, report_id bigint, block_no int, accuracy double, "
    "was_loaded boolean"
)


class ResultsTable:
    """Stores one row per run and stage. The latest report takes precedence over older reports and loaded rows.

    Each row records the source of its accuracy, so merges are idempotent and independent of batch order.
    An interrupted merge leaves the table unchanged.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = MergedTable(spark, folder, _SCHEMA, _keep_latest)
        self._all_columns = create_local_df(spark, [], _SCHEMA)

    def load(self, results: DataFrame) -> None:
        """Import existing results, deduplicating by run and stage and keeping the highest finite accuracy."""
        accuracy = finite_or_null(col("accuracy")).alias("accuracy")
        valid_results = results.filter(col("stage").isNotNull())
        self._merge(
            valid_results.select(
                "run_id", "stage", accuracy, lit(True).alias("was_loaded")
            )
        )

    def merge_reports(self, reports: DataFrame) -> None:
        accuracies = (
            blocks(reports)
            .withColumn("accuracy", block_value(col("block"), ACCURACY))
            .drop("block")
        )
        self._merge(
            accuracies.filter(col("accuracy").isNotNull()).withColumn(
                "was_loaded", lit(False)
            )
        )

    def read(self) -> DataFrame:
        """Return the stored rows with each row's merge ``action``: kept, updated or inserted."""
        action = (
            when(col("report_id").isNull(), "kept")
            .when(col("was_loaded"), "updated")
            .otherwise("inserted")
        )
        return self._table.read().select(
            "run_id", "stage", "accuracy", "report_id", action.alias("action")
        )

    def _merge(self, rows: DataFrame) -> None:
        changes = _keep_latest(
            self._all_columns.unionByName(rows, allowMissingColumns=True)
        )
        self._table.apply(changes, self._table.next_batch_no())


def upsert_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_batches: int = 2,
) -> DataFrame:
    """Load ``run_results``, upsert ``run_reports`` in batches by time range, and return the merged table."""
    table = ResultsTable(spark, output_dir or new_temp_path(spark, "results"))
    table.load(read_table(spark, data_dir, "run_results"))
    for reports in split_by_time_range(
        read_table(spark, data_dir, "run_reports"), "written_at", num_batches
    ):
        table.merge_reports(reports)
    return table.read()


def split_by_time_range(
    rows: DataFrame, timestamp_col: str, num_ranges: int
) -> list[DataFrame]:
    """Split rows into equal-width time ranges with filters that allow predicate pushdown. Timestamps must be non-null."""
    timestamp = col(timestamp_col)
    min_ts, max_ts = rows.agg(
        *[coalesce(unix_micros(agg(timestamp)), lit(0)) for agg in (F.min, F.max)]
    ).first()
    bounds = [
        timestamp_micros(lit(min_ts + (max_ts + 1 - min_ts) * i // num_ranges))
        for i in range(num_ranges + 1)
    ]
    return [
        rows.filter((timestamp >= start) & (timestamp < end))
        for start, end in pairwise(bounds)
    ]


def _keep_latest(rows: DataFrame) -> DataFrame:
    """Keep the latest row per run and stage. Loaded rows have no timestamp and rank oldest; highest accuracy breaks ties."""
    latest = F.max(struct("written_at", "report_id", "block_no", "accuracy"))
    return (
        rows.groupBy("run_id", "stage")
        .agg(latest.alias("latest"), bool_or("was_loaded").alias("was_loaded"))
        .select("run_id", "stage", "latest.*", "was_loaded")
    )
