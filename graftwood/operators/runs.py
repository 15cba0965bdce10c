"""Validation, completeness checks and training time summaries for submitted runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from graftwood.functions.numbers import is_finite
from graftwood.functions.report_text import TIMES, block_value, is_block_complete
from graftwood.functions.stages import (
    FOREST_PREFIX,
    GENERATION_PREFIX,
    SELECTION,
    forest_number,
    generation_number,
)
from graftwood.operators.report_reading import blocks
from graftwood.settings import ARGUMENT_RULES

_INT_DIGITS = 10


def check_arguments(runs: DataFrame) -> DataFrame:
    """Return each run's invalid arguments and whether an earlier run already uses its output name.

    The earliest run per output name is found by aggregation and joined back on ``run_id``, which avoids
    skew when many runs share a name.
    """
    violations = [
        when(rule(col(name)), None).otherwise(name)
        for name, rule in ARGUMENT_RULES.items()
    ]
    has_output = coalesce(col("out_name") != "", lit(False))
    earliest_runs = (
        runs.filter(has_output)
        .groupBy("out_name")
        .agg(F.min(struct("submitted_at", "run_id")).alias("first"))
        .select("first.run_id", lit(True).alias("is_first"))
    )
    return (
        runs.select(
            "run_id",
            concat_ws(",", *violations).alias("problems"),
            has_output.alias("has_output"),
        )
        .join(earliest_runs, "run_id", "left")
        .select(
            "run_id",
            "problems",
            (col("has_output") & col("is_first").isNull()).alias("output_taken"),
        )
        .withColumn("runnable", (col("problems") == "") & ~col("output_taken"))
    )


def check_completeness(
    runs: DataFrame, results: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return the number of recorded stages and the first missing stage for each run.

    Stages map to slots numbered from 1. To avoid enumerating every expected stage, each recorded slot
    also emits its successor; the first gap is the lowest emitted slot that was not recorded.
    """
    num_forests = col("num_forests")
    stage = col("stage")
    expected = runs.filter((num_forests >= 1) & (col("generations") >= 0)).select(
        "run_id",
        num_forests.cast("bigint"),
        (num_forests.cast("bigint") + 1 + col("generations")).alias("n_expected"),
    )
    recorded_stages = (
        results.filter(is_finite(col("accuracy")))
        .select("run_id", "stage")
        .unionByName(
            blocks(reports)
            .filter(is_block_complete(col("block")))
            .select("run_id", "stage")
        )
    )
    forest_no = forest_number(stage, _INT_DIGITS)
    slot = when(forest_no <= num_forests, forest_no).otherwise(
        num_forests + 1 + generation_number(stage, _INT_DIGITS)
    )
    recorded_slots = (
        recorded_stages.distinct()
        .join(expected, "run_id")
        .withColumn("slot", slot)
        .filter(col("slot") <= col("n_expected"))
        .unionByName(expected.withColumn("slot", lit(0)), allowMissingColumns=True)
    )
    gap, n_found = col("gap"), col("n_found")
    first_missing = (
        when(gap <= num_forests, concat(lit(FOREST_PREFIX), gap))
        .when(gap == num_forests + 1, SELECTION)
        .when(
            gap <= col("n_expected"),
            concat(lit(GENERATION_PREFIX), gap - num_forests - 1),
        )
    )
    status = (
        when(n_found == col("n_expected"), "complete")
        .when(n_found == 0, "absent")
        .otherwise("partial")
    )
    return (
        recorded_slots.withColumn("ahead", explode(lit([0, 1])))
        .groupBy(*expected.columns, (col("slot") + col("ahead")).alias("slot"))
        .agg((F.min("ahead") == 0).alias("is_found"))
        .groupBy(*expected.columns)
        .agg(
            count_if(col("is_found") & (col("slot") > 0)).alias("n_found"),
            F.min(when(~col("is_found"), col("slot"))).alias("gap"),
        )
        .select(
            "run_id",
            "n_expected",
            n_found,
            first_missing.alias("first_missing"),
            status.alias("status"),
        )
    )


def summarize_training_time(reports: DataFrame, runs: DataFrame) -> DataFrame:
    """Aggregate training seconds by forest count, tree count and phase (forest or generation)."""
    stage = col("stage")
    phase = when(stage.startswith(FOREST_PREFIX), "forest").when(
        stage.startswith(GENERATION_PREFIX), "generation"
    )
    seconds = block_value(col("block"), TIMES["train_seconds"])
    per_run = (
        blocks(reports)
        .select("run_id", phase.alias("phase"), seconds.alias("seconds"))
        .filter(col("phase").isNotNull())
        .groupBy("run_id", "phase")
        .agg(
            count("seconds").alias("n"),
            F.sum("seconds").alias("total"),
            F.max("seconds").alias("longest"),
        )
        .filter(col("n") > 0)
    )
    return (
        per_run.join(
            runs.select("run_id", "num_forests", "num_trees"), "run_id", "left"
        )
        .groupBy("num_forests", "num_trees", "phase")
        .agg(
            count("*").alias("n_runs"),
            F.sum("n").alias("n_blocks"),
            F.sum("total").alias("total_seconds"),
            (F.sum("total") / F.sum("n")).alias("mean_seconds"),
            F.max("longest").alias("max_seconds"),
        )
    )
