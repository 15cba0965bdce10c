"""Summarize run outcomes from results with one row per run and stage. Duplicates resolve to the highest accuracy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lag,
    lit,
    max_by,
    row_number,
    when,
)

from graftwood.folders import checkpoint
from graftwood.functions.stages import (
    GENERATION_LABEL,
    SELECTION_LABEL,
    forest_number,
    generation_number,
    generation_stage,
)
from graftwood.operators.charts import FIRST_AND_LAST, filter_measured_results
from graftwood.operators.ranking import number_rows
from graftwood.settings import GENERATIONS


def pivot_generations(
    results: DataFrame, generations: Sequence[int] = FIRST_AND_LAST
) -> DataFrame:
    """Pivot accuracy to one row per run and one column per given generation, named by its lowercase label."""
    stages = {
        (
            f"{GENERATION_LABEL}{generation}" if generation else SELECTION_LABEL
        ).lower(): generation_stage(generation)
        for generation in generations
    }
    return (
        filter_measured_results(results)
        .filter(col("stage").isin(*stages.values()))
        .groupBy("run_id")
        .agg(
            *[
                _best_accuracy(col("stage") == stage).alias(label)
                for label, stage in stages.items()
            ]
        )
        .withColumn(
            "n_stages", sum(col(label).isNotNull().cast("int") for label in stages)
        )
    )


def compute_gain_by_configuration(
    results: DataFrame, generation: int = GENERATIONS
) -> DataFrame:
    """Compare accuracy at ``generation`` with each run's selection stage and baseline forests, per configuration."""
    config_cols = ["training_split", "num_forests", "num_trees"]
    stage = col("stage")
    before = col("before")
    after = col("after")
    return (
        filter_measured_results(results)
        .groupBy("run_id", *config_cols)
        .agg(
            _best_accuracy(stage == generation_stage(0)).alias("before"),
            _best_accuracy(stage == generation_stage(generation)).alias("after"),
            _best_accuracy(forest_number(stage).isNotNull()).alias("best_forest"),
        )
        .filter(before.isNotNull() & after.isNotNull())
        .groupBy(*config_cols)
        .agg(
            count("*").alias("n_runs"),
            count_if(after > before).alias("improved"),
            count_if(after == before).alias("unchanged"),
            count_if(after < before).alias("worsened"),
            avg(before).alias("mean_before"),
            avg(after).alias("mean_after"),
            count_if(after > col("best_forest")).alias("beat_forests"),
        )
    )


def rank_configurations(
    results: DataFrame, runs: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` configurations per training split, ranked by the lower median of final run accuracy."""
    hyperparams = ["num_forests", "num_trees", "max_depth", "impurity"]
    config_cols = ["training_split", *hyperparams]
    final_accuracies = checkpoint(
        _aggregate_by_generation(results)
        .groupBy("run_id")
        .agg(max_by("accuracy", "generation").alias("typical_accuracy"))
        .join(runs.select("run_id", *config_cols).dropna(), "run_id")
    )
    rank_window = Window.partitionBy("training_split").orderBy(
        desc("typical_accuracy"), *hyperparams
    )
    return (
        number_rows(final_accuracies, config_cols, ["typical_accuracy"])
        .filter(col("row_no") == ceil(col("n_in_group") / 2))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "training_split",
            "place",
            *hyperparams,
            col("n_in_group").alias("n_runs"),
            "typical_accuracy",
        )
    )


def find_convergence(results: DataFrame) -> DataFrame:
    """Find when each run's accuracy peaked, when it last changed, and how often it dropped.

    Results are deduplicated first, so each window partition holds one row per generation of a run.
    """
    run_window = Window.partitionBy("run_id").orderBy("generation")
    accuracy = col("accuracy")
    generation = col("generation")
    previous_peak = F.max(accuracy).over(
        run_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_peak = coalesce(accuracy > previous_peak, lit(True))
    return (
        _aggregate_by_generation(results)
        .withColumns(
            {"previous": lag(accuracy).over(run_window), "is_record": is_new_peak}
        )
        .groupBy("run_id")
        .agg(
            F.max(generation).alias("last_generation"),
            F.max(accuracy).alias("peak_accuracy"),
            F.max(when(col("is_record"), generation)).alias("peak_generation"),
            F.max(when(accuracy != col("previous"), generation)).alias("last_change"),
            count_if(accuracy < col("previous")).cast("int").alias("n_drops"),
        )
    )


def _best_accuracy(condition: Column) -> Column:
    return F.max(when(condition, col("accuracy")))


def _aggregate_by_generation(results: DataFrame) -> DataFrame:
    return (
        filter_measured_results(results)
        .withColumn("generation", generation_number(col("stage")))
        .filter(col("generation").isNotNull())
        .groupBy("run_id", "generation")
        .agg(F.max("accuracy").alias("accuracy"))
    )
