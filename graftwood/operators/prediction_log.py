"""Queries over the prediction log, which has one row per run, stage and held-out flow."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    getbit,
    lit,
    max_by,
    row_number,
    sort_array,
    when,
)

from graftwood.functions.numbers import sum_if
from graftwood.functions.stages import generation_number
from graftwood.operators.examples import has_valid_label
from graftwood.operators.lookups import join_lookup
from graftwood.operators.metrics import (
    filter_labeled_predictions,
    confusion_counts,
    is_false_alarm,
    is_missed_attack,
    is_right,
)
from graftwood.settings import FLOWS_SHAPE, DatasetShape

RUN_STAGE = ("run_id", "stage")

_MASK_BITS = 64


def compute_family_confusion(predictions: DataFrame, classes: DataFrame) -> DataFrame:
    """Compute the confusion matrix of traffic families for each stage, aggregated over all runs."""

    def family_lookup(join_key: str, family_col: str) -> DataFrame:
        return classes.select(
            col("label").alias(join_key), col("family").alias(family_col)
        )

    return (
        confusion_counts(predictions, RUN_STAGE)
        .join(family_lookup("label", "actual_family"), "label", "left")
        .join(family_lookup("prediction", "predicted_family"), "prediction", "left")
        .groupBy("stage", "actual_family", "predicted_family")
        .agg(
            F.sum("n").alias("n"),
            sum_if(~is_right()).alias("n_wrong"),
            count_distinct("run_id").alias("n_runs"),
        )
        .withColumn(
            "share",
            col("n") / F.sum("n").over(Window.partitionBy("stage", "actual_family")),
        )
    )


def count_flips(predictions: DataFrame) -> DataFrame:
    """Count the flows whose prediction changed since the previous generation, per run and generation.

    Each prediction is exploded to its own generation and the next. A single aggregation then pairs and
    deduplicates them, mostly before the shuffle.
    """
    is_current = col("ahead") == 0
    was_correct = col("was_right")
    is_correct = col("now_right")
    return (
        filter_labeled_predictions(predictions)
        .withColumn("generation", generation_number(col("stage")))
        .withColumn("ahead", explode(when(col("generation").isNotNull(), lit([0, 1]))))
        .groupBy(
            "run_id", "flow_id", (col("generation") + col("ahead")).alias("generation")
        )
        .agg(
            F.max(when(~is_current, col("prediction"))).alias("was"),
            F.max(when(~is_current, is_right())).alias("was_right"),
            F.max(when(is_current, col("prediction"))).alias("now"),
            F.max(when(is_current, is_right())).alias("now_right"),
        )
        .dropna(subset=["was", "now"])
        .groupBy("run_id", "generation")
        .agg(
            count("*").alias("n_flows"),
            count_if(col("now") != col("was")).alias("changed"),
            count_if(~was_correct & is_correct).alias("repaired"),
            count_if(was_correct & ~is_correct).alias("spoiled"),
        )
    )


def compare_recall(predictions: DataFrame) -> DataFrame:
    """Compare per-class recall between each run's selection stage and its last generation."""
    recall_by_stage = (
        filter_labeled_predictions(predictions)
        .groupBy(*RUN_STAGE, "label")
        .agg((count_if(is_right()) / count("*")).alias("recall"))
        .withColumn("generation", generation_number(col("stage")))
    )
    last_generation = col("last_generation")
    return (
        recall_by_stage.groupBy("run_id", "label")
        .agg(
            F.max("generation").alias("last_generation"),
            F.max(when(col("generation") == 0, col("recall"))).alias("recall_before"),
            max_by("recall", "generation").alias("recall_after"),
        )
        .withColumn(
            "last_of_run", F.max(last_generation).over(Window.partitionBy("run_id"))
        )
        .filter(
            (last_generation == col("last_of_run"))
            & (last_generation > 0)
            & col("recall_before").isNotNull()
        )
        .withColumn("lost", (col("recall_before") > 0) & (col("recall_after") == 0))
        .drop("last_of_run")
    )


def rank_hardest_flows(
    predictions: DataFrame,
    flows: DataFrame,
    top_n: int = 20,
    shape: DatasetShape = FLOWS_SHAPE,
) -> DataFrame:
    """Return the ``top_n`` flows per class, ranked by how many runs misclassify them in every stage.

    Runs are pre-aggregated by flow and set of predicted classes, so a flow held out by every run contributes
    only a few rows to the join. Spark applies the per-class limit in each task before the final shuffle.
    """
    predicted_classes, contains_label = _build_predicted_class_set(shape)
    run_counts = (
        predictions.filter(col("prediction").isNotNull())
        .groupBy("flow_id", "run_id")
        .agg(predicted_classes.alias("named"))
        .groupBy("flow_id", "named")
        .agg(count("*").alias("n"))
    )
    rank_window = Window.partitionBy("label").orderBy(
        desc("failed_runs"), "n_runs", "flow_id"
    )
    return (
        run_counts.join(
            flows.filter(has_valid_label(shape)).select("flow_id", "label", "host"),
            "flow_id",
        )
        .groupBy("flow_id", "label", "host")
        .agg(F.sum("n").alias("n_runs"), sum_if(~contains_label).alias("failed_runs"))
        .filter(col("failed_runs") > 0)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("label", "place", "flow_id", "host", "n_runs", "failed_runs")
    )


def count_errors_by_host(predictions: DataFrame, flows: DataFrame) -> DataFrame:
    """Count errors per host across every run's last generation. Flows without a known host form one group."""
    predictions = filter_labeled_predictions(predictions)
    last_stages = (
        predictions.select(*RUN_STAGE)
        .distinct()
        .groupBy("run_id")
        .agg(max_by("stage", generation_number(col("stage"))).alias("stage"))
        .filter(col("stage").isNotNull())
    )
    errors = {
        "n_wrong": ~is_right(),
        "false_alarms": is_false_alarm(),
        "missed": is_missed_attack(),
    }
    return (
        join_lookup(predictions, last_stages, RUN_STAGE)
        .groupBy("flow_id")
        .agg(
            count("*").alias("n"),
            *[count_if(condition).alias(name) for name, condition in errors.items()],
        )
        .join(flows.select("flow_id", "host"), "flow_id", "left")
        .groupBy("host")
        .agg(
            F.sum("n").alias("n"),
            count("*").alias("n_flows"),
            *[F.sum(name).alias(name) for name in errors],
        )
    )


def _build_predicted_class_set(shape: DatasetShape) -> tuple[Column, Column]:
    """Return an aggregate for the set of predicted classes and a predicate for whether it contains the label.

    The predicate expects the aggregate to be aliased as ``named``.
    """
    prediction = when(
        col("prediction").between(0, shape.classes - 1), col("prediction")
    )
    if shape.classes > _MASK_BITS:
        return sort_array(collect_set(prediction)), array_contains(
            "named", col("label")
        )
    mask = bit_or(call_function("shiftleft", lit(1).cast("bigint"), prediction))
    return coalesce(mask, lit(0)), getbit("named", "label") == 1
