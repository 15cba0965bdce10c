"""Multiclass metrics.

Predictions are scanned once and aggregated into confusion counts: ``n`` per group, ``label`` and ``prediction``.
All metrics derive from those counts. A group with k classes has at most k * k of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    lit,
    map_from_entries,
    struct,
    when,
)

from graftwood.functions.numbers import safe_divide, sum_if
from graftwood.settings import BENIGN

SUMMARY_METRICS = (
    "accuracy",
    "weighted_precision",
    "weighted_recall",
    "weighted_f1",
    "weighted_fpr",
)


def is_right() -> Column:
    return col("label") == col("prediction")


def is_false_alarm() -> Column:
    return (col("label") == BENIGN) & (col("prediction") != BENIGN)


def is_missed_attack() -> Column:
    return (col("label") != BENIGN) & (col("prediction") == BENIGN)


def filter_labeled_predictions(predictions: DataFrame) -> DataFrame:
    """Return the rows that have both a label and a prediction."""
    return predictions.filter(col("label").isNotNull() & col("prediction").isNotNull())


def confusion_counts(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the nonzero confusion matrix cells of each group. Supports streaming input."""
    return (
        filter_labeled_predictions(predictions)
        .groupBy(*by, "label", "prediction")
        .agg(count("*").alias("n"))
    )


def densify_confusion_matrix(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Zero-fill each group's confusion matrix over all classes that appear in it as a label or prediction."""
    classes = array_union(collect_set("label"), collect_set("prediction"))
    zero_cells = (
        counts.groupBy(*by)
        # Aggregating n here too lets both uses of the counts share one scan and shuffle.
        .agg(classes.alias("classes"), F.sum("n").alias("total"))
        .filter(col("total") > 0)
        .select(*by, "classes", explode("classes").alias("label"))
        .select(*by, "label", explode("classes").alias("prediction"), lit(0).alias("n"))
    )
    return (
        zero_cells.unionByName(counts)
        .groupBy(*by, "label", "prediction")
        .agg(F.sum("n").alias("n"))
    )


def compute_per_class_metrics(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute one-vs-rest metrics and ``cells`` (counts by predicted class) for each class that occurs as a label.

    Precision is 0 for a class that is never predicted. The false-positive rate is null in a single-class group.
    """

    def class_counts(class_col: str, support: Column, predicted: Column) -> Column:
        return struct(
            col(class_col).alias("class"),
            support.alias("support"),
            predicted.alias("predicted"),
        )

    n, zero = col("n"), lit(0).cast("bigint")
    support = col("support")
    predicted = col("predicted")
    true_positives = col("true_positives")
    # Sorting by class fixes the order of later floating-point sums, so results are exactly reproducible.
    window = Window.partitionBy(*by).orderBy("label")
    total = F.sum(support).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        counts.repartition(*by)
        .select(
            "*",
            inline(
                array(
                    class_counts("label", n, zero), class_counts("prediction", zero, n)
                )
            ),
        )
        .groupBy(*by, "class")
        .agg(
            F.sum(support).alias("support"),
            F.sum(predicted).alias("predicted"),
            sum_if(is_right(), "support").alias("true_positives"),
            map_from_entries(
                collect_list(when(support > 0, struct("prediction", n)))
            ).alias("cells"),
        )
        .withColumnRenamed("class", "label")
        .filter(support > 0)
        .withColumns(
            {
                "precision": coalesce(safe_divide(true_positives, predicted), lit(0.0)),
                "recall": safe_divide(true_positives, support),
                "fpr": safe_divide(predicted - true_positives, total - support),
                "f1": safe_divide(2 * true_positives, support + predicted),
            }
        )
    )


def summary_aggregates() -> list[Column]:
    """Return the ``n``, ``n_classes`` and ``SUMMARY_METRICS`` aggregates over :func:`compute_per_class_metrics`."""
    n = F.sum("support")
    accuracy = F.sum("true_positives") / n

    def weighted_average(metric: str) -> Column:
        return (F.sum(col(metric) * col("support")) / n).alias(f"weighted_{metric}")

    return [
        n.alias("n"),
        count("*").cast("int").alias("n_classes"),
        accuracy.alias("accuracy"),
        weighted_average("precision"),
        accuracy.alias("weighted_recall"),
        weighted_average("f1"),
        weighted_average("fpr"),
    ]


def compute_summary_metrics(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute accuracy and the four support-weighted metrics for each group."""
    return compute_per_class_metrics(counts, by).groupBy(*by).agg(*summary_aggregates())


def count_alarms(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute attack-vs-benign counts and rates per group. Predicting any attack class counts as an alarm."""
    is_benign = col("label") == BENIGN
    predicted_benign = col("prediction") == BENIGN
    detected = col("caught")
    false_alarms = col("false_alarms")
    return (
        counts.groupBy(*by)
        .agg(
            sum_if(~is_benign & ~predicted_benign).alias("caught"),
            sum_if(is_missed_attack()).alias("missed"),
            sum_if(is_false_alarm()).alias("false_alarms"),
            sum_if(is_benign & predicted_benign).alias("passed"),
        )
        .withColumn("detection_rate", safe_divide(detected, detected + col("missed")))
        .withColumn(
            "false_alarm_rate", safe_divide(false_alarms, false_alarms + col("passed"))
        )
    )
