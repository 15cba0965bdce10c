"""Build the accuracy chart tables from results with one row per run and stage."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_distinct, explode, lit, when

from graftwood.folders import checkpoint
from graftwood.functions.numbers import is_finite
from graftwood.functions.stages import (
    generation_rank,
    rank_kind,
    rank_label,
    rank_number,
    stage_rank,
)
from graftwood.operators.boxes import compute_box_stats
from graftwood.operators.ranking import number_rows

CONFIGURATION = ("training_split", "num_trees", "num_forests")
CHART_KEYS = ("training_split", "stage_rank", "num_trees", "num_forests")
AXIS_ORDER = ("stage_rank", "num_trees", "num_forests", "training_split")

# Generations for charts that show only a subset of stages. Generation 0 is the selection stage.
BEFORE_AND_AFTER = (0, 15)
FIRST_AND_LAST = (0, 1, 2, 14, 15)


class BoxChart(NamedTuple):
    """A box plot and its grouping keys. Charts grouped by stage show known stages, or only ``generations`` if set."""

    name: str
    keys: tuple[str, ...]
    generations: tuple[int, ...] = ()

    def shows_row(self) -> Column:
        rank = col("stage_rank")
        if self.generations:
            return rank.isin(*map(generation_rank, self.generations))
        return rank.isNotNull() if "stage_rank" in self.keys else lit(True)


BOX_CHARTS = (
    BoxChart("by_stage", ("stage_rank",)),
    BoxChart("by_config", CONFIGURATION),
    BoxChart("forests_by_stage", ("training_split", "stage_rank", "num_forests")),
    BoxChart(
        "forests_before_after",
        ("training_split", "stage_rank", "num_forests"),
        BEFORE_AND_AFTER,
    ),
    BoxChart(
        "trees_by_stage", ("training_split", "stage_rank", "num_trees"), FIRST_AND_LAST
    ),
)


def filter_measured_results(results: DataFrame) -> DataFrame:
    """Keep results with a finite accuracy and add a ``stage_rank`` column."""
    return results.filter(is_finite(col("accuracy"))).withColumn(
        "stage_rank", stage_rank(col("stage"))
    )


def filter_known_stages(results: DataFrame) -> DataFrame:
    return filter_measured_results(results).filter(col("stage_rank").isNotNull())


def label_stages(df: DataFrame) -> DataFrame:
    """Replace ``stage_rank`` with ``stage_label``, preserving column order."""
    label = rank_label(col("stage_rank")).alias("stage_label")
    return df.select(*[label if name == "stage_rank" else name for name in df.columns])


def compute_chart_box_stats(
    results: DataFrame, charts: Sequence[BoxChart] = BOX_CHARTS
) -> DataFrame:
    """Compute box plot statistics for all charts from one frequency table. Keys a chart does not group by are null."""

    def mask_unused_key(key: str) -> Column:
        return when(
            col("chart").isin([chart.name for chart in charts if key in chart.keys]),
            col(key),
        )

    points = (
        checkpoint(
            filter_measured_results(results).groupBy(*CHART_KEYS, "accuracy").count()
        )
        .withColumn(
            "chart",
            explode(array(*[when(chart.shows_row(), chart.name) for chart in charts])),
        )
        .filter(col("chart").isNotNull())
        .withColumns({key: mask_unused_key(key) for key in CHART_KEYS})
    )
    return compute_box_stats(points, ["chart", *CHART_KEYS], "accuracy", copies="count")


def build_trend_points(results: DataFrame) -> DataFrame:
    """Return one point per result with a known stage, numbered in stage order within each ``algo``."""
    order_cols = ["stage_rank", "run_id", "accuracy"]
    points = number_rows(
        filter_known_stages(results).select("algo", *order_cols), ["algo"], order_cols
    )
    return label_stages(
        points.select("algo", col("row_no").alias("point_no"), *order_cols)
    )


def build_stage_axis(results: DataFrame) -> DataFrame:
    """Return each distinct stage with its label and axis position. Both are null for unknown stages."""
    rank = col("stage_rank")
    stage_counts = results.groupBy("stage").agg(count("*").alias("n_rows"))
    ranked = checkpoint(stage_counts.withColumn("stage_rank", stage_rank(col("stage"))))
    return number_rows(ranked, [], [rank.asc_nulls_last(), "stage"]).select(
        "stage",
        rank_kind(rank).alias("kind"),
        rank_number(rank).alias("stage_no"),
        rank_label(rank).alias("stage_label"),
        when(rank.isNotNull(), col("row_no")).cast("int").alias("place"),
        "n_rows",
    )


def build_setting_axes(
    results: DataFrame, settings: Sequence[str] = ("num_trees", "num_forests")
) -> DataFrame:
    """Return each setting's distinct values with their axis position (in numeric order), row count and run count."""
    value_counts = checkpoint(
        results.unpivot("run_id", list(settings), "setting", "value")
        .filter(col("value").isNotNull())
        .groupBy("setting", "value")
        .agg(count("*").alias("n_rows"), count_distinct("run_id").alias("n_runs"))
    )
    ranked = number_rows(value_counts, ["setting"], ["value"])
    return ranked.select(
        "setting", "value", col("row_no").cast("int").alias("place"), "n_rows", "n_runs"
    )
