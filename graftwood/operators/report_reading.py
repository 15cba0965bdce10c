"""Parse metrics from text reports. Each report is parsed in the task that reads it, so no text is shuffled."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    least,
    lit,
    max_by,
    posexplode,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    trim,
    try_element_at,
    when,
)

from graftwood.functions.numbers import (
    DECIMAL_PATTERN,
    is_integer_in_range,
    parse_decimal,
)
from graftwood.functions.report_text import (
    ACCURACY,
    CLASS_METRICS,
    MATRIX,
    TIMES,
    WEIGHTED_METRICS,
    block_stage,
    block_value,
    parse_class_metrics,
    split_blocks,
)

STAGE_VALUE_CAPTIONS = {**TIMES, "accuracy": ACCURACY, **WEIGHTED_METRICS}

_MAX_COUNT = float(2**63 - 1024)


def blocks(reports: DataFrame) -> DataFrame:
    """Explode reports to one row per block, replacing ``body`` with a 1-based ``block_no``, ``stage`` and ``block``."""
    return (
        reports.select(
            "*", posexplode(split_blocks(col("body"))).alias("block_no", "block")
        )
        .withColumns(
            {"block_no": col("block_no") + 1, "stage": block_stage(col("block"))}
        )
        .drop("body")
    )


def filter_latest_blocks(parsed: DataFrame, reports: DataFrame) -> DataFrame:
    """Filter parsed blocks to each run's latest report, keeping the last block for each stage."""
    latest = reports.groupBy("run_id").agg(
        F.max(struct("written_at", "report_id")).alias("latest")
    )
    keys = ["report_id", "run_id", "stage"]
    values = [
        max_by(name, "block_no").alias(name)
        for name in parsed.columns
        if name not in keys
    ]
    return (
        parsed.join(latest.select("latest.report_id"), "report_id")
        .groupBy(*keys)
        .agg(*values)
    )


def parse_latest_stage_values(reports: DataFrame) -> DataFrame:
    """Parse timings, accuracy and weighted metrics per stage from each run's latest report."""
    values = [
        block_value(col("block"), caption).alias(name)
        for name, caption in STAGE_VALUE_CAPTIONS.items()
    ]
    parsed = blocks(reports).select("report_id", "run_id", "stage", "block_no", *values)
    return filter_latest_blocks(parsed, reports).select(
        "run_id", "stage", *STAGE_VALUE_CAPTIONS
    )


def with_class_lines(report_blocks: DataFrame, metrics: Iterable[str]) -> DataFrame:
    """Replace each block's text with per-class labels and raw values of ``metrics``, for :func:`class_values`."""
    columns = {}
    for metric in metrics:
        labels, raw_values = parse_class_metrics(col("block"), CLASS_METRICS[metric])
        columns |= {f"{metric}_labels": labels, f"{metric}_texts": raw_values}
    return report_blocks.withColumns(columns).drop("block")


def class_values(class_lines: DataFrame, metrics: Iterable[str]) -> DataFrame:
    """Return one row per block and ``label``, parsing each metric from its first matching line."""

    def first_raw_value(metric: str) -> Column:
        index = array_position(f"{metric}_labels", col("label")) - 1
        return get(f"{metric}_texts", index.cast("int"))

    metrics = list(metrics)
    labels = array_distinct(concat(*[f"{metric}_labels" for metric in metrics]))
    return (
        class_lines.withColumn("label", explode(labels))
        .withColumns({metric: first_raw_value(metric) for metric in metrics})
        .withColumns({metric: parse_decimal(col(metric)) for metric in metrics})
        .drop(
            *[
                f"{metric}_{suffix}"
                for metric in metrics
                for suffix in ("labels", "texts")
            ]
        )
    )


def parse_confusion_cells(report_blocks: DataFrame) -> DataFrame:
    """Parse the positive cells of the printed confusion matrices into ``label``, ``prediction`` and ``n``.

    A matrix has no headers, so its classes come from the block's precision lines. It is parsed only if it has
    one line per class, and a truncated line is parsed only up to the truncation.
    """
    block = col("block")
    matrix = regexp_extract(
        block, rf"(?s)\A(?>.*?\n{MATRIX})[^\n]*+(.*?)\n{ACCURACY}=", 1
    )
    classes, _ = parse_class_metrics(block, CLASS_METRICS["precision"])
    leading_numbers = trim(
        regexp_extract("line", rf"\A(?: *+{DECIMAL_PATTERN}(?![^ ]))*+", 0)
    )
    entries = when(col("line") != "", split("line", " +").try_cast("array<double>"))
    invalid_flags = transform(
        "entries", lambda entry: ~is_integer_in_range(entry, -_MAX_COUNT, _MAX_COUNT)
    )
    valid_length = least(
        array_position(array_append(invalid_flags, True), True) - 1, size("classes")
    )
    return (
        report_blocks.withColumns(
            {
                "classes": array_distinct(classes),
                "lines": F.slice(split(matrix, "\n"), 2, 2**30),
            }
        )
        .select(
            "*",
            posexplode(when(size("lines") == size("classes"), col("lines"))).alias(
                "i", "line"
            ),
        )
        .withColumn("line", leading_numbers)
        .withColumn("entries", entries)
        .select(
            "*",
            posexplode(F.slice("entries", 1, valid_length.cast("int"))).alias("j", "n"),
        )
        .filter(col("n") > 0)
        .select(
            *[name for name in report_blocks.columns if name != "block"],
            get("classes", "i").alias("label"),
            get("classes", "j").alias("prediction"),
            col("n").cast("bigint"),
        )
    )


def summarize_runs(reports: DataFrame) -> DataFrame:
    """Return each run's report count and the accuracies from its latest report. Supports streaming input."""

    def parse_score(block: Column) -> Column:
        return struct(
            block_stage(block).alias("stage"),
            block_value(block, ACCURACY).alias("accuracy"),
        )

    scores = transform(split_blocks(coalesce("body", lit(""))), parse_score)
    last_score = try_element_at("scored", lit(-1))
    summary = struct(
        "written_at",
        "report_id",
        size("scored").alias("n_scored"),
        last_score["stage"].alias("last_stage"),
        last_score["accuracy"].alias("last_accuracy"),
        array_max("scored.accuracy").alias("best_accuracy"),
    )
    return (
        reports.withColumn(
            "scored", F.filter(scores, lambda score: score["accuracy"].isNotNull())
        )
        .select("run_id", summary.alias("summary"))
        .groupBy("run_id")
        .agg(count("*").alias("n_reports"), F.max("summary").alias("latest"))
        .select("run_id", "n_reports", "latest.*")
        .drop("written_at")
    )
