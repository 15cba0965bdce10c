"""Render confusion counts as the lines of a text report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_sort,
    col,
    collect_list,
    concat,
    expr,
    posexplode,
    signum,
    struct,
)

from graftwood.functions.report_text import (
    ACCURACY,
    CLASS_METRICS,
    MATRIX_CAPTION,
    NAME,
    TIMES,
    WEIGHTED_METRICS,
)
from graftwood.operators.metrics import summary_aggregates, compute_per_class_metrics


def build_report_lines(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build one report block per group, as rows of ``line_no``, ``caption`` and ``value``.

    ``by`` must include ``stage``. Timings are included if ``by`` also has ``train_seconds`` and ``test_seconds``.
    A block's classes are its labels in ascending order, and its confusion matrix is never truncated.
    """
    timings = {name: caption for name, caption in TIMES.items() if name in by}
    header = [
        _line_sql(f"'{NAME}=' || stage"),
        *_value_lines_sql(timings),
        _line_sql(f"'{MATRIX_CAPTION}'"),
    ]
    matrix_row_sql = "array_join(transform(classes.label, label -> string(coalesce(class.cells[label], 0))), ' ')"
    sections = [
        _to_line_array(header),
        _for_each_class(_line_sql(matrix_row_sql)),
        _to_line_array(_value_lines_sql({"accuracy": ACCURACY})),
        *[
            _for_each_class(
                _line_sql(f"'{caption}(' || class.label || '.0)='", f"class.{name}")
            )
            for name, caption in CLASS_METRICS.items()
        ],
        _to_line_array(_value_lines_sql(WEIGHTED_METRICS)),
    ]
    classes = array_sort(
        collect_list(struct("label", "cells", *CLASS_METRICS)),
        lambda left, right: signum(left["label"].cast("bigint") - right["label"]).cast(
            "int"
        ),
    )
    return (
        compute_per_class_metrics(counts, by)
        .groupBy(*by)
        .agg(classes.alias("classes"), *summary_aggregates())
        .select(*by, posexplode(concat(*sections)).alias("index", "line"))
        .select(*by, (col("index") + 1).alias("line_no"), "line.caption", "line.value")
    )


def _line_sql(caption_sql: str, value_sql: str = "NULL") -> str:
    """Build the SQL struct for one report line from its caption and value expressions."""
    return f"named_struct('caption', {caption_sql}, 'value', double({value_sql}))"


def _value_lines_sql(captions: dict[str, str]) -> list[str]:
    return [_line_sql(f"'{caption}='", name) for name, caption in captions.items()]


def _to_line_array(lines_sql: Sequence[str]) -> Column:
    return array(*map(expr, lines_sql))


def _for_each_class(line_sql: str) -> Column:
    return expr(f"transform(classes, class -> {line_sql})")
