"""Field names of the text report, and column expressions for parsing it.

A report has one block per stage, which runs from a line starting ``Name=`` to the next. Only newline-terminated
lines are parsed, so a partial number in a truncated file is never read as a valid value. Before
the blocks, an optional ``Run=`` line holds the run's id, series and arguments as JSON, and ``Shared=`` lines mark
timings that cover work shared by several stages.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substring_index,
)

from graftwood.functions.numbers import parse_decimal

RUN, SHARED = "Run", "Shared"

# Report field names in block order. The dicts are keyed by the column that holds each value.
NAME = "Name"
TIMES = {"train_seconds": "TrainingTime", "test_seconds": "TestingTime"}
MATRIX = "Confusion matrix"
MATRIX_CAPTION = "Confusion matrix (predicted classes are in columns):"
ACCURACY = "Accuracy"
CLASS_METRICS = {
    "precision": "Precision",
    "recall": "Recall",
    "fpr": "FPR",
    "f1": "F1-Score",
}
WEIGHTED_METRICS = {
    "weighted_precision": "WeightedPrecision",
    "weighted_recall": "WeightedRecall",
    "weighted_f1": "WeightedF1Score",
    "weighted_fpr": "WeightedFalsePositiveRate",
}


def split_blocks(body: Column) -> Column:
    """Split a report into blocks, each holding the stage name followed by its other lines, separated by newlines."""
    text = concat(lit("\n"), replace(body, lit("\r\n"), lit("\n")))
    partial_line = substring_index(body, "\n", -1)
    complete_lines = left(text, length(text) - length(partial_line) - 1)
    return F.slice(split(complete_lines, f"\n{NAME}="), 2, 2**30)


def block_stage(block: Column) -> Column:
    return substring_index(block, "\n", 1)


def block_value(block: Column, field_name: str) -> Column:
    """Parse the field's first occurrence in the block as a number; return null if it is missing or not finite."""
    return parse_decimal(regexp_extract(block, rf"\n{field_name}=([^\n]*+)", 1))


def is_block_complete(block: Column) -> Column:
    """Check whether the block contains the field that is written last."""
    return block.contains(f"\n{WEIGHTED_METRICS['weighted_fpr']}=")


def parse_class_metrics(block: Column, field_name: str) -> tuple[Column, Column]:
    """Extract parallel arrays of class ids and value strings from lines like ``Recall(3.0)=0.5``."""
    pattern = lit(rf"\n{field_name}\(([0-9]{{1,9}})\.0\)=([^\n]*+)")
    return regexp_extract_all(block, pattern, 1).cast("array<int>"), regexp_extract_all(
        block, pattern, 2
    )
