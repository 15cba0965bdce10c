"""Read and write labeled CSV: a header line, then rows of unquoted numeric features with the class label last."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_overlap,
    col,
    concat_ws,
    count_if,
    lit,
    sequence,
    substring_index,
    trim,
    when,
)

from graftwood.folders import scratch_table
from graftwood.functions.numbers import DECIMAL_PATTERN, decimal_value
from graftwood.operators.examples import SPLITS, TRAIN
from graftwood.settings import FLOWS_SHAPE, DatasetShape
from graftwood.sources.lines import open_text_files

HEADER, VALID = "header", "valid"
REJECTIONS = ("blank", "wrong_width", "bad_feature", "bad_label")
LINE_KEY = ("file_name", "line_no")

# Fast path: a number this short cannot overflow a double, so most lines are validated without casting their features.
# Plain integers are the most common fields, so they are matched first.
_SHORT_FIELD = (
    r"[0-9]{1,99}+,|-?+[0-9]{1,99}+(?:\.[0-9]*+)?+(?:[eE][+-]?+[0-9]{1,2}+)?+,"
)


class InvalidLineError(ValueError):
    """Raised in strict mode when a line is neither a header nor a valid example."""


def _features(shape: DatasetShape) -> Column:
    return F.slice(F.split("line", ","), 1, shape.width).try_cast("array<double>")


def _last_field() -> Column:
    return substring_index("line", ",", -1)


def _example_columns(shape: DatasetShape) -> dict[str, Column]:
    return {
        "features": _features(shape),
        "label": _last_field().try_cast("double").try_cast("int"),
    }


def with_verdict(lines: DataFrame, shape: DatasetShape = FLOWS_SHAPE) -> DataFrame:
    """Validate each line and add its ``verdict``: header, blank, wrong_width, bad_feature, bad_label or valid."""
    line = col("line")

    def matches_fields(field_pattern: str) -> Column:
        return line.rlike(rf"\A(?:{field_pattern}){{{shape.width}}}+[^,]*+\z")

    # Reference each parsing expression only once. Spark codegen inlines every use into one method, and the JVM does
    # not JIT-compile methods over 8,000 bytes, which makes the whole scan eight times slower.
    has_overflow = arrays_overlap(_features(shape), lit([math.inf, -math.inf]))
    has_valid_features = matches_fields(_SHORT_FIELD) | (
        matches_fields(f" *+{DECIMAL_PATTERN} *+,") & ~has_overflow
    )
    valid_labels = sequence(lit(0), lit(shape.classes - 1)).cast("array<double>")
    has_valid_label = array_contains(valid_labels, decimal_value(_last_field()))
    verdict = (
        when(col("line_no") == 1, HEADER)
        .when(has_valid_features, when(has_valid_label, VALID).otherwise("bad_label"))
        .when(matches_fields("[^,]*+,"), "bad_feature")
        .when(trim(line) == "", "blank")
        .otherwise("wrong_width")
    )
    return lines.withColumn("verdict", verdict)


def parse_lines(lines: DataFrame, shape: DatasetShape = FLOWS_SHAPE) -> DataFrame:
    """Add ``verdict`` and parse valid lines into ``features`` and ``label``. Only other rows keep the raw ``line``."""
    is_valid = col("verdict") == VALID
    parsed_cols = {
        name: when(is_valid, value) for name, value in _example_columns(shape).items()
    }
    return with_verdict(lines, shape).withColumns(
        parsed_cols | {"line": when(~is_valid, col("line"))}
    )


def parse_valid_examples(
    validated_df: DataFrame, shape: DatasetShape = FLOWS_SHAPE
) -> DataFrame:
    """Return the valid lines with ``features`` and ``label`` columns added."""
    return filter_valid_lines(validated_df).withColumns(_example_columns(shape))


def filter_valid_lines(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(col("verdict") == VALID).drop("verdict")


def filter_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation."""
    return validated_df.filter(col("verdict").isin(*REJECTIONS)).select(
        *LINE_KEY, "line", "verdict"
    )


def fail_on_rejected(validated_df: DataFrame) -> None:
    """Raise :class:`InvalidLineError` if any line was rejected. The scan stops as soon as one is found."""
    rejected = filter_rejected_lines(validated_df).drop("line").first()
    if rejected:
        raise InvalidLineError(
            f"{rejected.file_name}, line {rejected.line_no}: {rejected.verdict}"
        )


class ParsedCsv(NamedTuple):
    """Materialized CSV parse results, with row counts per split and per rejection reason."""

    examples: DataFrame
    rejected: DataFrame
    shape: DatasetShape
    counts: dict[str, int]

    @property
    def valid_rows(self) -> int:
        return sum(self.counts[split] for split in SPLITS)

    def require_examples(self) -> None:
        """Raise a ValueError with the likely cause if the training split is empty."""
        if not self.counts[TRAIN]:
            top_reason = max(REJECTIONS, key=self.counts.get)
            raise ValueError(
                f"There are no examples to train on: with {self.shape.width} features and {self.shape.classes} "
                f"classes, {self.valid_rows} lines are valid and {self.counts[top_reason]} are {top_reason}"
            )


@contextmanager
def parsed_csv(
    spark: SparkSession,
    location: str,
    classes: int,
    width: int | None = None,
    split: Column | str = TRAIN,
    strict: bool = False,
) -> Iterator[ParsedCsv]:
    """Parse CSV files, or a table of CSV lines, once and materialize the result temporarily on shared storage.

    The result is partitioned by ``verdict`` and ``split``, so later scans can prune partitions. If ``width`` is omitted,
    the feature count is inferred from the most common header width. With ``strict``, a rejected line raises an error.
    """
    files = open_text_files(spark, location)
    if width is None:
        width = (
            files.headers.filter("commas > 0")
            .agg(F.mode("commas", deterministic=True))
            .first()[0]
            or FLOWS_SHAPE.width
        )
    shape = DatasetShape(width, classes)
    verdict = col("verdict")
    observation = Observation()
    parsed_df = (
        parse_lines(files.lines, shape)
        .withColumn("split", when(verdict == VALID, lit(split)))
        .observe(
            observation,
            *(count_if(col("split") == name).alias(name) for name in SPLITS),
            *(count_if(verdict == name).alias(name) for name in REJECTIONS),
        )
    )
    with scratch_table(
        parsed_df, "examples", partition_by=["verdict", "split"]
    ) as staged_df:
        if strict:
            fail_on_rejected(staged_df)
        yield ParsedCsv(
            filter_valid_lines(staged_df).drop("line"),
            filter_rejected_lines(staged_df),
            shape,
            observation.get,
        )


def write_labeled_csv(
    examples: DataFrame,
    path: str,
    shape: DatasetShape = FLOWS_SHAPE,
    mode: str = "errorifexists",
) -> None:
    """Write examples as CSV files, each with a header. Numeric values round-trip exactly."""
    header = ",".join([*(f"f{index}" for index in range(shape.width)), "label"])
    line = concat_ws(",", col("features").cast("array<string>"), "label")
    # Write each line as a single column, since a column per feature generates code too large to JIT-compile.
    # The separator is never written; it only has to differ from the comma so that nothing gets quoted.
    examples.select(line.alias(header)).write.mode(mode).csv(
        path, header=True, sep="\t"
    )
