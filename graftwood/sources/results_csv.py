"""Read and write results CSV files, which have one row per run and stage and may differ in column order.

Spark's CSV reader applies one column order to a whole directory, so the files are read as lines and each
line is joined to the header of its own file.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    get,
    lit,
    regexp_extract_all,
    replace,
    translate,
    when,
)

from graftwood.folders import checkpoint
from graftwood.functions.numbers import parse_decimal, parse_whole
from graftwood.operators.lookups import join_lookup
from graftwood.sources.lines import read_lines
from graftwood.sources.tables import conform_to_schema, try_read_parquet

# Maps table column names to CSV header names.
CSV_HEADERS = {
    "run_id": "RunId",
    "stage": "Name",
    "algo": "Algo",
    "num_trees": "NumTrees",
    "num_forests": "NumForests",
    "training_split": "TrainingSplit",
    "accuracy": "Accuracy",
}

_NULL_VALUES = ("", "NA")
_QUOTED, _BARE = r'(?:[^"]++|"")*+', r'[^",]*+'


def _fields(line: Column) -> Column:
    """Split a CSV line into fields and strip enclosing quotes. Return null if the quoting is malformed."""
    terminated_line = concat(line, lit(","))
    fields = regexp_extract_all(
        terminated_line, lit(f'"?+((?<="){_QUOTED}|{_BARE})"?+,')
    )
    return when(terminated_line.rlike(rf'\A(?:(?:"{_QUOTED}"|{_BARE}),)++\z'), fields)


def _text(field: Column) -> Column:
    return when(~field.isin(*_NULL_VALUES), replace(field, lit('""'), lit('"')))


_PARSERS = {
    "run_id": lambda field: _text(field).try_cast("bigint"),
    "stage": _text,
    "algo": _text,
    "num_trees": parse_whole,
    "num_forests": parse_whole,
    "training_split": parse_decimal,
    "accuracy": parse_decimal,
}


def parse_result_lines(lines_df: DataFrame, with_faults: bool = False) -> DataFrame:
    """Parse results CSV lines into typed columns, skipping empty lines and repeated headers.

    A line is ``well_formed`` if its quoting is valid and its field count matches the header. All values of a
    malformed line are null, as are missing values, missing columns and unparseable numbers. With
    ``with_faults``, a line that yields no accuracy keeps its raw text in ``line`` and gets a ``reason``.
    """
    headers_df = (
        lines_df.filter(col("line_no") == 1)
        .withColumn("captions", _fields(col("line")))
        .select(
            "file_name",
            col("line").alias("header"),
            array_size("captions").alias("width"),
            *[
                (array_position("captions", header_name) - 1)
                .cast("int")
                .alias(f"{name}_at")
                for name, header_name in CSV_HEADERS.items()
            ],
        )
    )
    raw_cols = {
        name: when(col("well_formed"), get("fields", f"{name}_at"))
        for name in CSV_HEADERS
    }
    reason = (
        when(col("width").isNull(), "no_header")
        .when(col("fields").isNull(), "stray_quote")
        .when(~col("well_formed"), "wrong_width")
        .when(col("accuracy").isNull(), "no_accuracy")
    )
    error_cols = [
        when(reason.isNotNull(), col("line")).alias("line"),
        reason.alias("reason"),
    ]
    return (
        join_lookup(
            lines_df.filter((col("line_no") > 1) & (col("line") != "")),
            headers_df,
            ["file_name"],
            "left",
        )
        .filter(~col("line").eqNullSafe(col("header")))
        .withColumn("fields", _fields(col("line")))
        .withColumn(
            "well_formed", coalesce(array_size("fields") == col("width"), lit(False))
        )
        .withColumns(raw_cols)
        .withColumns({name: parse(col(name)) for name, parse in _PARSERS.items()})
        .select(
            "file_name",
            "line_no",
            "well_formed",
            *CSV_HEADERS,
            *(error_cols if with_faults else ()),
        )
    )


class Results(NamedTuple):
    """Rows in the ``run_results`` schema. For CSV input, ``set_aside`` holds invalid lines with their ``reason``."""

    rows: DataFrame
    set_aside: DataFrame | None = None


def read_results(spark: SparkSession, path: str) -> Results:
    """Read results from a Parquet table or from CSV files. CSV input is parsed once and checkpointed.

    Missing columns other than stage and accuracy are filled with null.
    """
    if (parquet_df := try_read_parquet(spark, path)) is not None:
        return Results(
            conform_to_schema(
                parquet_df,
                "run_results",
                optional=CSV_HEADERS.keys() - {"stage", "accuracy"},
            )
        )
    parsed_df = checkpoint(
        parse_result_lines(read_lines(spark, path), with_faults=True)
    )
    return Results(
        parsed_df.filter("well_formed").select(*CSV_HEADERS),
        parsed_df.dropna(subset="reason").select(
            "file_name", "line_no", "line", "reason"
        ),
    )


def write_results_csv(
    results_df: DataFrame, output_dir: str, mode: str = "errorifexists"
) -> None:
    """Write results as CSV. Commas, quotes and surrounding spaces in strings survive a round trip.

    Line breaks in strings become spaces, so each row is one line and the files stay splittable across tasks.
    Empty strings and ``NA`` are indistinguishable from missing values and are read back as null.
    """
    single_line_cols = {
        name: translate(name, "\r\n", "  ")
        for name, dtype in results_df.dtypes
        if dtype == "string"
    }
    results_df.withColumns(single_line_cols).withColumnsRenamed(CSV_HEADERS).write.mode(
        mode
    ).csv(
        output_dir,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
