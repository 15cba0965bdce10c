"""Read text files into a DataFrame of numbered lines."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    instr,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
)

from graftwood.folders import absolute_path, checkpoint
from graftwood.operators.lookups import join_lookup
from graftwood.sources.tables import conform_to_schema, try_read_parquet


class TextFiles(NamedTuple):
    """The ``lines`` of a set of files, and the number of ``commas`` in each file's header line."""

    lines: DataFrame
    headers: DataFrame


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read ``file_name``, ``line_no`` (1-based) and ``line`` from a file, a directory or a table of lines."""
    return open_text_files(spark, location).lines


def open_text_files(spark: SparkSession, location: str) -> TextFiles:
    """Read and number lines in parallel. A first pass counts the lines per input split; no text is materialized."""
    comma_count = octet_length("line") - octet_length(replace("line", lit(",")))
    if (table := try_read_parquet(spark, location)) is not None:
        lines = conform_to_schema(table, "flow_lines")
        return TextFiles(
            lines, lines.filter(col("line_no") == 1).select(comma_count.alias("commas"))
        )
    text_df = spark.read.text(location, recursiveFileLookup=True).select(
        _relative_file_path(absolute_path(spark, location)).alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line"),
    )
    indexed_df = _with_fixed_splits(text_df).withColumn(
        "place", monotonically_increasing_id()
    )
    split_keys = ["file_name", "split_start"]
    is_first_split = col("split_start") == 0
    preceding_count = F.sum("n").over(
        Window.partitionBy("file_name").orderBy("split_start")
    ) - col("n")
    split_stats = checkpoint(
        indexed_df.groupBy(*split_keys).agg(
            count("*").alias("n"),
            F.min("place").alias("first"),
            min_by(when(is_first_split, comma_count), "place").alias("commas"),
        )
    )
    offsets = split_stats.select(
        *split_keys, (preceding_count - col("first") + 1).alias("offset")
    )
    lines = join_lookup(indexed_df, offsets, split_keys).selectExpr(
        "file_name", "place + offset AS line_no", "line"
    )
    return TextFiles(lines, split_stats.filter(is_first_split).select("commas"))


def _with_fixed_splits(df: DataFrame) -> DataFrame:
    """Pin a scan's partitioning so each task reads the same rows on every pass, even if the executor count changes."""
    spark, jdf = df.sparkSession, df._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def _relative_file_path(base_path: str) -> Column:
    """Return the file path relative to ``base_path``, so same-named files in different subdirectories do not collide."""
    uri = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    prefix = base_path.rstrip("/") + "/"
    return (
        when(uri.contains(prefix), substr(uri, instr(uri, prefix) + len(prefix)))
        .when(uri.endswith(base_path), substring_index(uri, "/", -1))
        .otherwise(uri)
    )
