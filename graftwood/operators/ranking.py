"""Assign row numbers within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from graftwood.folders import checkpoint
from graftwood.limits import GROUP_ROWS
from graftwood.operators.lookups import join_lookup


def has_large_group(df: DataFrame, by: Sequence[str]) -> bool:
    """Return whether any group exceeds the per-task row limit, ``GROUP_ROWS``."""
    max_group_size = (
        df.groupBy(*by).agg(count("*").alias("_rows")).agg(F.max("_rows")).first()[0]
        or 0
    )
    return max_group_size > GROUP_ROWS.of(df.sparkSession)


def number_rows(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based ``row_no`` within each group, ordered by ``order_by``, and the group size as ``n_in_group``.

    Counts the groups first and uses a window function if none exceeds ``GROUP_ROWS``.
    """
    if has_large_group(df, by):
        return _number_large_groups(df, by, order_by)
    window = Window.partitionBy(*by).orderBy(*order_by)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "row_no": row_number().over(window).cast("bigint"),
            "n_in_group": count("*").over(unbounded_window),
        }
    )


def _number_large_groups(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Implement :func:`number_rows` with range partitioning, which splits large groups across tasks.

    The input partition ID is the last range key, so even a large number of identical rows can be split.
    """
    sorted_df = (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*by, *order_by, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*by, *order_by)
    )
    return _number_slices(sorted_df, by)


def _number_slices(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Number presorted rows, where each slice of a group is a contiguous range within one partition.

    Only the slice sizes are shuffled. The checkpoint pins each row's partition and position, so the sizes
    stay consistent with the rows under recomputation.
    """
    indexed = checkpoint(
        df.withColumns(
            {"_slice": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    window = Window.partitionBy(*by)
    rows_before = F.sum("_rows").over(window.orderBy("_slice")) - col("_rows")
    offsets = (
        indexed.groupBy(*by, "_slice")
        .agg(count("*").alias("_rows"), F.min("_place").alias("_first"))
        .select(
            *by,
            "_slice",
            (rows_before - col("_first") + 1).alias("_offset"),
            F.sum("_rows").over(window).alias("n_in_group"),
        )
    )
    return (
        join_lookup(indexed, offsets, [*by, "_slice"])
        .withColumn("row_no", col("_place") + col("_offset"))
        .drop("_slice", "_place", "_offset")
    )
