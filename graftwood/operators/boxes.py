"""Box plot statistics: quartiles, whiskers and outliers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    floor,
    greatest,
    least,
    lit,
    log1p,
    percentile,
    percentile_approx,
    signum,
    when,
)

from graftwood.folders import checkpoint
from graftwood.functions.numbers import sum_if
from graftwood.limits import GROUP_ROWS
from graftwood.operators.lookups import join_lookup
from graftwood.operators.ranking import has_large_group, number_rows

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Whiskers extend up to this many interquartile ranges beyond the box. The tolerance prevents
# floating-point error from flagging a value exactly on the fence as an outlier.
_IQR_MULTIPLIER = 1.5
_FENCE_TOLERANCE = 1e-12

# Histogram buckets per unit of log(1 + |value|): about 1,400 from 0 to 1, and 3 million over all doubles.
_BUCKETS_PER_UNIT = 2048


def mark_outliers(
    df: DataFrame, group_cols: Sequence[str], value_col: str, copies: str | None = None
) -> DataFrame:
    """Add each group's exact quartiles and a ``side`` column that flags outliers as ``low`` or ``high``.

    Quartiles are linearly interpolated at the 0-based rank (n - 1) * p. Values must be finite. ``copies`` names an
    optional frequency weight column. If a group is too large for one task, a histogram locates the buckets that
    contain the quartiles, and only the rows in those buckets are ranked.
    """
    weight = col(copies) if copies else lit(1)
    if has_large_group(df, group_cols):
        weighted = df.select(
            *group_cols, col(value_col).alias("_value"), weight.alias("_weight")
        )
        with_quartiles = join_lookup(
            df, _compute_large_group_quartiles(weighted, group_cols), group_cols
        )
    else:
        quartiles = percentile(value_col, list(QUARTILES.values()), weight).over(
            Window.partitionBy(*group_cols)
        )
        with_quartiles = _unpack_quartiles(df.withColumn("_quartiles", quartiles))
    margin = _IQR_MULTIPLIER * (col("q3") - col("q1")) + _FENCE_TOLERANCE
    side = when(col(value_col) < col("q1") - margin, "low").when(
        col(value_col) > col("q3") + margin, "high"
    )
    return with_quartiles.withColumn("side", side)


def compute_box_stats(
    df: DataFrame, group_cols: Sequence[str], value_col: str, copies: str | None = None
) -> DataFrame:
    """Compute box plot statistics per group.

    Each whisker ends at the most extreme inlier, or at the box edge if no inlier lies beyond it.
    """
    weight = col(copies) if copies else lit(1)
    inlier = when(col("side").isNull(), col(value_col))
    return (
        mark_outliers(
            df.select(*group_cols, value_col, weight.alias("_copies")),
            group_cols,
            value_col,
            "_copies",
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("_copies").alias("n"),
            F.min(least(inlier, "q1")).alias("whisker_lo"),
            *[F.min(name).alias(name) for name in QUARTILES],
            F.max(greatest(inlier, "q3")).alias("whisker_hi"),
            sum_if(col("side").isNotNull(), "_copies").alias("n_outliers"),
        )
    )


def approximate_box_stats(
    df: DataFrame, group_cols: Sequence[str], value_col: str, rank_error: float = 0.002
) -> DataFrame:
    """Compute exact count, min and max with approximate quartiles in one pass, shuffling only sketches."""
    approx_quartiles = percentile_approx(
        value_col, list(QUARTILES.values()), int(1 / rank_error)
    )
    stats = df.groupBy(*group_cols).agg(
        count("*").alias("n"),
        F.min(value_col).alias(f"min_{value_col}"),
        F.max(value_col).alias(f"max_{value_col}"),
        approx_quartiles.alias("_quartiles"),
    )
    return _unpack_quartiles(stats).select(
        *group_cols, "n", f"min_{value_col}", *QUARTILES, f"max_{value_col}"
    )


def _unpack_quartiles(df: DataFrame) -> DataFrame:
    columns = {name: col("_quartiles")[index] for index, name in enumerate(QUARTILES)}
    return df.withColumns(columns).drop("_quartiles")


def _rank(probability: Column | float) -> Column:
    """Return the 1-based, possibly fractional rank of a quantile among a group's ``_total`` values."""
    return (col("_total") - 1) * probability + 1


def _narrow_to_quartile_cells(
    df: DataFrame, partition_cols: Sequence[str], cell_col: str
) -> DataFrame:
    """Aggregate each window partition into ordered cells and keep those needed for a quartile (at most six per group).

    In the input, ``_before`` counts the group's values that precede the row's partition. In the output, it counts
    those that precede the cell, and ``_size`` counts those within it.
    """
    window = Window.partitionBy(*partition_cols)
    n_before = col("_before")
    size = col("_size")

    def is_near_quantile(probability: Column) -> Column:
        return (_rank(probability) > n_before) & (
            _rank(probability) < n_before + size + 1
        )

    return (
        df.groupBy(*partition_cols, cell_col)
        .agg(
            F.sum("_weight").alias("_size"),
            F.max(n_before).alias("_before"),
            F.max("_total").alias("_total"),
        )
        .withColumn(
            "_before", n_before + F.sum(size).over(window.orderBy(cell_col)) - size
        )
        .withColumn("_total", coalesce("_total", F.sum(size).over(window)))
        .filter(exists(lit(list(QUARTILES.values())), is_near_quantile))
    )


def _compute_large_group_quartiles(
    df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute exact quartiles by narrowing each group to a few buckets, then task-sized slices, then single values."""
    value = col("_value")

    def filter_candidates(
        candidates: DataFrame, partition_cols: list[str], cell_col: str
    ) -> DataFrame:
        cells = _narrow_to_quartile_cells(candidates, partition_cols, cell_col).drop(
            "_size"
        )
        return join_lookup(
            candidates.drop("_before", "_total"), cells, [*partition_cols, cell_col]
        )

    def interpolate_quantile(probability: float) -> Column:
        rank = _rank(probability)
        lower, upper = (
            F.max(when(col("_before") < pos, value))
            for pos in (floor(rank), ceil(rank))
        )
        fraction = F.max(rank - floor(rank))
        return when(lower == upper, lower).otherwise(
            (1 - fraction) * lower + fraction * upper
        )

    bucket = floor(signum(value) * log1p(F.abs(value)) * _BUCKETS_PER_UNIT)
    bucketed = df.withColumns(
        {"_bucket": bucket, "_before": lit(0), "_total": lit(None).cast("bigint")}
    )
    ranked = number_rows(
        checkpoint(filter_candidates(bucketed, list(group_cols), "_bucket")),
        [*group_cols, "_bucket"],
        [value],
    )
    sliced = checkpoint(
        ranked.withColumn(
            "_slice_no", ceil(col("row_no") / GROUP_ROWS.of(df.sparkSession))
        )
    )
    values = _narrow_to_quartile_cells(
        filter_candidates(sliced, [*group_cols, "_bucket"], "_slice_no"),
        [*group_cols, "_bucket", "_slice_no"],
        "_value",
    )
    return values.groupBy(*group_cols).agg(
        *[interpolate_quantile(p).alias(name) for name, p in QUARTILES.items()]
    )
