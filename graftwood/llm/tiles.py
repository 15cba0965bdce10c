"""A salted equi-join for join keys that are skewed on both sides."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, lit, pmod, sequence, xxhash64

from graftwood.folders import checkpoint
from graftwood.functions.names import column_named, unused_column_name
from graftwood.limits import Limit
from graftwood.operators.lookups import is_broadcastable, join_materialized

# Target number of rows from each side of the join in one tile of a join key.
TILE_ROWS = Limit("spark.graftwood.llm.tileRows", 500)


def tiled_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames, distributing each skewed key across multiple tasks.

    Each skewed key gets a grid of tiles. Left rows are hashed to a grid row and right rows to a grid column, then
    replicated along it. Every pair is joined in exactly one tile, and no tile has much over ``TILE_ROWS`` rows per side.
    """
    spark = left.sparkSession
    left_salt, right_salt = (
        unused_column_name(hint, left, right) for hint in ("down", "across")
    )
    tagged_keys = left.select(
        *on, lit(1).alias(left_salt), lit(0).alias(right_salt)
    ).union(right.select(*on, lit(0), lit(1)))
    grid_sizes = checkpoint(
        tagged_keys.groupBy(*on)
        .agg(
            *(
                ceil(F.sum(axis) / TILE_ROWS.of(spark)).alias(axis)
                for axis in (left_salt, right_salt)
            )
        )
        .filter(col(left_salt) * col(right_salt) > 1)
    )
    if grid_sizes.isEmpty():
        return left.join(right.hint("merge"), list(on))
    can_broadcast = is_broadcastable(grid_sizes)
    # An explicit partition count prevents AQE coalescing: tiles are small, but their join output is large.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def salt_and_replicate(
        df: DataFrame, hashed_col: str, exploded_col: str
    ) -> DataFrame:
        return (
            join_materialized(df, grid_sizes, on, "left", can_broadcast)
            .fillna(1, [left_salt, right_salt])
            .withColumn(
                hashed_col, pmod(xxhash64(*map(column_named, df.columns)), hashed_col)
            )
            .withColumn(exploded_col, explode(sequence(lit(0), col(exploded_col) - 1)))
            .repartition(n_partitions, *on, left_salt, right_salt)
        )

    joined = salt_and_replicate(left, left_salt, right_salt).join(
        salt_and_replicate(right, right_salt, left_salt).hint("merge"),
        [*on, left_salt, right_salt],
    )
    return joined.drop(left_salt, right_salt)
