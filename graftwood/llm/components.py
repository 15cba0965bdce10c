"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    when,
)

from graftwood.folders import checkpoint
from graftwood.operators.lookups import join_lookup


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with the smallest node in its ``component``, ignoring self-loops.

    The iteration count is logarithmic in the longest path, and a node's edges are never collected into one task.
    """
    high = col("high")
    low = col("low")
    min_node = col("lowest")
    edges_df = pairs_df.select(
        greatest(*pairs_df.columns).alias("high"), least(*pairs_df.columns).alias("low")
    )
    while True:
        edges_df = checkpoint(edges_df.filter(high != low).distinct())
        nodes_df = checkpoint(
            edges_df.select(explode(array(high, low)).alias("node"), low)
            .groupBy("node")
            .agg(F.min(low).alias("lowest"), count("*").alias("degree"))
        )
        # The graph has converged to a star forest once every node with a smaller neighbour has degree 1.
        internal_df = nodes_df.filter((min_node < col("node")) & (col("degree") > 1))
        if internal_df.isEmpty():
            return nodes_df.select("node", min_node.alias("component"))
        large_star_df = join_lookup(
            edges_df,
            internal_df.select(col("node").alias("low"), min_node),
            ["low"],
            "left",
        ).select(high, coalesce(min_node, low).alias("low"))
        edges_df = join_lookup(
            large_star_df,
            large_star_df.groupBy(high).agg(F.min(low).alias("lowest")),
            ["high"],
        ).select(
            when(low == min_node, high).otherwise(low).alias("high"),
            min_node.alias("low"),
        )
