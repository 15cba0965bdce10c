"""Static analysis of stored trees: integrity checks, decision rules, duplicates and feature usage.

No operator collects a large tree or a run's nodes into one task, so only the node position range limits tree size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    bit_xor,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    flatten,
    get,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from graftwood.functions.trees import (
    LEFT,
    NODE_COLUMNS,
    ROOT,
    ancestor,
    depth,
    is_root,
    is_split,
    turns,
)
from graftwood.limits import GROUP_ROWS
from graftwood.operators.lookups import salt_heavy_keys
from graftwood.operators.small_tables import create_index_df
from graftwood.settings import FLOWS_SHAPE

SAVED_TREE_KEY = ("run_id", "tree_no")

# Depth at which large trees are partitioned. With 30 levels: under 2^15 splits above it and 2^16 nodes per subtree.
_PARTITION_DEPTH = 15


def find_corrupt_trees(
    nodes: DataFrame, tree_key: Sequence[str] = SAVED_TREE_KEY
) -> DataFrame:
    """Return trees corrupted by an interrupted save, each with the first ``reason`` that applies.

    The reasons are no_root, missing_child (of a split), missing_parent and child_of_leaf. Each node is grouped
    under both its own position and its parent's, so a group has at most three rows.
    """
    position = col("node_pos")
    is_self = col("steps") == 0
    position_stats = (
        nodes.withColumn("steps", explode(lit([0, 1])))
        .filter(is_self | ~is_root())
        .groupBy(*tree_key, ancestor(position, col("steps")).alias("place"))
        .agg(
            F.max(when(is_self, is_split())).alias("is_split"),
            count_if(~is_self).alias("children"),
        )
    )
    is_split_node = col("is_split")
    is_present = col("is_split").isNotNull()
    reason = (
        when(~bool_or(is_present & (col("place") == ROOT)), "no_root")
        .when(bool_or(is_split_node & (col("children") < 2)), "missing_child")
        .when(bool_or(~is_present), "missing_parent")
        .when(bool_or(~is_split_node & (col("children") > 0)), "child_of_leaf")
    )
    return (
        position_stats.groupBy(*tree_key)
        .agg(reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )


def extract_leaf_rules(
    nodes: DataFrame, tree_key: Sequence[str] = SAVED_TREE_KEY
) -> DataFrame:
    """Return the split conditions on the path to each reachable leaf, in root-to-leaf order.

    A leaf's position determines all its ancestors, so their conditions are looked up directly at any depth. The
    lookup is partition-local: only the nodes are shuffled, not the exploded leaf-ancestor pairs.
    """
    position = col("node_pos")
    is_leaf = col("test").isNull()
    steps = when(~is_leaf, lit([0])).when(
        position > ROOT, sequence(lit(1), depth(position))
    )
    ancestor_window = Window.partitionBy(
        *tree_key, "part", ancestor(position, col("steps"))
    )
    return (
        _partition_by_subtree(nodes, tree_key)
        .withColumn(
            "test", when(is_split(), struct("node_pos", "feature", "threshold"))
        )
        .withColumn("steps", explode_outer(steps))
        .withColumn("answer", collect_list("test").over(ancestor_window))
        .filter(is_leaf)
        .groupBy(*tree_key, "part", "node_pos", "prediction")
        .agg(sort_array(flatten(collect_list("answer"))).alias("path"))
        .filter(size("path") == depth(position))
        .select(
            *tree_key,
            "node_pos",
            depth(position).alias("depth"),
            turns(position).alias("turns"),
            col("path.feature").alias("path_features"),
            col("path.threshold").alias("path_thresholds"),
            "prediction",
        )
    )


def _partition_by_subtree(nodes: DataFrame, tree_key: Sequence[str]) -> DataFrame:
    """Repartition nodes by a ``part`` column that colocates each leaf with all its ancestors.

    A small tree stays in one part. A large tree's subtrees are salted across consecutive partitions, with the splits
    above ``_PARTITION_DEPTH`` replicated to each. Splits with a null in their tree key match no leaf and are dropped.
    """
    spark = nodes.sparkSession
    position = col("node_pos")
    has_tree_key = ~array_contains(
        array(*[col(key).isNull() for key in tree_key]), True
    )
    nodes = nodes.select(*tree_key, *NODE_COLUMNS).filter(has_tree_key | ~is_split())
    is_shared = is_split() & (depth(position) < _PARTITION_DEPTH)
    subtree = ancestor(position, greatest(depth(position) - _PARTITION_DEPTH, lit(0)))
    weight = when(is_split(), 1).otherwise(depth(position))
    salted, replicated = salt_heavy_keys(
        nodes.filter(~is_shared),
        nodes.filter(is_shared),
        tree_key,
        "salt",
        weight,
        subtree,
    )
    # Rows are exploded after the shuffle, so size the partitions by the exploded row count.
    min_partitions = math.ceil(
        (nodes.agg(F.sum(weight)).first()[0] or 0) / GROUP_ROWS.of(spark)
    )
    n_partitions = max(
        min_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    part = (pmod(F.hash(*tree_key), n_partitions) + col("salt")).cast("int")
    keyed_nodes = salted.unionByName(replicated).select(
        *tree_key, part.alias("part"), *NODE_COLUMNS
    )
    return keyed_nodes.repartitionById(n_partitions, "part")


def format_rule() -> Column:
    """A row of :func:`leaf_rules` in words, such as ``if f3 <= 0.5 and f7 > 2.0 then class 4``."""

    def format_predicate(feature: Column, level: Column) -> Column:
        operator = when(substr("turns", level + 1, lit(1)) == LEFT, " <= ").otherwise(
            " > "
        )
        return concat(lit("f"), feature, operator, get("path_thresholds", level))

    predicates = array_join(transform("path_features", format_predicate), " and ")
    condition = when(col("depth") == 0, "always").otherwise(
        concat(lit("if "), predicates, lit(" then"))
    )
    return concat(condition, lit(" class "), col("prediction"))


def fingerprint(*columns: str) -> Column:
    """Aggregate a set of rows into a fingerprint: the row count and two independent 64-bit hashes.

    The aggregate is order-independent, so trees are partially aggregated before the shuffle. Spark's hash
    skips nulls, so each value is preceded by a null flag. The hash also treats -0.0 as 0.0.
    """
    hash_inputs = [expr for name in columns for expr in (col(name).isNull(), col(name))]
    return array(
        count("*"), *[bit_xor(xxhash64(lit(seed), *hash_inputs)) for seed in range(2)]
    )


def find_duplicate_trees(nodes: DataFrame) -> DataFrame:
    """Return each tree's first occurrence and copy count within its run, and the run's distinct tree count.

    Window partitions hold one row per tree of a single run, so their size is bounded by ``MAX_TREES``.
    """
    fingerprint_window = Window.partitionBy("run_id", "fingerprint")
    is_first = col("first_copy") == col("tree_no")
    return (
        nodes.groupBy(*SAVED_TREE_KEY)
        .agg(
            fingerprint(*NODE_COLUMNS).alias("fingerprint"),
            bool_or(is_root()).alias("has_root"),
        )
        .filter("has_root")
        .repartition("run_id")
        .select(
            *SAVED_TREE_KEY,
            F.min("tree_no").over(fingerprint_window).alias("first_copy"),
            count("*").over(fingerprint_window).alias("n_copies"),
        )
        .withColumn("n_distinct", count_if(is_first).over(Window.partitionBy("run_id")))
    )


def count_feature_usage(
    nodes: DataFrame, num_features: int = FLOWS_SHAPE.width
) -> DataFrame:
    """Return split, root, tree and run counts, mean depth and threshold range per feature, including unused ones."""
    sum_aggs = [
        F.sum(name).alias(name) for name in ("n_splits", "n_roots", "total_depth")
    ]
    range_aggs = [
        F.min("min_threshold").alias("min_threshold"),
        F.max("max_threshold").alias("max_threshold"),
    ]
    usage = (
        nodes.filter(is_split())
        .groupBy("feature", *SAVED_TREE_KEY)
        .agg(
            count("*").alias("n_splits"),
            count_if(is_root()).alias("n_roots"),
            F.sum(depth(col("node_pos"))).alias("total_depth"),
            F.min("threshold").alias("min_threshold"),
            F.max("threshold").alias("max_threshold"),
        )
        .groupBy("feature")
        .agg(
            *sum_aggs,
            *range_aggs,
            count("*").alias("n_trees"),
            count_distinct("run_id").alias("n_runs"),
        )
    )
    count_cols = ["n_splits", "n_roots", "n_trees", "n_runs"]
    mean_depth = (col("total_depth") / col("n_splits")).alias("mean_depth")
    return (
        create_index_df(nodes.sparkSession, num_features, "feature")
        .join(usage, "feature", "left")
        .select("feature", *count_cols, mean_depth, "min_threshold", "max_threshold")
        .fillna(0, count_cols)
    )
