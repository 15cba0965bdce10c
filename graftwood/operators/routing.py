"""Distributed traversal for trees that are too numerous or too large to broadcast."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from graftwood.folders import checkpoint
from graftwood.functions.trees import NODE_COLUMNS, depth, is_root
from graftwood.functions.vectorized import PackedTrees, as_matrix, sum_weighted_votes
from graftwood.limits import BLOCK_FLOWS, MODEL_NODES
from graftwood.operators.lookups import join_lookup

TERMINAL_NODE_SCHEMA = "tree_no bigint, node_pos bigint, prediction int"

# Maximum trees per shard. Together with the block size, this bounds the rows returned by one UDF call.
_SHARD_TREES = 128

# Nodes replicated to more blocks than this are first repartitioned across the executors.
_REPEATS_IN_PLACE = 16


def traverse_by_key(
    flows: DataFrame,
    nodes: DataFrame,
    key: str,
    flow_counts: DataFrame,
    id_col: str,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Route each flow through every tree with the same ``key``, returning the terminal node per flow and tree.

    For each key, flows are hashed by ``id_col`` into blocks and trees are grouped into shards, both of bounded
    size. Each block-shard pair is processed in its own UDF call. ``flow_counts`` gives ``n_flows`` per key, which
    may be an overestimate. Trees too large for a shard are traversed with joins.
    """
    nodes = nodes.select(key, "tree_no", *NODE_COLUMNS)
    blocks, shards, oversized = _partition_into_cells(
        flows, nodes, key, flow_counts, id_col, keep_cols
    )
    terminals = _traverse_blocks(blocks, shards, key, keep_cols)
    return (
        terminals
        if oversized is None
        else terminals.unionByName(
            _traverse_by_joins(flows, oversized, key, keep_cols).drop("features")
        )
    )


def count_correct_by_key(
    examples: DataFrame,
    nodes: DataFrame,
    gates: DataFrame,
    key: str,
    flow_counts: DataFrame,
    id_col: str,
) -> DataFrame:
    """Count matching examples (``n_flows``) and their correct predictions (``n_right``) per key and ``gate_no``.

    A gate is a split condition that selects the examples evaluated by tree ``tree_no``. It compares ``feature`` with
    ``threshold`` and matches the left side of the split, or the right side if ``passes_right`` is true. Work is
    partitioned as in :func:`traverse_by_key`, but each UDF call returns only counts.
    """
    # Union gates in as rows with a null position so they are partitioned with their tree.
    tree_rows = nodes.select(key, "tree_no", *NODE_COLUMNS).unionByName(
        gates, allowMissingColumns=True
    )
    blocks, shards, oversized = _partition_into_cells(
        examples, tree_rows, key, flow_counts, id_col, ["label"]
    )
    counts = _count_correct_in_blocks(blocks, shards, key)
    if oversized is not None:
        is_gate = col("gate_no").isNotNull()
        terminals = _traverse_by_joins(
            examples, oversized.filter(~is_gate), key, ["label"]
        )
        matches = (col("features")[col("feature")] > col("threshold")) == col(
            "passes_right"
        )
        is_correct = matches & (col("prediction") == col("label"))
        with_gates = join_lookup(
            terminals,
            oversized.filter(is_gate).select(*gates.columns),
            [key, "tree_no"],
        )
        counts = counts.union(
            with_gates.select(
                key, "gate_no", matches.cast("bigint"), is_correct.cast("bigint")
            )
        )
    return counts.groupBy(key, "gate_no").agg(
        F.sum("n_flows").alias("n_flows"), F.sum("n_right").alias("n_right")
    )


def vote_by_key(
    examples: DataFrame,
    nodes: DataFrame,
    weights: DataFrame,
    key: str,
    flow_counts: DataFrame,
    id_col: str,
) -> DataFrame:
    """Return ``label`` and ``prediction`` per key and example, using a weighted vote of the key's trees.

    Among classes with votes, the highest total ``weight`` wins, and ties go to the smallest class. Work is partitioned
    as in :func:`traverse_by_key`, but each UDF call pre-aggregates its votes, so an example yields one row per voted
    class rather than per tree. If a key has examples, each of its trees must have a weight.
    """
    example_cols = [key, id_col, "label"]
    # Union weights in as rows with a null position so they are partitioned with their tree.
    tree_rows = nodes.select(key, "tree_no", *NODE_COLUMNS).unionByName(
        weights, allowMissingColumns=True
    )
    blocks, shards, oversized = _partition_into_cells(
        examples, tree_rows, key, flow_counts, id_col, example_cols[1:]
    )
    votes = _sum_votes_in_blocks(blocks, shards, key, example_cols[1:])
    if oversized is not None:
        is_weight = col("weight").isNotNull()
        terminals = _traverse_by_joins(
            examples, oversized.filter(~is_weight), key, example_cols[1:]
        )
        weighted = join_lookup(
            terminals,
            oversized.filter(is_weight).select(*weights.columns),
            [key, "tree_no"],
        )
        votes = votes.union(weighted.select(*votes.columns))
    return (
        votes.repartition(*example_cols)
        .groupBy(*example_cols, "prediction")
        .agg(F.sum("weight").alias("weight"))
        .groupBy(*example_cols)
        .agg(
            F.min(struct(-col("weight"), "prediction"))["prediction"].alias(
                "prediction"
            )
        )
    )


def _partition_into_cells(
    flows: DataFrame,
    nodes: DataFrame,
    key: str,
    flow_counts: DataFrame,
    id_col: str,
    keep_cols: Sequence[str],
) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """Return the flows and nodes of each (key, shard, block) cell, and the nodes of any trees too large for a shard."""
    layout = checkpoint(_assign_tree_shards(nodes, key, flow_counts))
    is_oversized = col("_shard").isNull()
    n_oversized, max_blocks = layout.agg(
        count_if(is_oversized), F.max("_blocks")
    ).first()

    sharded_trees = layout.filter(~is_oversized)
    key_layout = sharded_trees.groupBy(key).agg(
        F.max("_shard").alias("_last"), F.max("_blocks").alias("_blocks")
    )
    blocks = join_lookup(flows, key_layout, [key]).select(
        key,
        explode(sequence(lit(0), "_last")).alias("_shard"),
        pmod(xxhash64(id_col), col("_blocks")).alias("_block"),
        "features",
        *keep_cols,
    )
    shards = join_lookup(nodes, sharded_trees, [key, "tree_no"])
    if (max_blocks or 0) > _REPEATS_IN_PLACE:
        n_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        shards = shards.repartition(n_partitions, key, "tree_no", "node_pos")
    shards = shards.withColumn("_block", explode(sequence(lit(0), col("_blocks") - 1)))

    oversized = (
        checkpoint(
            join_lookup(
                nodes, layout.filter(is_oversized), [key, "tree_no"], "left_semi"
            )
        )
        if n_oversized
        else None
    )
    return blocks, shards.drop("_blocks"), oversized


def _assign_tree_shards(
    nodes: DataFrame, key: str, flow_counts: DataFrame
) -> DataFrame:
    """Return each tree's shard (null if the tree is oversized) and the number of flow blocks for its key."""
    spark = nodes.sparkSession
    max_nodes = MODEL_NODES.of(spark)
    load = when(
        col("n_nodes") <= max_nodes, greatest("n_nodes", lit(max_nodes // _SHARD_TREES))
    )
    load_before = F.sum(load).over(Window.partitionBy(key).orderBy("tree_no")) - load
    return (
        nodes.groupBy(key, "tree_no")
        .agg(count("*").alias("n_nodes"), bool_or(is_root()).alias("has_root"))
        .filter("has_root")
        .join(flow_counts, key)
        .select(
            key,
            "tree_no",
            floor(load_before / max_nodes).alias("_shard"),
            ceil(col("n_flows") / BLOCK_FLOWS.of(spark)).alias("_blocks"),
        )
    )


def _traverse_blocks(
    blocks: DataFrame, shards: DataFrame, key: str, keep_cols: Sequence[str]
) -> DataFrame:
    passthrough_cols = [key, *keep_cols]

    def traverse(flows: pa.Table, nodes: pa.Table) -> pa.Table:
        trees = PackedTrees(nodes)
        traversals = trees.walk(as_matrix(flows["features"].combine_chunks()))
        return pa.table(traversals.as_rows(trees.tree_nos, flows, passthrough_cols))

    schema = StructType(
        [
            *blocks.select(*passthrough_cols).schema,
            *StructType.fromDDL(TERMINAL_NODE_SCHEMA),
        ]
    )
    cell_keys = [key, "_shard", "_block"]
    return (
        blocks.groupBy(*cell_keys)
        .cogroup(shards.groupBy(*cell_keys))
        .applyInArrow(traverse, schema)
    )


def _count_correct_in_blocks(
    blocks: DataFrame, shards: DataFrame, key: str
) -> DataFrame:
    def count_correct(examples: pa.Table, shard: pa.Table) -> pa.Table:
        gates, trees = shard.filter(shard["gate_no"].is_valid()), PackedTrees(
            shard.filter(shard["gate_no"].is_null())
        )
        gates = gates if len(examples) else gates[:0]
        vectors = as_matrix(examples["features"].combine_chunks())
        is_correct = (
            trees.walk(vectors, with_positions=False).classes
            == examples["label"].to_numpy()
        )
        counts = np.zeros((2, len(gates)), dtype=np.int64)
        tree_indices = np.searchsorted(trees.tree_nos, gates["tree_no"])
        feature, threshold, passes_right = (
            gates[name].to_numpy() for name in ("feature", "threshold", "passes_right")
        )
        for start in range(0, len(gates), _SHARD_TREES):
            batch = slice(start, start + _SHARD_TREES)
            matches = (
                vectors.T[feature[batch]] > threshold[batch, None]
            ) == passes_right[batch, None]
            counts[:, batch] = matches.sum(axis=1), (
                matches & is_correct[tree_indices[batch]]
            ).sum(axis=1)
        return pa.table(
            {
                key: gates[key],
                "gate_no": gates["gate_no"],
                "n_flows": counts[0],
                "n_right": counts[1],
            }
        )

    schema = StructType(
        [
            shards.schema[key],
            *StructType.fromDDL("gate_no bigint, n_flows bigint, n_right bigint"),
        ]
    )
    cell_keys = [key, "_shard", "_block"]
    return (
        blocks.groupBy(*cell_keys)
        .cogroup(shards.groupBy(*cell_keys))
        .applyInArrow(count_correct, schema)
    )


def _sum_votes_in_blocks(
    blocks: DataFrame, shards: DataFrame, key: str, keep_cols: Sequence[str]
) -> DataFrame:
    passthrough_cols = [key, *keep_cols]

    def sum_votes(flows: pa.Table, shard: pa.Table) -> pa.Table:
        weights = (
            shard.filter(shard["weight"].is_valid())
            .sort_by("tree_no")["weight"]
            .to_numpy()
        )
        trees = PackedTrees(shard.filter(shard["weight"].is_null()))
        totals = sum_weighted_votes(
            trees.walk(
                as_matrix(flows["features"].combine_chunks()), with_positions=False
            ).classes,
            weights,
        )
        flow_indices, voted_classes = np.nonzero(totals >= 0)
        votes = {
            "prediction": voted_classes.astype(np.int32),
            "weight": totals[flow_indices, voted_classes],
        }
        return pa.table(
            {name: flows[name].take(flow_indices) for name in passthrough_cols} | votes
        )

    schema = StructType(
        [
            *blocks.select(*passthrough_cols).schema,
            *StructType.fromDDL("prediction int, weight bigint"),
        ]
    )
    cell_keys = [key, "_shard", "_block"]
    return (
        blocks.groupBy(*cell_keys)
        .cogroup(shards.groupBy(*cell_keys))
        .applyInArrow(sum_votes, schema)
    )


def _traverse_by_joins(
    flows: DataFrame, nodes: DataFrame, key: str, keep_cols: Sequence[str]
) -> DataFrame:
    """Traverse trees with one join per level, so that no task has to hold a whole tree."""
    node = struct(*NODE_COLUMNS)
    goes_right = col("features")[col("node.feature")] > col("node.threshold")
    child_pos = 2 * col("node.node_pos") + goes_right.cast("int")

    roots = nodes.filter(is_root()).select(key, "tree_no", node.alias("node"))
    traversals = join_lookup(flows.select(key, "features", *keep_cols), roots, [key])
    for level in range(1, nodes.agg(F.max(depth(col("node_pos")))).first()[0] + 1):
        children = nodes.filter(depth(col("node_pos")) == level).select(
            key, "tree_no", col("node_pos").alias("wanted"), node.alias("child")
        )
        with_child_pos = checkpoint(traversals.withColumn("wanted", child_pos))
        traversals = (
            join_lookup(with_child_pos, children, [key, "tree_no", "wanted"], "left")
            .withColumn("node", coalesce("child", "node"))
            .drop("child")
        )
    return traversals.select(
        key, "features", *keep_cols, "tree_no", "node.node_pos", "node.prediction"
    )
