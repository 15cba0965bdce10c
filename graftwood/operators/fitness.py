"""Evaluate individual trees on labeled examples and select the best. Fitness is the number of correct predictions."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    shiftright,
)

from graftwood.folders import checkpoint
from graftwood.functions.numbers import safe_divide, sum_if
from graftwood.functions.trees import ancestor, depth, is_root, is_split
from graftwood.functions.vectorized import TraversalResult, count_pairwise_intersections
from graftwood.operators.ensemble import Ensemble
from graftwood.operators.lookups import salt_heavy_keys
from graftwood.operators.routing import count_correct_by_key, vote_by_key
from graftwood.operators.small_tables import create_index_df
from graftwood.settings import FLOWS_SHAPE

# Limits the number of tree pairs whose counts a task holds in memory at once.
_MAX_BATCH_PAIRS = 100_000


def rank_by_fitness(*partition_cols: str) -> Column:
    """Return each tree's 1-based rank by descending fitness, breaking ties by ascending ``tree_no``.

    Each window partition has one row per tree of a single ensemble, so it is bounded by ``MAX_TREES``.
    """
    return row_number().over(
        Window.partitionBy(*partition_cols).orderBy(desc("fitness"), "tree_no")
    )


def count_correct_by_class(examples: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Count examples (``n_flows``) and correct predictions (``n_right``) per tree and label."""
    tree_nos = ensemble.tree_nos

    def process_batch(
        batch: pa.RecordBatch, traversal: TraversalResult
    ) -> Iterator[dict]:
        labels = batch["label"].to_numpy()
        unique_labels, label_counts = np.unique(labels, return_counts=True)
        tree_idx, label_idx = pairs = np.indices(
            (len(tree_nos), len(unique_labels))
        ).reshape(2, -1)
        yield {
            "tree_no": tree_nos[tree_idx],
            "label": unique_labels[label_idx],
            "n_flows": label_counts[label_idx],
            "n_right": count_pairwise_intersections(
                traversal.classes == labels, unique_labels[:, None] == labels, pairs.T
            ),
        }

    return (
        ensemble.scan(
            examples,
            process_batch,
            "tree_no bigint, label int, n_flows bigint, n_right bigint",
            reads=["label"],
        )
        .groupBy("tree_no", "label")
        .agg(F.sum("n_flows").alias("n_flows"), F.sum("n_right").alias("n_right"))
    )


def evaluate_trees(examples: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Return each tree's root row with ``n_flows``, ``fitness`` and ``accuracy`` (null if there are no examples)."""
    totals = (
        count_correct_by_class(examples, ensemble)
        .groupBy("tree_no")
        .agg(F.sum("n_flows").alias("n_flows"), F.sum("n_right").alias("fitness"))
    )
    return (
        ensemble.nodes.filter(is_root())
        .join(totals, "tree_no", "left")
        .fillna(0, ["n_flows", "fitness"])
        .withColumn("accuracy", safe_divide("fitness", "n_flows"))
    )


def select_fittest(
    scored_trees: DataFrame, size: int, *partition_cols: str
) -> DataFrame:
    """Return the ``size`` fittest trees, overall or per group, with their rank in ``place``."""
    return scored_trees.withColumn("place", rank_by_fitness(*partition_cols)).filter(
        col("place") <= size
    )


def weight_fittest_trees(
    examples: DataFrame, ensemble: Ensemble, size: int
) -> DataFrame:
    """Return the nodes of the ``size`` fittest trees, with each tree's fitness as its voting ``weight``."""
    fittest = (
        evaluate_trees(examples, ensemble)
        .orderBy(desc("fitness"), "tree_no")
        .limit(size)
    )
    return ensemble.nodes.join(
        fittest.select("tree_no", col("fitness").alias("weight")), "tree_no"
    )


def count_correct_by_run(
    nodes: DataFrame, gates: DataFrame, held_out: DataFrame, examples: DataFrame
) -> DataFrame:
    """Apply :func:`count_correct_by_key` to multiple runs at once, each on its own held-out examples.

    ``held_out`` has ``run_id`` and ``flow_id`` and may contain duplicates. Runs without examples produce no rows.
    """
    flows, flow_counts = _join_held_out_examples(held_out, examples)
    return count_correct_by_key(flows, nodes, gates, "run_id", flow_counts, "flow_id")


def evaluate_ensembles_by_run(
    nodes: DataFrame, weights: DataFrame, held_out: DataFrame, examples: DataFrame
) -> DataFrame:
    """Compute ``n_flows`` and ``accuracy`` on each run's held-out examples, weighting tree votes by ``weight``."""
    flows, flow_counts = _join_held_out_examples(held_out, examples)
    correct_count = count_if(col("prediction") == col("label"))
    return (
        vote_by_key(flows, nodes, weights, "run_id", flow_counts, "flow_id")
        .groupBy("run_id")
        .agg(
            count("*").alias("n_flows"), (correct_count / count("*")).alias("accuracy")
        )
    )


def _join_held_out_examples(
    held_out: DataFrame, examples: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return one row per run and held-out example, along with an upper bound on each run's ``n_flows``."""
    held_out = checkpoint(held_out.select("run_id", "flow_id").distinct())
    flow_counts = held_out.groupBy("run_id").agg(count("*").alias("n_flows"))
    # Use a salted sort-merge join: every run may hold out the same flow, and both sides may be too large to hash.
    salted_keys, salted_examples = salt_heavy_keys(
        held_out, examples.select("flow_id", "features", "label"), ["flow_id"], "salt"
    )
    return (
        salted_keys.join(salted_examples.hint("merge"), ["flow_id", "salt"]).drop(
            "salt"
        ),
        flow_counts,
    )


def evaluate_trees_by_run(
    nodes: DataFrame, held_out: DataFrame, examples: DataFrame
) -> DataFrame:
    """Compute ``n_flows``, ``fitness`` and ``accuracy`` for each tree on its run's held-out examples."""
    passthrough_gates = (
        nodes.filter(is_root())
        .select("run_id", "tree_no", col("tree_no").alias("gate_no"))
        .withColumns(
            {"feature": lit(0), "threshold": lit(math.inf), "passes_right": lit(False)}
        )
    )
    return (
        count_correct_by_run(nodes, passthrough_gates, held_out, examples)
        .withColumnsRenamed({"gate_no": "tree_no", "n_right": "fitness"})
        .withColumn("accuracy", safe_divide("fitness", "n_flows"))
    )


def count_visits(examples: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Count the examples visiting each node (``n``), by ``label`` and by whether the tree is correct (``is_right``).

    Each task counts only the terminal node of each traversal. These small aggregates are then propagated to the
    node's ancestors, so the result may have multiple rows per node and label.
    """
    tree_nos = ensemble.tree_nos
    terminal_pos = col("node_pos")

    def process_batch(
        batch: pa.RecordBatch, traversal: TraversalResult
    ) -> Iterator[dict]:
        labels, label_codes = np.unique(batch["label"].to_numpy(), return_inverse=True)
        node_keys = (np.arange(len(tree_nos))[:, None] << 33) + traversal.positions
        packed_keys = 2 * (node_keys * len(labels) + label_codes) + (
            traversal.classes == labels[label_codes]
        )
        packed_keys, n = np.unique(packed_keys, return_counts=True)
        node_keys, label_idx = np.divmod(packed_keys >> 1, len(labels))
        tree_idx, position = np.divmod(node_keys, 2**33)
        is_correct = packed_keys % 2 == 1
        yield {
            "tree_no": tree_nos[tree_idx],
            "node_pos": position,
            "label": labels[label_idx],
            "is_right": is_correct,
            "n": n,
        }

    output_schema = (
        "tree_no bigint, node_pos bigint, label int, is_right boolean, n bigint"
    )
    return (
        ensemble.scan(
            examples,
            process_batch,
            output_schema,
            reads=["label"],
            with_positions=True,
            sums=["n"],
        )
        .groupBy("tree_no", "node_pos", "label", "is_right")
        .agg(F.sum("n").alias("n"))
        .withColumn("steps", explode(sequence(lit(0), depth(terminal_pos))))
        .withColumn("node_pos", ancestor(terminal_pos, col("steps")))
    )


def compute_node_coverage(examples: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Count the examples reaching each node, and how many the node itself and the full tree classify correctly."""
    return (
        ensemble.nodes.join(
            count_visits(examples, ensemble), ["tree_no", "node_pos"], "left"
        )
        .groupBy("tree_no", "node_pos")
        .agg(
            coalesce(F.sum("n"), lit(0)).alias("reached"),
            sum_if(col("label") == col("prediction")).alias("right_here"),
            sum_if(col("is_right")).alias("right_below"),
        )
    )


def compute_gini_importance(
    examples: DataFrame, nodes: DataFrame, num_features: int = FLOWS_SHAPE.width
) -> DataFrame:
    """Compute each feature's number of effective splits, total Gini impurity decrease and normalized importance.

    A split sending l examples left and r right has a gain of l * r / (l + r) times the squared distance between the
    two label distributions. It is effective if both sides receive examples, even when a child node is missing.
    """
    position = col("node_pos")
    node_key = ["tree_no", "node_pos"]
    split_nodes = nodes.filter(is_split())
    child_pos = explode(array(2 * position, 2 * position + 1)).alias("node_pos")
    children = split_nodes.select("tree_no", child_pos, "prediction")
    padded_nodes = nodes.unionByName(
        children.join(nodes, node_key, "left_anti"), allowMissingColumns=True
    )
    left_total, right_total = (
        F.sum(side).over(Window.partitionBy(*node_key)) for side in ("left", "right")
    )
    proportion_diff = safe_divide("left", left_total) - safe_divide(
        "right", right_total
    )
    gains = (
        count_visits(examples, Ensemble(padded_nodes))
        .groupBy("tree_no", shiftright(position, 1).alias("node_pos"), "label")
        .agg(
            sum_if(position % 2 == 0).alias("left"),
            sum_if(position % 2 == 1).alias("right"),
        )
        .withColumn(
            "gain",
            left_total
            / (left_total + right_total)
            * right_total
            * proportion_diff
            * proportion_diff,
        )
        .dropna(subset="gain")
        .join(split_nodes, node_key)
        .groupBy("feature")
        .agg(count_distinct(*node_key).alias("n_splits"), F.sum("gain").alias("gain"))
    )
    return (
        create_index_df(nodes.sparkSession, num_features, "feature")
        .join(gains, "feature", "left")
        .fillna(0)
        .withColumn(
            "importance", safe_divide("gain", F.sum("gain").over(Window.partitionBy()))
        )
    )


def compare_trees(examples: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Count how often the trees in each pair agree, are both correct and are both incorrect.

    Tasks count using bitsets, which avoids materializing a row per flow and tree pair.
    """
    tree_nos = ensemble.tree_nos
    tree_indices = np.arange(len(tree_nos))
    chunks = np.array_split(
        tree_indices,
        min(len(tree_indices) ** 2 // _MAX_BATCH_PAIRS, len(tree_indices)) + 1,
    )

    def process_batch(
        batch: pa.RecordBatch, traversal: TraversalResult
    ) -> Iterator[dict]:
        is_correct = traversal.classes == batch["label"].to_numpy()
        class_masks = [
            traversal.classes == label
            for label in np.flatnonzero(np.bincount(traversal.classes.ravel()))
        ]
        for chunk in chunks:
            first_idx, second_idx = np.nonzero(chunk[:, None] < tree_indices)
            pairs = np.column_stack([chunk[first_idx], second_idx])
            yield {
                "tree_a": tree_nos[pairs[:, 0]],
                "tree_b": tree_nos[pairs[:, 1]],
                "n_flows": np.full(len(pairs), len(batch)),
                "agree": sum(
                    (
                        count_pairwise_intersections(mask, mask, pairs)
                        for mask in class_masks
                    ),
                    np.zeros(len(pairs), int),
                ),
                "both_right": count_pairwise_intersections(
                    is_correct, is_correct, pairs
                ),
                "both_wrong": count_pairwise_intersections(
                    ~is_correct, ~is_correct, pairs
                ),
            }

    count_cols = ["n_flows", "agree", "both_right", "both_wrong"]
    output_schema = ", ".join(
        f"{name} bigint" for name in ["tree_a", "tree_b", *count_cols]
    )
    all_pairs = (
        ensemble.nodes.filter(is_root())
        .select(col("tree_no").alias("tree_a"), explode(lit(tree_nos)).alias("tree_b"))
        .filter(col("tree_a") < col("tree_b"))
        .withColumns(dict.fromkeys(count_cols, lit(0)))
    )
    return (
        ensemble.scan(examples, process_batch, output_schema, reads=["label"])
        .unionByName(all_pairs)
        .groupBy("tree_a", "tree_b")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
        .withColumn(
            "disagreement", safe_divide(col("n_flows") - col("agree"), "n_flows")
        )
        .drop("n_flows")
    )
