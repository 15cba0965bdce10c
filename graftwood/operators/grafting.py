"""Donor sampling, grafting and survivor selection for multiple ensembles at once, using joins on their node table."""

from __future__ import annotations

import math
from typing import TypeVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    posexplode,
    row_number,
    when,
)

from graftwood.folders import checkpoint
from graftwood.functions.draws import portable_hash
from graftwood.functions.trees import (
    MAX_TREES,
    NODE_COLUMNS,
    RIGHT,
    ROOT,
    SIDES,
    is_root,
    is_split,
    root_branch,
)
from graftwood.operators.fitness import count_correct_by_run
from graftwood.operators.pieces import ROOT_CLASS, split_into_pieces, piece_no

# The two helpers below are shared by this module's joins (Column) and single-population evolution (int).
Number = TypeVar("Number", int, Column)


def donor_position(position: Number, size: Number, random_value: Number) -> Number:
    """Return the donor's position among ``size`` trees, excluding the recipient's own ``position``."""
    return (position + 1 + random_value % (size - 1)) % size


def make_child_tree_no(generation: int, position: Number, side_no: Number) -> Number:
    """Return a ``tree_no`` that does not collide with any stored tree or other child."""
    return generation * MAX_TREES + len(SIDES) * position + side_no


def sample_donors(nodes: DataFrame, generation: int = 1) -> DataFrame:
    """Sample a ``donor_no`` from the same run for each tree and side, using ``run_id`` as the seed.

    ``child_no`` identifies the child, and ``can_graft`` is false if either root is a leaf. Only root rows
    are read, so each run's window partition has at most ``MAX_TREES`` rows.
    """
    run_window = Window.partitionBy("run_id")
    trees = (
        nodes.filter(is_root())
        .select(
            "run_id",
            "tree_no",
            is_split().alias("has_branches"),
            (row_number().over(run_window.orderBy("tree_no")) - 1)
            .cast("bigint")
            .alias("position"),
            count("*").over(run_window).alias("size"),
        )
        .filter(col("size") > 1)
    )
    random_value = portable_hash(
        col("run_id"), lit(generation), col("tree_no"), col("side")
    )
    recipients = trees.select(
        "*", posexplode(lit(list(SIDES))).alias("side_no", "side")
    ).withColumn(
        "donor_position",
        donor_position(col("position"), greatest("size", lit(2)), random_value),
    )
    donors = trees.select(
        "run_id",
        col("position").alias("donor_position"),
        col("tree_no").alias("donor_no"),
        col("has_branches").alias("donor_has_branches"),
    )
    return recipients.join(donors, ["run_id", "donor_position"]).select(
        "run_id",
        "tree_no",
        "side",
        "donor_no",
        make_child_tree_no(generation, col("position"), col("side_no")).alias(
            "child_no"
        ),
        (col("has_branches") & col("donor_has_branches")).alias("can_graft"),
    )


def graft(nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Build each child's nodes by replacing the recipient's branch on the pair's side with the donor's.

    Branches stay on the same side, so node positions are unchanged and a single join builds every child.
    """
    pair_cols = [name for name in pairs.columns if name != "can_graft"]
    sources = pairs.filter("can_graft").select(
        *pair_cols, posexplode(array("tree_no", "donor_no")).alias("is_donor", "source")
    )
    is_grafted = root_branch(col("node_pos")).eqNullSafe(col("side"))
    return (
        nodes.select("run_id", col("tree_no").alias("source"), *NODE_COLUMNS)
        .join(sources.hint("merge"), ["run_id", "source"])
        .filter(is_grafted == (col("is_donor") == 1))
        .select(*pair_cols, *NODE_COLUMNS)
    )


def evaluate_with_children(
    nodes: DataFrame, pairs: DataFrame, held_out: DataFrame, examples: DataFrame
) -> DataFrame:
    """Compute ``fitness`` for every tree and child on its run's examples, without materializing the children.

    Fitness is the sum of two halves: each branch's correct predictions on the examples that the root routes to it.
    Each branch is traversed once, with one gate (split predicate) per root it is paired with. Each child adds
    only one new half.
    """
    tree_key = ["run_id", "tree_no"]
    side_no = (col("side") == RIGHT).cast("int")
    roots = nodes.filter(is_root()).select(*tree_key, "feature", "threshold")
    parent_halves = roots.select(
        *tree_key,
        explode(lit(list(SIDES))).alias("side"),
        col("tree_no").alias("donor_no"),
    )
    grafts = pairs.filter("can_graft").select(*tree_key, "side", "donor_no", "child_no")
    branch_roots = nodes.filter(col("node_pos").isin(2 * ROOT, 2 * ROOT + 1)).select(
        "run_id",
        col("tree_no").alias("donor_no"),
        root_branch(col("node_pos")).alias("side"),
        "node_pos",
    )
    # Fall back to the root's class when traversal stops at the root. A leaf root routes all examples left.
    is_reachable = is_split() & col("node_pos").isNotNull()
    branch = piece_no(col("donor_no"), side_no)
    root_class = piece_no(col("tree_no"), ROOT_CLASS)
    gates = checkpoint(
        parent_halves.unionByName(grafts, allowMissingColumns=True)
        .join(roots, tree_key)
        .join(branch_roots, ["run_id", "donor_no", "side"], "left")
        .select(
            "run_id",
            when(is_reachable, branch).otherwise(root_class).alias("tree_no"),
            (2 * coalesce("child_no", col("tree_no")) + side_no).alias("gate_no"),
            when(is_split(), col("feature")).otherwise(0).alias("feature"),
            when(is_split(), col("threshold")).otherwise(math.inf).alias("threshold"),
            (side_no == 1).alias("passes_right"),
        )
    )
    pieces = split_into_pieces(nodes, "run_id").join(gates, tree_key, "left_semi")
    half_counts = count_correct_by_run(pieces, gates, held_out, examples)
    parent_gates = 2 * col("tree_no") + side_no
    child_gates = explode(
        array(2 * col("child_no") + side_no, 2 * col("tree_no") + 1 - side_no)
    )
    return (
        parent_halves.select(*tree_key, parent_gates.alias("gate_no"))
        .union(grafts.select("run_id", "child_no", child_gates))
        .join(half_counts, ["run_id", "gate_no"])
        .groupBy(*tree_key)
        .agg(F.sum("n_right").alias("fitness"))
    )


def breed_by_run(
    nodes: DataFrame, held_out: DataFrame, examples: DataFrame, generation: int = 1
) -> DataFrame:
    """Evolve each run by one generation on its held-out examples, returning each parent's and child's ``fate``.

    A child is rejected unless it is strictly fitter than its recipient. The remaining trees are ranked in ``place``,
    and the top N survive, where N is the run's original population size. Each window partition has at most three
    rows per tree of a single run.
    """
    pairs = checkpoint(sample_donors(nodes, generation))
    scored_trees = evaluate_with_children(nodes, pairs, held_out, examples)
    lineage = pairs.selectExpr(
        "run_id", "child_no AS tree_no", "tree_no AS parent_no", "donor_no"
    )

    run_window = Window.partitionBy("run_id")
    parent_window = Window.partitionBy("run_id", coalesce("parent_no", "tree_no"))
    is_parent = col("parent_no").isNull()
    is_candidate = col("competes")
    beats_recipient = col("fitness") > F.max(when(is_parent, col("fitness"))).over(
        parent_window
    )
    rank = row_number().over(
        run_window.orderBy(is_candidate.desc(), desc("fitness"), "tree_no")
    )
    is_survivor = col("place") <= count_if(is_parent).over(run_window)
    return (
        scored_trees.join(lineage, ["run_id", "tree_no"], "left")
        .repartition("run_id")
        .withColumn("competes", is_parent | beats_recipient)
        .withColumn("place", when(is_candidate, rank))
        .withColumn(
            "fate",
            when(~is_candidate, "refused")
            .when(is_survivor, "survives")
            .otherwise("dropped"),
        )
        .select(
            "run_id", "tree_no", "parent_no", "donor_no", "fitness", "fate", "place"
        )
    )
