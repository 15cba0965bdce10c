"""Split trees at the root so that grafts can be evaluated without being materialized."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from graftwood.functions.trees import (
    LEFT,
    NODE_COLUMNS,
    ROOT,
    is_root,
    position_in_branch,
    root_branch,
)

# Each tree is split into four standalone trees: its two subtrees, its root as a single
# leaf, and its root as a decision stump that predicts 0 for left and 1 for right.
LEFT_BRANCH, RIGHT_BRANCH, ROOT_CLASS, SWITCH = PIECES = range(4)


def piece_no(tree_no: Column | int, piece: Column | int) -> Column | int:
    return tree_no * len(PIECES) + piece


def split_into_pieces(nodes: DataFrame, *keep_cols: str) -> DataFrame:
    """Split every tree into pieces and return their node table, with trees numbered by :func:`piece_no`."""
    position = col("node_pos")

    def build_node(
        piece: Column | int,
        node_pos: Column | int,
        leaf_class: Column | int | None = None,
    ) -> Column:
        source_cols = [col(name) for name in NODE_COLUMNS[1:]]
        values = [
            lit(node_pos).cast("bigint"),
            *(source_cols if leaf_class is None else [None, None, leaf_class]),
        ]
        fields = [lit(value).alias(name) for name, value in zip(NODE_COLUMNS, values)]
        return struct(piece_no(col("tree_no"), piece).alias("tree_no"), *fields)

    root_nodes = array(
        build_node(SWITCH, ROOT),
        build_node(SWITCH, 2 * ROOT, leaf_class=0),
        build_node(SWITCH, 2 * ROOT + 1, leaf_class=1),
        build_node(ROOT_CLASS, ROOT, leaf_class=col("prediction")),
    )
    branch = when(root_branch(position) == LEFT, LEFT_BRANCH).otherwise(RIGHT_BRANCH)
    branch_nodes = array(build_node(branch, position_in_branch(position)))
    return nodes.select(
        *keep_cols, inline(when(is_root(), root_nodes).otherwise(branch_nodes))
    )
