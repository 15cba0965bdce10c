"""Column expressions for decision trees stored as node tables.

A node table has one row per ``tree_no`` and ``node_pos``. Positions use binary heap indexing: the root is 1, and the
children of p are 2p (left) and 2p + 1 (right), so a position encodes its path and no pointers are needed.
A flow goes left when ``features[feature] <= threshold``. Traversal stops at a leaf, or at a node whose required
child is missing, and returns that node's ``prediction``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    floor,
    lit,
    log2,
    substring,
    translate,
    when,
)

ROOT = 1
LEFT, RIGHT = SIDES = ("L", "R")
NODE_COLUMNS = ("node_pos", "feature", "threshold", "prediction")
NODE_SCHEMA = "node_pos bigint, feature int, threshold double, prediction int"

# Exclusive upper bound on tree numbers in a stored ensemble, which also bounds the size of any window over trees.
MAX_TREES = 1_000_000


def is_root() -> Column:
    return col("node_pos") == ROOT


def is_split() -> Column:
    """Check whether a node has both a feature and a threshold. Any other node is a leaf."""
    return col("feature").isNotNull() & col("threshold").isNotNull()


def depth(position: Column) -> Column:
    """Return a node's depth (0 for the root). Adding 0.5 avoids floating-point errors at powers of two."""
    return floor(log2(position + 0.5)).cast("int")


def ancestor(position: Column, levels: Column) -> Column:
    return call_function("shiftright", position, levels)


def root_branch(position: Column) -> Column:
    """Return whether a position is in the root's left or right subtree; null for the root itself."""
    root_child = ancestor(position, depth(position) - 1)
    return when(position > ROOT, when(root_child == 2, LEFT).otherwise(RIGHT))


def position_in_branch(position: Column) -> Column:
    """Return a node's position within the root's left or right subtree, treated as a standalone tree."""
    level_start = call_function("shiftleft", lit(1).cast("bigint"), depth(position) - 1)
    return level_start + position % level_start


def turns(position: Column) -> Column:
    """Return the path from the root to a position, with one ``L`` or ``R`` per ancestor."""
    return translate(substring(F.bin(position), 2, 64), "01", LEFT + RIGHT)
