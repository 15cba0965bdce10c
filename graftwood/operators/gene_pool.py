"""Compute the fitness of every tree that grafting can produce from a pool, in a single pass over the examples.

A graft replaces one of the root's branches with another tree's branch on the same side. After any number of
generations, a tree therefore consists of a root, a left branch and a right branch, each taken from a pool
tree. Its fitness is the sum of two halves: the examples that the root routes left and the left branch
classifies correctly, and likewise on the right. Spark computes these counts for all roots and branches at
once, so later generations do not need to rescan the examples.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from functools import cached_property
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from graftwood.functions.trees import (
    LEFT,
    MAX_TREES,
    NODE_COLUMNS,
    RIGHT,
    SIDES,
    root_branch,
)
from graftwood.functions.vectorized import TraversalResult, count_pairwise_intersections
from graftwood.limits import GRAFT_COUNTS
from graftwood.operators.ensemble import Ensemble
from graftwood.operators.pieces import (
    PIECES,
    ROOT_CLASS,
    SWITCH,
    split_into_pieces,
    piece_no,
)
from graftwood.operators.small_tables import create_local_df

_AT_ROOT = "root"


class Half(NamedTuple):
    """One side of a tree: a root and one branch below it, each taken from a pool tree."""

    root: int
    side: str
    branch: int


class Genome(NamedTuple):
    """A tree, identified by the pool trees that supply its root and its two branches."""

    root: int
    left: int
    right: int

    @classmethod
    def of_pool_tree(cls, tree_no: int) -> Genome:
        return cls(tree_no, tree_no, tree_no)

    def grafted(self, side: str, donor: Genome) -> Genome:
        return (
            self._replace(left=donor.left)
            if side == LEFT
            else self._replace(right=donor.right)
        )

    def halves(self) -> tuple[Half, Half]:
        return Half(self.root, LEFT, self.left), Half(self.root, RIGHT, self.right)


def list_possible_halves(tree_nos: Collection[int]) -> list[Half]:
    """Return every (root, side, branch) combination that a descendant of these trees can have."""
    return [Half(*half) for half in product(tree_nos, SIDES, tree_nos)]


class GenePool:
    """The roots and branches available for grafting, backed by a node table."""

    def __init__(self, nodes: DataFrame, max_trees: int = MAX_TREES):
        self.trees = Ensemble(nodes, max_trees)
        self._pieces = Ensemble(split_into_pieces(nodes), len(PIECES) * max_trees)

    def can_graft(self, genome: Genome) -> bool:
        """Return whether the root is a split node. A leaf root has no branch to donate or replace."""
        root = self.trees.roots[genome.root]
        return root["feature"] is not None and root["threshold"] is not None

    def count_right(
        self, examples: DataFrame, halves: Sequence[Half]
    ) -> dict[Half, int]:
        """Count correct predictions on the examples routed to each half. Scans once and collects only the counts."""
        split_rows = self._pieces.rows_of(
            piece_no(tree_no, SWITCH) for tree_no in self.trees.roots
        )
        row_offsets = {LEFT: 0, RIGHT: len(split_rows)}
        routing_rows = self.trees.rows_of(half.root for half in halves) + [
            row_offsets[half.side] for half in halves
        ]
        pairs = np.column_stack(
            [routing_rows, self._pieces.rows_of(map(self._answering_piece, halves))]
        )

        def process_batch(
            batch: pa.RecordBatch, traversal: TraversalResult
        ) -> Iterator[dict]:
            goes_left = traversal.classes[split_rows] == 0
            is_correct = traversal.classes == batch["label"].to_numpy()
            counts = count_pairwise_intersections(
                np.vstack([goes_left, ~goes_left]), is_correct, pairs
            )
            yield {"half_no": np.arange(len(pairs)), "n": counts}

        partial_counts = self._pieces.scan(
            examples,
            process_batch,
            "half_no int, n bigint",
            reads=["label"],
            sums=["n"],
        )
        counts = dict(partial_counts.groupBy("half_no").sum("n").collect())
        return {half: counts.get(half_no, 0) for half_no, half in enumerate(halves)}

    def assemble(
        self, genomes: Mapping[int, Genome], **extra_cols: Mapping[int, int]
    ) -> DataFrame:
        """Build a node table from genomes keyed by ``tree_no``. ``extra_cols`` adds per-tree bigint columns."""
        source_rows = [
            (
                source,
                side,
                tree_no,
                *(values[tree_no] for values in extra_cols.values()),
            )
            for tree_no, genome in genomes.items()
            for source, side in zip(genome, (_AT_ROOT, *SIDES))
        ]
        schema = ", ".join(
            [
                "source bigint",
                "side string",
                *(f"{name} bigint" for name in ["tree_no", *extra_cols]),
            ]
        )
        sources = create_local_df(self.trees.nodes.sparkSession, source_rows, schema)
        return self._nodes_by_side.join(sources, ["source", "side"]).select(
            "tree_no", *NODE_COLUMNS, *extra_cols
        )

    @cached_property
    def _nodes_by_side(self) -> DataFrame:
        side = coalesce(root_branch(col("node_pos")), lit(_AT_ROOT))
        return self.trees.nodes.select(
            col("tree_no").alias("source"), side.alias("side"), *NODE_COLUMNS
        )

    def _answering_piece(self, half: Half) -> int:
        """Return the piece that predicts for ``half``: its branch, or the root's class if traversal stops there."""
        branch = piece_no(half.branch, SIDES.index(half.side))
        is_reachable = branch in self._pieces.roots and self.can_graft(
            Genome.of_pool_tree(half.root)
        )
        return branch if is_reachable else piece_no(half.root, ROOT_CLASS)


class FitnessCounts:
    """Computes genome fitness from cached per-half counts, scanning the examples only on a cache miss."""

    def __init__(
        self,
        pool: GenePool,
        examples: DataFrame,
        cached_counts: Mapping[Half, int] | None = None,
    ):
        self.pool = pool
        self.counts: dict[Half, int] = dict(cached_counts or {})
        self.examples = examples

    def count_ahead(self, *populations: Collection[int]) -> None:
        """Precompute all counts the populations' descendants may need, unless there are more than ``GRAFT_COUNTS``."""
        num_halves = sum(
            len(SIDES) * len(population) ** 2 for population in populations
        )
        if num_halves <= GRAFT_COUNTS.of(self.examples.sparkSession):
            self._count(
                half
                for population in populations
                for half in list_possible_halves(population)
            )

    def fitness(self, genomes: Sequence[Genome]) -> list[int]:
        self._count(half for genome in genomes for half in genome.halves())
        return [
            sum(self.counts[half] for half in genome.halves()) for genome in genomes
        ]

    def _count(self, halves: Iterable[Half]) -> None:
        if missing := sorted(set(halves) - self.counts.keys()):
            self.counts |= self.pool.count_right(self.examples, missing)
