"""Vectorized operations on one Arrow batch: tree traversal, vote aggregation and intersection counts.

A tree pool written as nested ``CASE`` expressions exceeds the JVM's method size limit at about a thousand splits, and
Spark's higher-order array functions are interpreted, so these three steps use NumPy.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value into task closures, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Array elements processed at a time, sized to fit in a CPU core's cache.
_CACHE_CELLS = 16_384


class TraversalResult(NamedTuple):
    """Predicted classes and, optionally, terminal node positions. Both have shape (trees, flows)."""

    classes: np.ndarray
    positions: np.ndarray | None

    def as_rows(
        self,
        tree_nos: np.ndarray,
        flows: pa.Table | pa.RecordBatch,
        keep_cols: Sequence[str],
    ) -> dict:
        """Return columns with one row per tree and flow: ``keep_cols``, tree number, terminal node and prediction."""
        flow_indices = np.tile(np.arange(len(flows)), len(tree_nos))
        return {
            **{name: flows[name].take(flow_indices) for name in keep_cols},
            "tree_no": np.repeat(tree_nos, len(flows)),
            "node_pos": self.positions.ravel(),
            "prediction": self.classes.ravel(),
        }


def as_matrix(lists: pa.Array) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one row per list."""
    values = lists.flatten()
    width = len(values) // max(len(lists), 1)
    if (
        lists.null_count
        or values.null_count
        or (lists.value_lengths().to_numpy() != width).any()
    ):
        raise ValueError(
            "Vectors must be equally long and free of nulls; filter them with usable()"
        )
    return values.to_numpy().reshape(len(lists), width)


class PackedTrees:
    """A node table stored as flat arrays, with trees ordered by ``tree_no``."""

    def __init__(self, nodes: pa.Table):
        nodes = nodes.sort_by([("tree_no", "ascending"), ("node_pos", "ascending")])
        tree_nos = nodes["tree_no"].to_numpy()
        self._positions = nodes["node_pos"].to_numpy()
        self._classes = nodes["prediction"].to_numpy()
        self._features = nodes["feature"].fill_null(0).to_numpy().astype(np.intp)
        self._thresholds = nodes["threshold"].fill_null(0.0).to_numpy()
        self._roots = np.flatnonzero(self._positions == 1)
        self.tree_nos = tree_nos[self._roots]

        # Leaves and missing children become self-loops, so a finished traversal stays at its terminal node.
        keys = (np.unique(tree_nos, return_inverse=True)[1] << 33) + self._positions
        child_keys = (keys + self._positions)[:, None] + [0, 1]
        child_indices = np.searchsorted(keys, child_keys).clip(max=len(keys) - 1)
        is_split = (
            nodes["feature"].is_valid().to_numpy()
            & nodes["threshold"].is_valid().to_numpy()
        )
        has_child = is_split[:, None] & (keys[child_indices] == child_keys)
        self._children = np.where(
            has_child, child_indices, np.arange(len(keys))[:, None]
        ).ravel()

        max_positions = self._positions[
            np.searchsorted(tree_nos, self.tree_nos, side="right") - 1
        ]
        levels = range(1, int(max_positions.max(initial=1)).bit_length())
        self._trees_by_level = [
            np.flatnonzero(max_positions >> level) for level in levels
        ]

    def walk(self, vectors: np.ndarray, with_positions: bool = True) -> TraversalResult:
        """Traverse every tree for every vector, one level at a time."""
        n_vectors, width = vectors.shape
        if n_vectors and self._features.max(initial=0) >= width:
            raise ValueError(
                f"A tree tests feature {self._features.max()}, but vectors have {width} entries"
            )
        values = vectors.ravel()
        classes = np.empty((len(self._roots), n_vectors), dtype=np.int32)
        positions = np.empty(classes.shape, dtype=np.int64) if with_positions else None
        batch_size = _CACHE_CELLS // max(len(self._roots), 1) + 1
        for start in range(0, n_vectors, batch_size):
            row_offsets = np.arange(start, min(start + batch_size, n_vectors)) * width
            current_nodes = np.repeat(self._roots[:, None], len(row_offsets), axis=1)
            for trees in self._trees_by_level:
                nodes = current_nodes[trees]
                goes_right = values.take(
                    self._features.take(nodes) + row_offsets
                ) > self._thresholds.take(nodes)
                current_nodes[trees] = self._children.take(2 * nodes + goes_right)
            classes[:, start : start + batch_size] = self._classes.take(current_nodes)
            if with_positions:
                positions[:, start : start + batch_size] = self._positions.take(
                    current_nodes
                )
        return TraversalResult(classes, positions)


def traverse_in_chunks(
    chunks: Iterable[pa.RecordBatch], tree_nos: np.ndarray, vectors: np.ndarray
) -> TraversalResult:
    """Traverse trees streamed as chunks of nodes. Chunks must be ordered by position so parents precede children."""
    shape = len(tree_nos), len(vectors)
    classes = np.zeros(shape, dtype=np.int32)
    positions = np.zeros(shape, dtype=np.int64)
    next_pos = np.ones(shape, dtype=np.int64)
    for chunk in chunks:
        nodes = pa.table(chunk).filter(np.isin(chunk["tree_no"], tree_nos))
        if not len(nodes):
            continue
        nodes = nodes.sort_by([("tree_no", "ascending"), ("node_pos", "ascending")])
        pos = nodes["node_pos"].to_numpy()
        keys = (np.searchsorted(tree_nos, nodes["tree_no"]) << 33) + pos
        is_split = (
            nodes["feature"].is_valid().to_numpy()
            & nodes["threshold"].is_valid().to_numpy()
        )
        features, thresholds = (
            nodes[name].fill_null(0).to_numpy() for name in ("feature", "threshold")
        )
        tree, flow = np.nonzero((next_pos >= pos.min()) & (next_pos <= pos.max()))
        while len(tree):
            lookup_keys = (tree << 33) + next_pos[tree, flow]
            node = np.searchsorted(keys, lookup_keys).clip(max=len(keys) - 1)
            tree, flow, node = (
                values[keys[node] == lookup_keys] for values in (tree, flow, node)
            )
            classes[tree, flow], positions[tree, flow] = (
                nodes["prediction"].to_numpy()[node],
                pos[node],
            )
            next_pos[tree, flow] = is_split[node] * (
                2 * pos[node] + (vectors[flow, features[node]] > thresholds[node])
            )
    return TraversalResult(classes, positions)


def distinct_columns(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct columns of a matrix and their counts, using hashing rather than sorting."""
    columns = np.ascontiguousarray(matrix.T)
    as_bytes = pa.Array.from_buffers(
        pa.binary(columns[0].nbytes), len(columns), [None, pa.py_buffer(columns)]
    )
    distinct, counts = as_bytes.value_counts().flatten()
    values = np.frombuffer(
        distinct.buffers()[1], matrix.dtype, count=len(distinct) * len(matrix)
    )
    return values.reshape(len(distinct), len(matrix)).T.copy(), counts.to_numpy()


def sum_weighted_votes(classes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sum vote weights into a (flows, classes) matrix. Classes with no votes get -1, below even a zero-weight vote."""
    n_flows = classes.shape[1]
    n_classes = classes.max(initial=0) + 1
    flat_indices = classes + np.arange(n_flows) * n_classes
    totals = np.full(n_flows * n_classes, -1, dtype=np.int64)
    totals[flat_indices] = 0
    for vote_indices, weight in zip(flat_indices, weights):
        totals[vote_indices] += weight
    return totals.reshape(n_flows, n_classes)


def cumulative_predictions(
    classes: np.ndarray, weights: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each flow's weighted-vote prediction using the first voter, then the first two, and so on."""
    n_flows = classes.shape[1]
    n_classes = classes.max(initial=0) + 1
    row_offsets = np.arange(n_flows) * n_classes
    totals = np.zeros(n_flows * n_classes, dtype=np.int64)
    predictions = np.zeros(n_flows, dtype=classes.dtype)
    max_total = np.full(n_flows, -1)
    for votes, weight in zip(classes, weights):
        flat_indices = row_offsets + votes
        totals[flat_indices] = total = totals[flat_indices] + weight
        predictions = np.where(
            (total > max_total) | ((total == max_total) & (votes < predictions)),
            votes,
            predictions,
        )
        max_total = np.maximum(max_total, total)
        yield predictions


def count_pairwise_intersections(
    left: np.ndarray, right: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    """For each pair (i, j), count the flows for which both ``left[i]`` and ``right[j]`` are true."""
    left, right = _pack_bits(left), _pack_bits(right)
    counts = np.empty(len(pairs), dtype=np.int64)
    batch_size = _CACHE_CELLS // max(left.shape[1], 1) + 1
    for start in range(0, len(pairs), batch_size):
        i, j = pairs[start : start + batch_size].T
        counts[start : start + batch_size] = np.bitwise_count(left[i] & right[j]).sum(
            axis=1
        )
    return counts


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    packed = np.packbits(flags, axis=1)
    words = np.zeros((len(packed), -(-packed.shape[1] // 8)), dtype=np.uint64)
    words.view(np.uint8)[:, : packed.shape[1]] = packed
    return words
