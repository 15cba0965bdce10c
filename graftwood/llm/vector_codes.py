"""Compress embeddings with product quantization: each subvector is encoded as the one-byte index of its nearest centroid.

All arithmetic is on integers, so codes and codebooks do not depend on partitioning. Vectors are assigned to centroids
map-side, using memoized grid cells. Only per-centroid sums are shuffled, and only the codebooks, whose size is
independent of the data volume, are collected to the client.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, forall, when

from graftwood.llm.batches import Columns, add_columns, to_list_array, map_partitions
from graftwood.llm.grid_cells import MAX_COMPONENT, CellCache, upcast_if_needed

# Maximum number of cell-to-centroid differences held in memory at once.
_MAX_BATCH_DIFFERENCES = 2**19

_SUMS_SCHEMA = pa.schema(
    {"place": pa.int64(), "total": pa.decimal128(38, 0), "n_parts": pa.int64()}
)
_CODES_SCHEMA = pa.schema({"code": pa.binary(), "error": pa.int64()})
_DECODED_SCHEMA = pa.schema({"restored": pa.list_(pa.float64())})


@dataclass(frozen=True)
class QuantizationSettings:
    n_parts: int = 16
    n_entries: int = 64
    iterations: int = 2
    # Fixed-point scale: a component x becomes floor(scale * x), clipped to [-2^60, 2^60].
    scale: int = 256

    def __post_init__(self):
        if not (
            1 <= self.n_entries <= 256
            and 1 <= self.n_parts <= 1024
            and self.iterations >= 0
            and self.scale > 0
        ):
            raise ValueError(
                "Take 1 to 256 entries, 1 to 1024 parts, a positive scale and 0 or more iterations"
            )


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids, stored in ``entries`` by (subspace, centroid, component). Empty if no vector was valid."""

    entries: np.ndarray
    scale: int

    @property
    def dimension(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def sha256(self) -> str:
        """Return a fingerprint to store with the codes, so they are never decoded with the wrong codebooks."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()


def train_codebooks(
    df: DataFrame,
    settings: QuantizationSettings = QuantizationSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> Codebooks:
    """Train one codebook per subspace by running k-means (Lloyd's algorithm) on all valid vectors.

    A vector is invalid if it is null, has a null or non-finite component, or does not match the codebook dimension.
    That dimension is the most common length that splits into equal non-empty subvectors, the smaller on a tie.

    Centroids are initialized from the ``n_entries`` vectors with the smallest ids, or from all if there are fewer. Null
    ids sort last, ties are broken by vector, and rows are not deduplicated. Each iteration sets every centroid to the
    floored mean of its assigned subvectors. Centroids of empty clusters are left unchanged.
    """
    size = F.size("vector")
    finite_vectors = df.select(
        col(id_col).alias("vec_id"), col(vector_col).alias("vector")
    ).filter(_is_finite("vector"))
    size_counts = (
        finite_vectors.filter((size > 0) & (size % settings.n_parts == 0))
        .groupBy(size.alias("size"))
        .count()
    )
    if (most_common := size_counts.orderBy(desc("count"), "size").first()) is None:
        return Codebooks(np.zeros((settings.n_parts, 0, 0), np.int64), settings.scale)
    valid_vectors = finite_vectors.filter(size == most_common["size"])
    seed_vectors = (
        valid_vectors.orderBy(asc_nulls_last("vec_id"), "vector")
        .limit(settings.n_entries)
        .toArrow()["vector"]
    )
    codebooks = Codebooks(
        _to_subvectors(seed_vectors, settings.n_parts, settings.scale), settings.scale
    )
    for _ in range(settings.iterations):
        codebooks = _update_centroids(codebooks, valid_vectors.select("vector"))
    return codebooks


def encode_vectors(
    df: DataFrame, codebooks: Codebooks, vector_col: str = "embedding"
) -> DataFrame:
    """Add ``code``, one byte per subvector, and ``error``, the squared quantization error of the fixed-point vector.

    Ties go to the first centroid. Rows are dropped if their vector is null or has a null or non-finite component.
    Vectors of the wrong dimension, including empty or very long ones, are kept with a null code and error. The error is
    also null if it overflows 64 bits.
    """
    quantizer = _ProductQuantizer(codebooks)
    valid_vector = when(
        (F.size(vector_col) == codebooks.dimension) & (F.size(vector_col) > 0),
        col(vector_col),
    )
    return add_columns(
        df.filter(_is_finite(vector_col)),
        quantizer.codes,
        _CODES_SCHEMA,
        valid_vector,
        slicer=quantizer.slices,
    )


def decode_vectors(
    df: DataFrame, codebooks: Codebooks, code_col: str = "code"
) -> DataFrame:
    """Add ``restored``, each code's concatenated centroids in the original scale. A null code gives an empty array."""
    quantizer = _ProductQuantizer(codebooks)
    return add_columns(
        df, quantizer.restored, _DECODED_SCHEMA, code_col, slicer=quantizer.slices
    )


def _is_finite(vector_col: str) -> Column:
    """Check that all components are finite. A null vector or component yields null or false.

    NaN fails the comparison because Spark orders it above infinity.
    """
    return forall(vector_col, lambda component: F.abs(component) < float("inf"))


def _to_subvectors(vectors: pa.Array, n_subspaces: int, scale: int) -> np.ndarray:
    """Split vectors into fixed-point subvectors, indexed by (subspace, vector, component)."""
    bound = MAX_COMPONENT / scale
    fixed_point = np.floor(
        np.clip(np.asarray(pc.list_flatten(vectors), np.float64), -bound, bound) * scale
    )
    return np.ascontiguousarray(
        fixed_point.astype(np.int64)
        .reshape(len(vectors), n_subspaces, -1)
        .swapaxes(0, 1)
    )


def _update_centroids(codebooks: Codebooks, vectors: DataFrame) -> Codebooks:
    sums = (
        map_partitions(vectors, _ProductQuantizer(codebooks).sums, _SUMS_SCHEMA)
        .groupBy("place")
        .agg(F.sum("total"), F.sum("n_parts"))
    )
    centroids = codebooks.entries.copy()
    for flat_index, total, n_assigned in sums.collect():
        centroids.flat[flat_index] = int(total) // n_assigned
    return replace(codebooks, entries=centroids)


class _ProductQuantizer:
    """Executor-side codebook operations. Grid cells are cached across batches."""

    def __init__(self, codebooks: Codebooks):
        self._entries = codebooks.entries
        self._scale = codebooks.scale

    @cached_property
    def _caches(self) -> list[CellCache]:
        return list(map(CellCache, self._entries))

    def slices(self, rows: pa.Array) -> Iterator[slice]:
        step = max(_MAX_BATCH_DIFFERENCES // max(self._entries[0].size, 1), 1)
        return (slice(start, start + step) for start in range(0, len(rows), step))

    def sums(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield the partition's partial sums and counts for non-empty clusters, by flat component index (``place``)."""
        totals = np.zeros(self._entries.shape, object)
        counts = np.zeros(self._entries.shape, np.int64)
        for batch in batches:
            for row_slice in self.slices(batch):
                for subspace, points in enumerate(
                    self._parts(batch["vector"][row_slice])
                ):
                    nearest, _ = self._caches[subspace].nearest(points)
                    points = upcast_if_needed(points, 2**62 // len(points))
                    slice_totals = np.zeros(totals[subspace].shape, points.dtype)
                    np.add.at(slice_totals, nearest, points)
                    totals[subspace] += slice_totals.astype(object)
                    counts[subspace] += np.bincount(
                        nearest, minlength=len(slice_totals)
                    )[:, None]
        non_empty = np.flatnonzero(counts)
        yield {
            "place": non_empty,
            "total": totals.ravel()[non_empty].tolist(),
            "n_parts": counts.ravel()[non_empty],
        }

    def codes(self, vectors: pa.Array) -> Columns:
        codes, errors = np.full((2, len(vectors)), None)
        if len(non_null := np.flatnonzero(vectors.is_valid())):
            nearest, distances = zip(
                *map(CellCache.nearest, self._caches, self._parts(vectors.drop_null()))
            )
            codes[non_null] = np.fromiter(
                map(bytes, np.stack(nearest, axis=1).astype(np.uint8)), object
            )
            errors[non_null] = [
                error if error < 2**63 else None
                for error in np.stack(distances).sum(axis=0).tolist()
            ]
        return {"code": codes, "error": errors}

    def restored(self, codes: pa.Array) -> Columns:
        n_subspaces, _, subspace_dim = self._entries.shape
        indices = np.frombuffer(
            b"".join(codes.drop_null().to_pylist()), np.uint8
        ).reshape(-1, n_subspaces)
        components = (
            self._entries[np.arange(n_subspaces), indices].ravel() / self._scale
        )
        return {
            "restored": to_list_array(
                components, np.asarray(codes.is_valid()) * (n_subspaces * subspace_dim)
            )
        }

    def _parts(self, vectors: pa.Array) -> np.ndarray:
        return _to_subvectors(vectors, len(self._entries), self._scale)
