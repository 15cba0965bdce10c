"""A tree ensemble prepared for inference over flows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    collect_list,
    count,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from graftwood.folders import checkpoint, new_temp_path, glob_paths
from graftwood.functions.trees import MAX_TREES, NODE_COLUMNS, ROOT, is_root
from graftwood.functions.vectorized import (
    PackedTrees,
    TraversalResult,
    as_matrix,
    traverse_in_chunks,
)
from graftwood.limits import MODEL_NODES
from graftwood.operators.routing import TERMINAL_NODE_SCHEMA, traverse_by_key

# Callback that maps a batch of flows and its traversal result to one or more batches of output columns.
Step = Callable[[pa.RecordBatch, TraversalResult], Iterable[dict[str, Any]]]

# Limit on the traversals (trees x flows) that a task holds in memory at once.
_MAX_BATCH_TRAVERSALS = 4_000_000
_BATCHES_PER_SUM = 8


class Ensemble:
    """Evaluates all trees of a node table in a single pass over the flows.

    The table size is checked on construction. A table within ``MODEL_NODES`` is broadcast to avoid shuffling the flows.
    A larger table stays distributed, and only its root rows (at most ``max_trees``) are collected to the driver.
    """

    def __init__(self, nodes: DataFrame, max_trees: int = MAX_TREES):
        self.nodes = nodes
        broadcast_limit = MODEL_NODES.of(nodes.sparkSession)
        collected = nodes.limit(broadcast_limit + 1).toArrow()
        self._packed = (
            PackedTrees(collected) if len(collected) <= broadcast_limit else None
        )
        if not self.is_broadcast:
            self.nodes = checkpoint(nodes)
            collected = self.nodes.where(is_root()).limit(max_trees + 1).toArrow()
            if len(collected) > max_trees:
                raise ValueError(f"An ensemble holds at most {max_trees:,} trees")
        roots = (
            collected.filter(pc.field("node_pos") == ROOT)
            .sort_by("tree_no")
            .to_pylist()
        )
        self.roots: dict[int, dict[str, Any]] = {
            root["tree_no"]: root for root in roots
        }
        self.tree_nos = np.array(list(self.roots), dtype=np.int64)

    @property
    def is_broadcast(self) -> bool:
        """Whether the trees are broadcast to every task."""
        return self._packed is not None

    def forests(self, tree_nos: Iterable[int] | None = None) -> dict[int, list[int]]:
        """Group ``tree_nos`` (all trees by default) by the ``forest_no`` of their root rows."""
        forests: dict[int, list[int]] = {}
        for tree_no in self.roots if tree_nos is None else tree_nos:
            forests.setdefault(self.roots[tree_no]["forest_no"], []).append(tree_no)
        return dict(sorted(forests.items()))

    def rows_of(self, tree_nos: Iterable) -> np.ndarray:
        """Return the row indices of the given trees in the :class:`TraversalResult` matrices."""
        return np.searchsorted(self.tree_nos, list(tree_nos))

    def scan(
        self,
        flows: DataFrame,
        step: Step,
        added_ddl: str,
        keep_cols: Sequence[str] = (),
        reads: Sequence[str] = (),
        usable: Column | None = None,
        with_positions: bool = False,
        sums: Sequence[str] = (),
    ) -> DataFrame:
        """Traverse every tree for each flow and apply ``step`` to convert the results to rows.

        ``step`` receives the columns in ``keep_cols`` and ``reads``, and yields those in ``keep_cols`` and the
        ``added_ddl`` schema. All flows must have valid ``features`` unless a ``usable`` predicate identifies the valid
        ones, in which case each invalid flow is emitted once with nulls in the added columns. If ``sums`` is given,
        each task pre-aggregates in Python, summing those columns grouped by all the others.

        Streaming input cannot be shuffled to non-broadcast trees, so its tasks read the trees from files in chunks.
        """
        input_cols = [
            name for name in flows.columns if name in {*keep_cols, *reads, "features"}
        ]
        usable = lit(True) if usable is None else usable
        flows = flows.select(
            *map(_quote_identifier, input_cols), usable.alias("_usable")
        )
        added_schema = StructType.fromDDL(added_ddl)
        added_types = {
            field.name: field.type for field in to_arrow_schema(added_schema)
        }
        packed = self._packed
        chunk_size = _MAX_BATCH_TRAVERSALS // max(len(self.roots), 1) + 1
        traverse_from_files = (
            self._walker_over_files() if flows.isStreaming and packed is None else None
        )

        def get_traversals(batch: pa.RecordBatch) -> TraversalResult:
            if traverse_from_files:
                return traverse_from_files(as_matrix(batch["features"]))
            if packed is None:
                return TraversalResult(
                    as_matrix(batch["_classes"]).T, as_matrix(batch["_positions"]).T
                )
            return packed.walk(as_matrix(batch["features"]), with_positions)

        def to_record_batch(columns: dict[str, Any]) -> pa.RecordBatch:
            added_arrays = {
                name: pa.array(columns[name], dtype)
                for name, dtype in added_types.items()
            }
            return pa.record_batch(
                {name: columns[name] for name in keep_cols} | added_arrays
            )

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch["_usable"].false_count:
                    invalid_rows, batch = batch.filter(
                        pc.invert(batch["_usable"])
                    ), batch.filter(batch["_usable"])
                    nulls = {
                        name: pa.nulls(len(invalid_rows), dtype)
                        for name, dtype in added_types.items()
                    }
                    yield to_record_batch(
                        {name: invalid_rows[name] for name in keep_cols} | nulls
                    )
                for offset in range(0, len(batch), chunk_size):
                    chunk = batch.slice(offset, chunk_size)
                    yield from map(to_record_batch, step(chunk, get_traversals(chunk)))

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            outputs, totals = process_partition(batches), []
            while pending_batches := list(islice(outputs, _BATCHES_PER_SUM)):
                counts = pa.Table.from_batches([*totals, *pending_batches])
                groups = counts.group_by(
                    [name for name in counts.column_names if name not in sums],
                    use_threads=False,
                )
                summed = groups.aggregate([(name, "sum") for name in sums])
                totals = summed.rename_columns({f"{name}_sum": name for name in sums})
                totals = totals.select(counts.column_names).to_batches()
            yield from totals

        input_df = (
            flows
            if self.is_broadcast or traverse_from_files
            else self._with_walks(flows)
        )
        output_schema = StructType(
            [*(flows.schema[name] for name in keep_cols), *added_schema]
        )
        return input_df.mapInArrow(
            aggregate_partition if sums else process_partition, output_schema
        )

    def stops(self, flows: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return one row per flow and tree with the terminal node's ``node_pos`` and ``prediction``."""
        tree_nos = self.tree_nos

        def emit_terminal_nodes(
            batch: pa.RecordBatch, traversals: TraversalResult
        ) -> Iterator[dict]:
            yield traversals.as_rows(tree_nos, batch, keep_cols)

        return self.scan(
            flows,
            emit_terminal_nodes,
            TERMINAL_NODE_SCHEMA,
            keep_cols,
            with_positions=True,
        )

    def _walker_over_files(self) -> Callable[[np.ndarray], TraversalResult]:
        """Distribute the nodes to executors as files and return a function that traverses them for feature vectors."""
        spark = self.nodes.sparkSession
        tree_nos = self.tree_nos
        folder = new_temp_path(spark, "model")
        nodes_per_chunk = MODEL_NODES.of(spark)
        self.nodes.select("tree_no", *NODE_COLUMNS).orderBy("node_pos").write.parquet(
            folder
        )
        paths = glob_paths(spark, f"{folder}/*.parquet")
        for path in paths:
            spark.sparkContext.addFile(path)

        def read_node_chunks() -> Iterator[pa.RecordBatch]:
            for path in paths:
                with pq.ParquetFile(SparkFiles.get(path.rpartition("/")[2])) as file:
                    yield from file.iter_batches(max(nodes_per_chunk, 1))

        return lambda vectors: traverse_in_chunks(read_node_chunks(), tree_nos, vectors)

    def _with_walks(self, flows: DataFrame) -> DataFrame:
        """Add each flow's traversal results as array columns. Used when the trees are not broadcast."""
        flows_with_id = checkpoint(
            flows.withColumn("_flow", monotonically_increasing_id())
        )
        keyed = flows_with_id.where("_usable").withColumn("_all", lit(0))
        counts = keyed.groupBy("_all").agg(count("*").alias("n_flows"))
        terminals = traverse_by_key(
            keyed,
            self.nodes.withColumn("_all", lit(0)),
            "_all",
            counts,
            "_flow",
            ["_flow"],
        )
        sorted_by_tree = sort_array(
            collect_list(struct("tree_no", "node_pos", "prediction"))
        )
        traversals = terminals.groupBy("_flow").agg(
            sorted_by_tree["node_pos"].alias("_positions"),
            sorted_by_tree["prediction"].alias("_classes"),
        )
        return flows_with_id.join(traversals.hint("merge"), "_flow", "left")


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
