"""Train random forests with MLlib and convert them to node tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.util import JavaMLWritable
from pyspark.ml.wrapper import JavaModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, get, raise_error, when

from graftwood.folders import checkpoint, scratch_folder
from graftwood.functions.trees import MAX_TREES, NODE_COLUMNS, NODE_SCHEMA, ROOT
from graftwood.settings import FLOWS_SHAPE, SEED, ForestSettings, DatasetShape

# MLlib shuffles one histogram per node and partition, so partitions should be large.
# Small inputs are still split into a few partitions for parallelism.
_PARTITION_ROWS = 250_000
_SMALL_PARTITION_ROWS = 4_000
_SMALL_PARTITIONS = 8

# Node fields of MLlib's saved model format. IDs are assigned in preorder; a leaf's child IDs are -1.
_MLLIB_NODES_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>>"
)


class _SavableForest(JavaModel, JavaMLWritable):
    """Save-only wrapper for a fitted forest. MLlib's own wrapper takes about 20 ms per tree to construct."""


class _ForestTrainer(RandomForestClassifier):
    def _create_model(self, java_model) -> _SavableForest:
        return _SavableForest(java_model)


class TrainingSet(NamedTuple):
    """Training examples prepared for repeated fits, cached on disk to leave memory for MLlib's bins."""

    rows: DataFrame
    size: int


@contextmanager
def training_set(
    examples: DataFrame,
    identity: Sequence[str],
    shape: DatasetShape = FLOWS_SHAPE,
    size: int | None = None,
    exact: bool = True,
) -> Iterator[TrainingSet]:
    """Partition and sort examples for reproducible training, and cache them until the context exits.

    MLlib's bootstrap sampling depends on a row's position in its partition. Here that position depends only on
    the row count and the ``identity`` columns, not on input order, executors or task retries.
    Pass a known row count as ``size`` to skip the initial count. If only an upper bound is known, such as the size
    of the unfiltered table, pass it with ``exact=False``; the rows are then counted as they are cached.
    """
    size = examples.count() if size is None else size
    n_partitions = max(
        size // _PARTITION_ROWS,
        min(size // _SMALL_PARTITION_ROWS, _SMALL_PARTITIONS),
        1,
    )
    # Set the number of classes explicitly so MLlib does not infer fewer when a class is absent from these rows.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": shape.classes}}
    training_df = (
        examples.repartition(n_partitions, *identity)
        .sortWithinPartitions(*identity)
        .select(
            array_to_vector("features").alias(
                "features", metadata={"ml_attr": {"num_attrs": shape.width}}
            ),
            col("label").cast("double").alias("label", metadata=label_metadata),
        )
        .persist(StorageLevel.DISK_ONLY)
    )
    try:
        yield TrainingSet(training_df, size if exact else training_df.count())
    finally:
        training_df.unpersist()


def train_forests(
    training: TrainingSet,
    settings: ForestSettings = ForestSettings(),
    num_forests: int = 1,
    seed: int = SEED,
) -> DataFrame:
    """Train a pool of forests and return its node table, with 0-based ``tree_no`` and 1-based ``forest_no``.

    Each tree samples rows and features independently, so all trees are trained in one fit and assigned to
    forests afterwards. The whole pool then scans the examples as many times as a single forest would.
    """
    if not training.size:
        raise ValueError("There are no examples to train on")
    is_forest = settings.num_trees > 1
    default_strategy = "sqrt" if is_forest else "all"
    model = _ForestTrainer(
        numTrees=settings.num_trees * num_forests,
        impurity=settings.impurity,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        featureSubsetStrategy=(
            default_strategy
            if settings.feature_subset == "auto"
            else settings.feature_subset
        ),
        bootstrap=is_forest,
        seed=seed,
    ).fit(training.rows)
    forest_no = (floor(col("tree_no") / settings.num_trees) + 1).cast("int")
    nodes = extract_node_table(training.rows.sparkSession, model)
    return nodes.select("tree_no", forest_no.alias("forest_no"), *NODE_COLUMNS)


def union_pools(pools: Sequence[DataFrame]) -> DataFrame:
    """Union pools so they can share scans. Tree t of the pool at index i is renumbered to i * ``MAX_TREES`` + t."""
    range_error = raise_error(
        f"The trees of a pool must be numbered from 0 to {MAX_TREES - 1}"
    )
    tree_no = when(col("tree_no").between(0, MAX_TREES - 1), col("tree_no")).otherwise(
        range_error
    )
    return reduce(
        DataFrame.unionByName,
        (
            nodes.withColumn("tree_no", tree_no + index * MAX_TREES)
            for index, nodes in enumerate(pools)
        ),
    )


def extract_node_table(spark: SparkSession, model: JavaMLWritable) -> DataFrame:
    """Extract the nodes of an MLlib forest with continuous features. Only the saved model exposes them publicly."""

    def assign_positions(tree: pa.Table) -> pa.Table:
        tree = tree.sort_by("id")
        positions = [ROOT] * len(tree)
        for node_id, (left, right) in enumerate(
            zip(tree["left"].to_pylist(), tree["right"].to_pylist())
        ):
            if left >= 0:
                positions[left], positions[right] = (
                    2 * positions[node_id],
                    2 * positions[node_id] + 1,
                )
        return tree.append_column("node_pos", pa.array(positions)).select(
            ["tree_no", *NODE_COLUMNS]
        )

    node = col("nodeData")
    is_split = node["leftChild"] >= 0
    with scratch_folder(spark, "forest") as model_dir:
        model.write().session(spark).save(model_dir)
        saved_nodes = spark.read.schema(_MLLIB_NODES_SCHEMA).parquet(
            f"{model_dir}/data"
        )
        nodes = saved_nodes.select(
            col("treeID").cast("bigint").alias("tree_no"),
            node["id"].alias("id"),
            node["leftChild"].alias("left"),
            node["rightChild"].alias("right"),
            when(is_split, node["split"]["featureIndex"]).alias("feature"),
            when(is_split, get(node["split"]["leftCategoriesOrThreshold"], 0)).alias(
                "threshold"
            ),
            node["prediction"].cast("int").alias("prediction"),
        )
        return checkpoint(
            nodes.groupBy("tree_no").applyInArrow(
                assign_positions, f"tree_no bigint, {NODE_SCHEMA}"
            )
        )
