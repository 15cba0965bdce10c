"""Model persistence for a single weighted ensemble or the ensembles of many runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from graftwood.functions.trees import NODE_COLUMNS, NODE_SCHEMA
from graftwood.sources.tables import SCHEMAS

MODEL_SCHEMA = f"tree_no bigint, {NODE_SCHEMA}, weight bigint"

_NODES_PER_BUCKET = 5_000_000


def save_model(nodes: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Save an ensemble. Each tree's voting ``weight`` is stored on its node rows, so one write commits both."""
    nodes.select("tree_no", *NODE_COLUMNS, "weight").write.mode(mode).parquet(path)


def load_model(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MODEL_SCHEMA).parquet(path)


def save_run_models(
    nodes: DataFrame, path: str, expected_nodes: int, mode: str = "errorifexists"
) -> None:
    """Save the trees of many runs, partitioned into buckets (``shelf``) by a hash of ``run_id``.

    Partitioning by run would create millions of small files. The bucket count (``shelves``) is instead derived
    from ``expected_nodes`` and stored in the path, so a reader can compute which bucket holds a run. A skewed
    bucket is written by multiple tasks.
    """
    (
        nodes.select("run_id", "tree_no", *NODE_COLUMNS)
        .withColumn("shelves", lit(expected_nodes // _NODES_PER_BUCKET + 1))
        .withColumn("shelf", _bucket_for_run(col("run_id")))
        .hint("rebalance", "shelf")
        .sortWithinPartitions("shelves", "shelf", "run_id", "tree_no", "node_pos")
        .write.mode(mode)
        .option("partitionOverwriteMode", "static")
        .partitionBy("shelves", "shelf")
        .parquet(path)
    )


def load_run_models(
    spark: SparkSession, path: str, run_id: int | None = None
) -> DataFrame:
    """Load the trees of all runs, or of a single run by scanning only its bucket."""
    nodes = spark.read.schema(
        f"{SCHEMAS['saved_nodes']}, shelves int, shelf int"
    ).parquet(path)
    if run_id is not None:
        run_id_lit = lit(run_id).cast("bigint")
        nodes = nodes.filter(
            (col("shelf") == _bucket_for_run(run_id_lit))
            & (col("run_id") == run_id_lit)
        )
    return nodes.drop("shelves", "shelf")


def _bucket_for_run(run_id: Column) -> Column:
    return pmod(F.hash(run_id), col("shelves"))
