"""Schemas and readers for the tables in a data directory. Each is a file or directory named ``<table>.parquet``."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from graftwood.folders import peek_first_data_file, is_file
from graftwood.functions.trees import NODE_SCHEMA

MAX_BATCH_BYTES = 4 * 2**30
_PARQUET_MAGIC = b"PAR1"

LINES_SCHEMA = "file_name string, line_no bigint, line string"

SCHEMAS = {
    "labeled_flows": "flow_id bigint, host string, started_at timestamp, features array<double>, label int",
    "flow_lines": LINES_SCHEMA,
    "flow_feed": (
        "flow_id bigint, host string, started_at timestamp, exported_at timestamp, "
        "features array<double>, class_name string"
    ),
    "traffic_classes": "class_name string, label int, family string",
    "pool_nodes": f"tree_no bigint, forest_no int, {NODE_SCHEMA}",
    "saved_nodes": f"run_id bigint, tree_no bigint, {NODE_SCHEMA}",
    "experiment_runs": (
        "run_id bigint, submitted_at timestamp, algo string, num_classes int, num_trees int, "
        "num_forests int, impurity string, max_depth int, max_bins int, in_file string, out_name string, "
        "generations int, feature_subset string, training_split double"
    ),
    "stage_predictions": "run_id bigint, stage string, flow_id bigint, label int, prediction int",
    "run_reports": "report_id bigint, run_id bigint, written_at timestamp, body string",
    "run_results": (
        "run_id bigint, stage string, algo string, num_trees int, num_forests int, "
        "training_split double, accuracy double"
    ),
    "result_lines": LINES_SCHEMA,
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def try_read_parquet(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a path and its subdirectories as Parquet, or return None. Detection uses magic bytes, not file names."""
    path_parts, magic = peek_first_data_file(spark, path, len(_PARQUET_MAGIC)) or (
        [],
        b"",
    )
    if magic != _PARQUET_MAGIC:
        return None
    is_partitioned = any("=" in part for part in path_parts[:-1])
    return spark.read.parquet(path, recursiveFileLookup=not is_partitioned)


def conform_to_schema(
    df: DataFrame, table_name: str, optional: Collection[str] = ()
) -> DataFrame:
    """Select and cast columns to match a table's schema. A missing column raises an error unless it is ``optional``."""
    schema = StructType.fromDDL(SCHEMAS[table_name])
    if missing_cols := [
        name for name in schema.names if name not in (*df.columns, *optional)
    ]:
        raise ValueError(
            f"A table like {table_name} needs the columns {', '.join(missing_cols)}"
        )
    columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({f.name if f.name in columns else 'NULL'} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in schema
        )
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read a table as a stream that picks up each file added to its directory.

    Micro-batches are limited by ``files_per_batch`` if set, otherwise by ``batch_bytes`` (at least one file each).
    """
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": batch_bytes}
    )
    reader = spark.readStream.schema(SCHEMAS[table_name]).options(**rate_limit)
    path = table_path(data_dir, table_name)
    # The file source requires a directory or glob, so a single file is read through a glob that matches only it.
    return reader.parquet(
        table_path(data_dir, f"{{{table_name}}}") if is_file(spark, path) else path
    )
