"""Folders on shared storage: scratch space, checkpoints and job outputs."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_HUGE_SIZE_ESTIMATE_PATTERN = re.compile(r"sizeInBytes=[0-9.]+E")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(_SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {_SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="graftwood-"))
    return configured_dir or sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary folder path and delete the folder on exit."""
    folder = new_temp_path(spark, purpose)
    try:
        yield folder
    finally:
        file_system, path = _get_filesystem_and_path(spark, folder)
        file_system.delete(path, True)


@contextmanager
def scratch_table(
    rows: DataFrame, purpose: str, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Materialize the rows as temporary Parquet on shared storage. Unlike a checkpoint, it supports pruning on read."""
    with scratch_folder(rows.sparkSession, purpose) as folder:
        rows.write.partitionBy(*partition_by).parquet(folder)
        yield rows.sparkSession.read.schema(rows.schema).parquet(folder)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the rows to the shared folder so that they survive executor loss.

    A checkpoint inherits Spark's size estimate, and a join's estimate is the product of its inputs' estimates. In a
    loop the number of digits would grow exponentially until planning hangs, so an inflated estimate is discarded.
    """
    spark = rows.sparkSession
    get_shared_folder(spark)
    checkpointed_df = rows.checkpoint()
    plan = checkpointed_df._jdf.queryExecution().analyzed()
    if _HUGE_SIZE_ESTIMATE_PATTERN.match(plan.stats().simpleString()):
        return DataFrame(
            spark._jsparkSession.internalCreateDataFrame(
                plan.rdd(), plan.schema(), False
            ),
            spark,
        )
    return checkpointed_df


@dataclass(frozen=True)
class Output:
    """A job's output folder and the save mode used to write to it."""

    folder: str
    mode: str

    @classmethod
    def claim(
        cls, spark: SparkSession, folder: str | None, overwrite: bool = False
    ) -> Output:
        """Resolve the output folder, failing fast if it exists unless ``overwrite`` is set. None uses a temp path."""
        folder = folder or new_temp_path(spark, "output")
        file_system, path = _get_filesystem_and_path(spark, folder)
        if not overwrite and file_system.exists(path):
            raise FileExistsError(
                f"The output folder {folder} exists; ask to overwrite it or choose another"
            )
        return cls(folder, "overwrite" if overwrite else "errorifexists")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def write_table(self, name: str, rows: DataFrame) -> DataFrame:
        """Write the rows as Parquet and return them as read back from storage."""
        rows.write.mode(self.mode).parquet(self.path(name))
        return rows.sparkSession.read.schema(rows.schema).parquet(self.path(name))


def is_file(spark: SparkSession, location: str) -> bool:
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.isFile(path)


def peek_first_data_file(
    spark: SparkSession, location: str, n_bytes: int
) -> tuple[list[str], bytes] | None:
    """Return the relative path components and leading bytes of the first non-hidden, non-empty file, or None."""
    file_system, path = _get_filesystem_and_path(spark, location)
    stack = [([], status) for status in file_system.globStatus(path) or ()]
    while stack:
        path_parts, status = stack.pop()
        if status.isDirectory():
            for child in file_system.listStatus(status.getPath()):
                if not (name := child.getPath().getName()).startswith(("_", ".")):
                    stack.append(([*path_parts, name], child))
                    if child.isFile() and child.getLen():
                        break
        elif status.getLen():
            with closing(file_system.open(status.getPath())) as stream:
                return path_parts, bytes(stream.readNBytes(n_bytes))
    return None


def absolute_path(spark: SparkSession, location: str) -> str:
    """Return a location's absolute path within its file system, without scheme and host."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toUri().getPath()


def qualified_uri(spark: SparkSession, location: str) -> str:
    """Return a location's fully qualified URI, which resolves the same way on every machine."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    file_system, path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
