"""Append-only tables with atomic partition commits, for jobs that may be interrupted and restarted.

Each attempt to write a partition goes to a new directory and is committed once Spark writes its ``_SUCCESS``
marker. Nothing is overwritten or deleted, so readers never see partial writes and retries are idempotent.
A table supports only one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import StructType

from graftwood.folders import glob_paths
from graftwood.operators.small_tables import create_local_df

_SUCCESS_MARKER = "/_SUCCESS"
_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class PartitionedTable:
    """A table of named partitions. If a partition was written more than once, only one committed copy is read."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        file_format: str = "parquet",
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._format = file_format

    def add(self, name: str | int, df: DataFrame) -> None:
        writer = df.select(*StructType.fromDDL(self._schema).names).write.format(
            self._format
        )
        writer.option(_SUCCESS_MARKER_CONF, "true").save(
            f"{self._folder}/{name}.{uuid.uuid4().hex}"
        )

    def names(self) -> list[str]:
        """Return the names of the committed partitions."""
        return list(self._paths())

    def numbers(self) -> list[int]:
        """Return the committed partition numbers in ascending order. Partition names must be integers."""
        return sorted(map(int, self.names()))

    def read(self, names: Iterable[str | int] | None = None) -> DataFrame:
        """Read the named partitions, or all committed partitions by default."""
        if names is None:
            paths = list(self._paths().values())
        else:
            paths = [self._paths(f"{name}.*")[str(name)] for name in names]
        if not paths:
            return create_local_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).format(self._format).load(paths)

    def _paths(self, pattern: str = "*") -> dict[str, str]:
        markers = glob_paths(self._spark, f"{self._folder}/{pattern}{_SUCCESS_MARKER}")
        committed_paths = [marker.removesuffix(_SUCCESS_MARKER) for marker in markers]
        return {
            path.rsplit("/", 1)[1].rsplit(".", 1)[0]: path for path in committed_paths
        }


class MergedTable:
    """A merge-on-read table, stored as numbered batches of changes that ``merge`` reduces to one row per key.

    ``merge`` must be associative. The cost of applying a batch scales with the batch size, not the table size.
    A merged snapshot is also written every ``snapshot_every`` batches to bound read cost. Partitions
    older than the latest snapshot are never read again and can be expired by a retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        snapshot_every: int = 16,
    ):
        self._changes = PartitionedTable(spark, f"{folder}/changes", schema)
        self._snapshots = PartitionedTable(spark, f"{folder}/snapshots", schema)
        self._merge = merge
        self._snapshot_every = snapshot_every

    def next_batch_no(self) -> int:
        return max(self._changes.numbers() + self._snapshots.numbers(), default=-1) + 1

    def apply(self, changes: DataFrame, batch_no: int) -> None:
        self._changes.add(batch_no, changes)
        if (batch_no + 1) % self._snapshot_every == 0:
            self._snapshots.add(batch_no, self._merged_before(batch_no + 1))

    def read(self) -> DataFrame:
        return self._merged_before(self.next_batch_no())

    def _merged_before(self, end: int) -> DataFrame:
        snapshot_nos = [
            batch_no for batch_no in self._snapshots.numbers() if batch_no < end
        ][-1:]
        change_nos = [
            batch_no
            for batch_no in self._changes.numbers()
            if max(snapshot_nos, default=-1) < batch_no < end
        ]
        return self._merge(
            self._snapshots.read(snapshot_nos).unionByName(
                self._changes.read(change_nos)
            )
        )


class UpsertTable(MergedTable):
    """A merge-on-read table that keeps the latest record for each key."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: list[str],
        snapshot_every: int = 16,
    ):
        def get_latest_records(df: DataFrame) -> DataFrame:
            agg_exprs = [
                max_by(name, "_batch_no").alias(name)
                for name in df.columns
                if name not in keys
            ]
            return df.groupBy(*keys).agg(*agg_exprs)

        super().__init__(
            spark,
            folder,
            f"{schema}, _batch_no bigint",
            get_latest_records,
            snapshot_every,
        )

    def apply(self, changes: DataFrame, batch_no: int) -> None:
        super().apply(
            changes.withColumn("_batch_no", lit(batch_no).cast("bigint")), batch_no
        )

    def read(self) -> DataFrame:
        return super().read().drop("_batch_no")


class SumTable(MergedTable):
    """A merge-on-read table that sums counts by key across batches."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: list[str],
        snapshot_every: int = 16,
    ):
        def sum_by_key(df: DataFrame) -> DataFrame:
            return df.groupBy(*keys).agg(
                *[F.sum(name).alias(name) for name in df.columns if name not in keys]
            )

        super().__init__(spark, folder, schema, sum_by_key, snapshot_every)
