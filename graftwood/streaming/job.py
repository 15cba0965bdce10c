"""Base classes for streaming jobs: startup, checkpoint recovery and exactly-once micro-batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from graftwood.folders import new_temp_path
from graftwood.sources.parts import UpsertTable

# Rows can arrive arbitrarily late, so state never expires. RocksDB keeps it on disk rather than on the heap,
# and changelog checkpointing makes the cost of a commit proportional to the batch's changes.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming query that stores its checkpoint, state and output tables in one directory.

    After a failure, Spark replays the last micro-batch with the same batch ID. ``store`` writes partitions keyed
    by that ID, which makes the writes idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_temp_path(spark, "stream")

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of transformed rows."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current result from the output tables."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query. ``every`` is a trigger interval like ``"1 minute"``; if unset, use ``availableNow``."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self.store)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        with _apply_conf_defaults(self.spark, _STATE_STORE_CONF):
            return writer.start()

    def drain(self, stream_df: DataFrame) -> DataFrame:
        """Process all pending input and return the result."""
        self.start(stream_df).awaitTermination()
        return self.read()


class AggregateJob(StreamJob):
    """A streaming aggregation that upserts the groups updated by each micro-batch into the ``totals`` table."""

    output_mode = "update"
    schema: str
    keys: list[str]

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.totals = UpsertTable(
            spark, f"{self.folder}/totals", self.schema, self.keys
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.totals.apply(batch, batch_id)

    def read(self) -> DataFrame:
        return self.totals.read()


@contextmanager
def computed_once(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch that feeds several tables, so its stateful operators do not rerun for each write."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


@contextmanager
def _apply_conf_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session config keys. A query copies the config when it starts."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
