"""Join lookup tables to rows that contain full documents, without shuffling the document text.

A regular join shuffles both sides when the lookup table is too large to broadcast. Here only each row's join keys and
address (partition ID and position within the partition) are shuffled. The lookup results are repartitioned to match
the source, sorted by position, and zipped with a second scan of the rows. The DataFrame API cannot zip partitions, so
that step uses ``zip`` from Spark's Java API. No rows are serialized to Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    assert_true,
    col,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import BinaryType, DataType, StringType, StructField, StructType

from graftwood.folders import checkpoint
from graftwood.functions.names import column_named, unused_column_name
from graftwood.operators.lookups import is_broadcastable, join_materialized

# A lookup table with at most one row per key, and the names of its join key columns.
Lookup = tuple[DataFrame, Sequence[str]]


def ensure_deterministic_order(df: DataFrame) -> DataFrame:
    """Ensure that a recomputed task sees the same rows in the same order.

    File scans are already deterministic. Shuffled data is checkpointed first.
    """
    is_deterministic = (
        df._jdf.rdd().outputDeterministicLevel().toString() == "DETERMINATE"
    )
    return df if is_deterministic else checkpoint(df)


def join_preserving_order(df: DataFrame, *lookups: Lookup) -> DataFrame:
    """Left-join ``df`` to each lookup table with null-safe key equality, preserving its partitioning and row order."""
    checkpointed = [(checkpoint(lookup_df), on) for lookup_df, on in lookups]
    broadcast_flags = [is_broadcastable(lookup_df) for lookup_df, _ in checkpointed]

    def join_lookups(left_df: DataFrame) -> DataFrame:
        for (lookup_df, on), should_broadcast in zip(
            checkpointed, broadcast_flags, strict=True
        ):
            left_df = join_materialized(
                left_df, lookup_df, on, "left", should_broadcast
            )
        return left_df

    if all(broadcast_flags):
        return join_lookups(df)
    join_keys = list(dict.fromkeys(key for _, on in checkpointed for key in on))
    value_columns = [
        name
        for lookup_df, on in checkpointed
        for name in lookup_df.columns
        if name not in on
    ]
    source = _FixedPartitions(df)
    address_col = unused_column_name(
        "address", df, *(table for table, _ in checkpointed)
    )
    address = struct(
        spark_partition_id().alias("part"), monotonically_increasing_id().alias("place")
    )
    keys_df = checkpoint(source.rows().select(*join_keys, address.alias(address_col)))
    if keys_df.isEmpty():
        return join_lookups(df)
    joined_df = join_lookups(keys_df).repartitionById(
        source.n_partitions, col(address_col)["part"]
    )
    zipped_df = source.beside(joined_df.sortWithinPartitions(col(address_col)["place"]))
    row_key, joined_key = (
        struct(*(col(side)[key].alias(key) for key in join_keys))
        for side in zipped_df.columns
    )
    valid_df = zipped_df.filter(
        assert_true(
            row_key == joined_key, "The rows changed between two readings"
        ).isNull()
    )
    return valid_df.select(
        "row.*", *(col("other")[name].alias(name) for name in value_columns)
    )


class _FixedPartitions:
    """A DataFrame whose partitioning is planned once, so every scan sees the same partitions."""

    def __init__(self, df: DataFrame):
        self._spark = df.sparkSession
        self._schema = df.schema.toNullable()
        row_struct = struct(*map(column_named, df.columns)).cast(
            _strings_to_binary(self._schema)
        )
        self._source = ensure_deterministic_order(
            df.select(row_struct.alias("row"))
        )._jdf
        self._partitions = self._source.javaRDD()
        self.n_partitions = self._partitions.getNumPartitions()

    def rows(self) -> DataFrame:
        jdf = self._spark._jsparkSession.createDataFrame(
            self._partitions, self._source.schema()
        )
        return (
            DataFrame(jdf, self._spark)
            .select(col("row").cast(self._schema))
            .select("row.*")
        )

    def beside(self, other_df: DataFrame) -> DataFrame:
        """Zip with ``other_df`` by partition and position, returning ``row`` and ``other`` struct columns."""
        encoder = self._spark._jvm.org.apache.spark.sql.Encoders.tuple(
            self._source.encoder(), other_df._jdf.encoder()
        )
        zipped = self._spark._jsparkSession.createDataset(
            self._partitions.zip(other_df._jdf.javaRDD()).rdd(), encoder
        )
        return DataFrame(zipped.toDF(), self._spark).select(
            col("_1.row").cast(self._schema).alias("row"), col("_2").alias("other")
        )


def _strings_to_binary(data_type: DataType) -> DataType:
    """Replace string types with binary, recursing into structs.

    Binary values pass through the Java API faster, and are preserved even if they are not valid UTF-8.
    """
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _strings_to_binary(field.dataType))
                for field in data_type
            ]
        )
    return BinaryType() if isinstance(data_type, StringType) else data_type
