"""Build small DataFrames whose size depends on a model or a setting, never on data volume."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from ``rows``. Using Arrow yields a local relation, so the optimizer knows its size."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct),
    )
    return spark.createDataFrame(table, struct)


def create_index_df(spark: SparkSession, count: int, name: str) -> DataFrame:
    """Return the integers in ``[0, count)``, for joins that need a row for every index."""
    return spark.range(0, count, numPartitions=1).select(
        col("id").cast("int").alias(name)
    )
