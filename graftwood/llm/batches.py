"""Apply vectorized Arrow functions to a DataFrame's text, in slices that bound per-task memory."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import wraps
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, concat_ws, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from graftwood.functions.names import unused_column_name
from graftwood.limits import BROADCAST_BYTES
from graftwood.llm.arrays import lengths_to_offsets, slice_by_weight
from graftwood.operators.lookups import estimate_size_bytes

SLICE_BYTES = 2**20
_ROW_BYTES = 64
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20
# The data structures that tasks build from a table chunk are several times larger than the chunk.
_EXPANSION = 4

Columns = Mapping[str, Any]


class PickledByValue:
    """Broadcast wrapper that unpickles to the wrapped value and ships its class code, which a plain broadcast omits."""

    def __init__(self, value: Any):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of ``texts`` of about ``slice_bytes`` each. An oversized text is never split."""
    return slice_by_weight(
        np.asarray(pc.binary_length(texts).fill_null(0)) + _ROW_BYTES, slice_bytes
    )


def text_key(text_col: str) -> Column:
    """Return a 128-bit hash of the text, used to join per-text results back to every row with that text."""
    return concat_ws(
        ":", *(F.hex(xxhash64(lit(seed), col(text_col))) for seed in range(2))
    )


def group_batches_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    """Slice batches by their ``text`` column and group the slices into lists of about ``target_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for row_slice in text_slices(
            batch["text"], min(target_bytes // 8, SLICE_BYTES)
        ):
            buffer.append(batch[row_slice])
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= target_bytes:
                yield buffer
                buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def to_record_batch(schema: pa.Schema, columns: Columns) -> pa.RecordBatch:
    """Build a record batch from a mapping of column names to lists, NumPy arrays or Arrow arrays."""

    def to_array(values: Any, dtype: pa.DataType) -> pa.Array:
        values = (
            values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
        )
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    return pa.RecordBatch.from_arrays(
        [to_array(columns[field.name], field.type) for field in schema], schema=schema
    )


def to_arrow_table(schema: pa.Schema, columns: Columns) -> pa.Table:
    return pa.Table.from_batches([to_record_batch(schema, columns)])


def get_arrow_fields(rows: DataFrame, *names: str) -> list[pa.Field]:
    """Return the Arrow fields for the given pass-through columns."""
    return [pa.field(name, to_arrow_type(rows.schema[name].dataType)) for name in names]


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list lengths of a numeric Arrow list array. Null lists count as empty."""
    return np.asarray(pc.list_flatten(lists)), np.asarray(
        pc.list_value_length(lists).fill_null(0), np.int64
    )


def add_columns(
    rows: DataFrame,
    compute: Callable[..., Columns],
    schema: pa.Schema,
    *input_cols: Column | str,
    slicer: Callable[[pa.Array], Iterator[slice]] = text_slices,
) -> DataFrame:
    """Apply ``compute`` to slices of ``input_cols`` and add the resulting columns. Only the inputs leave the JVM."""

    def compute_batch(*arrays: pa.Array) -> pa.Array:
        batches = [
            to_record_batch(schema, compute(*(array[span] for array in arrays)))
            for span in slicer(arrays[0])
        ]
        return pa.concat_arrays(
            [
                pa.array([], pa.struct(schema)),
                *(batch.to_struct_array() for batch in batches),
            ]
        )

    compute_udf = arrow_udf(compute_batch, from_arrow_schema(schema))
    result_col = unused_column_name("added", rows)
    # Mark the UDF nondeterministic so the optimizer does not inline it into later filters and evaluate it twice.
    result_df = rows.withColumn(
        result_col, compute_udf.asNondeterministic()(*input_cols)
    )
    return result_df.withColumns(
        {name: col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def map_partitions(
    rows: DataFrame,
    compute: Callable[[Iterable[pa.RecordBatch]], Iterable[Columns]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``compute`` to each partition's record batches and return its output as a DataFrame."""
    return rows.mapInArrow(
        lambda batches: (
            to_record_batch(schema, columns) for columns in compute(batches)
        ),
        from_arrow_schema(schema),
    )


def map_batches(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch], Iterator[Columns]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``compute`` to each record batch and return its output as a DataFrame."""
    return map_partitions(
        rows, lambda batches: chain.from_iterable(map(compute, batches)), schema
    )


def map_groups(
    rows: DataFrame,
    by: list[str],
    compute: Callable[[pa.Table], Columns],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``compute`` to each group. The caller must ensure that group sizes are bounded."""
    return rows.groupBy(*by).applyInArrow(
        lambda group: to_arrow_table(schema, compute(group)), from_arrow_schema(schema)
    )


def collect_in_chunks(rows: DataFrame) -> Iterator[pa.Table]:
    """Collect deduplicated lookup rows to the driver, in one or more chunks small enough to broadcast."""
    chunk_bytes = max(BROADCAST_BYTES.of(rows.sparkSession) // _EXPANSION, 2**12)
    n_chunks = max(math.ceil(estimate_size_bytes(rows) / chunk_bytes), 1)
    for chunk_id in range(n_chunks):
        yield rows.where(
            pmod(xxhash64(*rows.columns), lit(n_chunks)) == chunk_id
        ).toArrow()


def with_small_batches(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to limit the session's Arrow batch size, unless a limit is already configured.

    Each batch is copied several times, off-heap and in the Python worker, and a 10,000-document batch is large.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args: Any, **kwargs: Any) -> DataFrame:
        if spark.conf.get(_BATCH_SETTING, None) is None:
            spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
        return job(spark, *args, **kwargs)

    return wrapper
