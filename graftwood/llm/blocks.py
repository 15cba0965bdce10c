"""Look up corpus-wide n-gram values for documents when the n-gram table is too large to broadcast.

Exploding to one row per n-gram would be many times the corpus size, so documents are stored in size-bounded blocks.
Each block sends one request per shard for its distinct keys in that shard, and is then cogrouped with the responses.
Even a hot key making up a third of the corpus is shuffled only once per block, and no data passes through the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from graftwood.folders import scratch_table
from graftwood.llm import varints
from graftwood.llm.arrays import is_run_start
from graftwood.llm.batches import (
    Columns,
    to_record_batch,
    group_batches_by_size,
    map_batches,
    map_partitions,
    to_arrow_table,
    text_slices,
)
from graftwood.llm.sorted_runs import (
    PIECES_SCHEMA,
    Run,
    cut,
    merge,
    get_merge_fan_in,
    decode_totals,
)

BLOCK_BYTES = 16 * 2**20
_TABLE_KEYS_PER_SHARD = 100_000
_ASKED_KEYS_PER_TASK = 8_000_000

_BLOCKS_SCHEMA = pa.schema({"n_bytes": pa.int64(), "content": pa.binary()})
_REQUESTS_SCHEMA = pa.schema(
    {"block": pa.int64(), "shard": pa.int64(), "keys": pa.binary()}
)
_RESPONSES_SCHEMA = pa.schema(
    {"block": pa.int64(), "shard": pa.int64(), "values": pa.binary()}
)

# Maps the sorted, distinct keys requested by a block to their values.
LookupFn = Callable[[np.ndarray], np.ndarray]
FinalizeFn = Callable[[pa.Table, LookupFn], Columns]


@contextmanager
def stored_blocks(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES
) -> Iterator[BlockStore]:
    """Write rows with a ``text`` column to temporary blocks on shared storage, so executor loss cannot alter them."""
    packed_df = map_partitions(
        docs,
        lambda batches: map(
            _serialize_block, group_batches_by_size(batches, block_bytes)
        ),
        _BLOCKS_SCHEMA,
    )
    with scratch_table(
        packed_df.withColumn("block", monotonically_increasing_id()), "blocks"
    ) as blocks_df:
        yield BlockStore(blocks_df)


class BlockStore:
    """Materialized document blocks. Lookup keys and values are non-negative 64-bit integers."""

    def __init__(self, blocks_df: DataFrame):
        self._rows = blocks_df
        self._count, n_bytes = blocks_df.agg(count("*"), F.sum("n_bytes")).first()
        self.n_bytes = n_bytes or 0

    def shards_for(self, min_shards: float) -> int:
        """Return a shard count covering ``min_shards`` and all cores. It is odd so every key bit affects the shard."""
        return (
            max(
                math.ceil(min_shards),
                4 * self._rows.sparkSession.sparkContext.defaultParallelism,
            )
            | 1
        )

    def with_totals(
        self,
        count_keys: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
        n_keys: int,
        finalize: FinalizeFn,
        schema: pa.Schema,
    ) -> DataFrame:
        """Sum each key's counts across all blocks, then apply ``finalize`` to each block and its keys' totals.

        Keys are hashes below ``n_keys``. Each block's counts form a sorted run, and runs are merged by key range.
        """
        n_blocks = self._count
        fan_in = get_merge_fan_in(self._rows.sparkSession)

        def build_runs(batch: pa.RecordBatch) -> Iterator[Columns]:
            for block_id, content in zip(
                batch["block"].to_pylist(), batch["content"], strict=True
            ):
                yield cut(
                    Run(0, 0, n_keys, block_id, n_blocks),
                    *count_keys(_deserialize_block(content)),
                    fan_in,
                )

        totals_df = merge(
            map_batches(self._rows, build_runs, PIECES_SCHEMA), n_blocks, fan_in
        )
        responses_df = totals_df.withColumnRenamed("run", "block")
        return self._meet(
            responses_df,
            lambda responses, keys: decode_totals(responses),
            finalize,
            schema,
        )

    def with_values(
        self,
        get_keys: Callable[[pa.Table], np.ndarray],
        lookup_df: DataFrame,
        finalize: FinalizeFn,
        schema: pa.Schema,
    ) -> DataFrame:
        """Apply ``finalize`` to each block, using a materialized ``key``/``value`` table. Missing keys map to 0."""
        n_keys = lookup_df.count()
        n_shards = self.shards_for(n_keys / _TABLE_KEYS_PER_SHARD)
        # When many blocks query a small table, replicate its shards so each replica serves a subset of the blocks.
        n_replicas = 1 + min(self._count * n_keys, self.n_bytes) // (
            n_shards * _ASKED_KEYS_PER_TASK
        )
        requests_df = self._requests(get_keys, n_shards).withColumn(
            "copy", pmod(xxhash64("block"), lit(n_replicas))
        )
        shards_df = lookup_df.select(
            (col("key") % n_shards).alias("shard"),
            explode(sequence(lit(0), lit(n_replicas - 1).cast("bigint"))).alias("copy"),
            "key",
            "value",
        )
        responses_df = (
            requests_df.groupBy("shard", "copy")
            .cogroup(shards_df.groupBy("shard", "copy"))
            .applyInArrow(
                lambda requests, shard: _look_up(requests, shard, n_shards),
                from_arrow_schema(_RESPONSES_SCHEMA),
            )
        )
        return self._meet(
            responses_df, partial(_decode_responses, n_shards), finalize, schema
        )

    def _requests(
        self, get_keys: Callable[[pa.Table], np.ndarray], n_shards: int
    ) -> DataFrame:
        def build_requests(batch: pa.RecordBatch) -> Iterator[Columns]:
            for block_id, content in zip(
                batch["block"].to_pylist(), batch["content"], strict=True
            ):
                keys = get_keys(_deserialize_block(content))
                order, shards, offsets = _partition_keys(keys, n_shards)
                yield {
                    "block": np.full(len(shards), block_id),
                    "shard": shards,
                    "keys": varints.pack_ascending(keys[order] // n_shards, offsets),
                }

        return map_batches(self._rows, build_requests, _REQUESTS_SCHEMA)

    def _meet(
        self,
        replies: DataFrame,
        decode: Callable[[pa.Table, np.ndarray], np.ndarray],
        finalize: FinalizeFn,
        schema: pa.Schema,
    ) -> DataFrame:
        def finalize_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            return to_arrow_table(
                schema,
                finalize(
                    _deserialize_block(block["content"][0]), partial(decode, responses)
                ),
            )

        grouped_blocks = self._rows.select("block", "content").groupBy("block")
        return grouped_blocks.cogroup(replies.groupBy("block")).applyInArrow(
            finalize_block, from_arrow_schema(schema)
        )


def _serialize_block(parts: list[pa.RecordBatch]) -> Columns:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, parts[0].schema, options=options) as writer:
        for batch in parts:
            writer.write_batch(batch)
    return {
        "n_bytes": [sum(batch.nbytes for batch in parts)],
        "content": [sink.getvalue().to_pybytes()],
    }


def _deserialize_block(content: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(
        content.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def _partition_keys(
    keys: np.ndarray, n_shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort keys by shard, the non-empty shard IDs, and each shard's offsets."""
    shard_ids = (keys - keys // n_shards * n_shards).astype(
        np.min_scalar_type(n_shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    shard_starts = np.flatnonzero(is_run_start(shard_ids[order]))
    return (
        order,
        shard_ids[order[shard_starts]].astype(np.int64),
        np.append(shard_starts, len(keys)),
    )


def _decode_responses(n_shards: int, replies: pa.Table, keys: np.ndarray) -> np.ndarray:
    values = np.empty(len(keys), np.int64)
    values[_partition_keys(keys, n_shards)[0]] = varints.unpack(
        replies.sort_by("shard")["values"]
    )[0]
    return values


def _look_up(requests: pa.Table, shard: pa.Table, n_shards: int) -> pa.Table:
    shard, responses = shard.sort_by("key"), []
    shard_keys = np.append(np.asarray(shard["key"]) // n_shards, np.iinfo(np.int64).max)
    values = np.append(shard["value"], 0)
    for row_slice in text_slices(requests["keys"]):
        batch = requests[row_slice]
        keys, offsets = varints.unpack_ascending(batch["keys"])
        indices = np.searchsorted(shard_keys, keys)
        packed = varints.pack(
            np.where(shard_keys[indices] == keys, values[indices], 0), offsets
        )
        responses.append(
            to_record_batch(
                _RESPONSES_SCHEMA,
                {"block": batch["block"], "shard": batch["shard"], "values": packed},
            )
        )
    return pa.Table.from_batches(responses, _RESPONSES_SCHEMA)
