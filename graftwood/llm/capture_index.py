"""Index captures from many archives with an external merge sort, ordering them by URL and then by time.

Each task sorts its captures into a run. Sampled splitters partition all runs into the same key ranges, and each
range's pieces are merged with a loser tree. A URL's captures may span several ranges, so hot URLs do not cause skew.

The driver chooses at most ``MERGE_WAYS`` ranges. If those are too large for one task, the merge takes two passes: tasks
choose finer splitters within each range, and the pieces are merged into longer runs and repartitioned on those.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    reverse,
    sequence,
    split,
    struct,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from graftwood.folders import checkpoint
from graftwood.functions.names import unused_column_name
from graftwood.limits import GROUP_ROWS
from graftwood.llm.arrays import lengths_to_offsets, is_run_start, value_counts
from graftwood.llm.batches import (
    Columns,
    to_record_batch,
    get_arrow_fields,
    to_list_array,
    map_batches,
    map_groups,
    to_arrow_table,
)
from graftwood.llm.sorted_runs import get_merge_fan_in
from graftwood.llm.url_rules import extract_host
from graftwood.operators.lookups import join_lookup
from graftwood.operators.small_tables import create_local_df

Item = TypeVar("Item")

_SORT_COLUMNS = ("url_key", "timestamp", "file", "offset")
_SAMPLES_PER_RANGE = 20
_ADDED_COLUMNS = ("range_no", "position", "capture_no")


def url_key(url: Column) -> Column:
    """Build a SURT-style key: ``https://www.Example.org/a?b#c`` gives ``org,example)/a?b``, and a non-URL ``)/``."""
    labels = reverse(split(regexp_replace(extract_host(url), r"^www\.", ""), r"\."))
    path_and_query = regexp_extract(coalesce(url, lit("")), "://[^/?#]*/?([^#]*)", 1)
    return concat(array_join(labels, ","), lit(")/"), path_and_query)


def index_captures(captures_df: DataFrame) -> DataFrame:
    """Add ``url_key``, a 1-based global ``position``, and a 1-based ``capture_no`` within each URL key.

    The input needs ``url``, ``captured_at``, ``file`` and ``offset``; the last two break ties and must be non-null.
    Also adds ``timestamp``, the capture time in microseconds (0 if null). Drop payloads first: all columns are shuffled.
    """
    keyed_df = captures_df.drop(*_ADDED_COLUMNS).withColumns(
        {
            "url_key": url_key(col("url")),
            "timestamp": zeroifnull(unix_micros("captured_at")),
        }
    )
    runs_df = checkpoint(keyed_df.sortWithinPartitions(*_SORT_COLUMNS))
    spark = runs_df.sparkSession
    n_captures = runs_df.count()
    n_ranges = math.ceil(2 * n_captures / GROUP_ROWS.of(spark))
    n_coarse = min(
        max(n_ranges, 4 * spark.sparkContext.defaultParallelism),
        get_merge_fan_in(spark),
    )
    n_fine = max(math.ceil(n_ranges / n_coarse), 1)
    sample = (
        _sample_keys(runs_df, n_captures, n_coarse)
        .limit(2 * n_coarse * _SAMPLES_PER_RANGE)
        .toArrow()
    )
    coarse_splitters = _keys(_choose_splitters(sample, n_coarse))
    pieces_df = _pieces(runs_df, coarse_splitters)
    if n_fine > 1:
        fine_sample_df = _sample_keys(runs_df, n_captures, n_coarse * n_fine)
        pieces_df = _refine_ranges(
            pieces_df, _pieces(fine_sample_df, coarse_splitters), n_fine
        )
    schema = pa.schema(
        [
            *get_arrow_fields(runs_df, *runs_df.columns),
            *((name, pa.int64()) for name in _ADDED_COLUMNS),
        ]
    )
    merged_df = checkpoint(map_groups(pieces_df, ["range_no"], _merge_and_rank, schema))
    offsets_col = unused_column_name("before", merged_df)
    capture_offset = when(
        col("url_key") == col(offsets_col)["first_key"],
        col(offsets_col)["open_captures"],
    ).otherwise(0)
    return (
        join_lookup(
            merged_df,
            _compute_range_offsets(merged_df, n_fine).withColumnRenamed(
                "before", offsets_col
            ),
            ["range_no"],
        )
        .withColumn("position", col("position") + col(offsets_col)["earlier"])
        .withColumn("capture_no", col("capture_no") + capture_offset)
        .drop("range_no", offsets_col)
    )


def merge_runs(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Merge sorted runs with a loser tree, using one comparison per level per item. Ties go to the earlier run."""
    if not runs:
        return
    n_runs = len(runs)
    iterators = [iter(run) for run in runs]
    sentinel = object()
    heads = [next(iterator, sentinel) for iterator in iterators]

    def precedes(left: int, right: int) -> bool:
        return (
            heads[right] is sentinel
            or heads[left] is not sentinel
            and (heads[left], left) < (heads[right], right)
        )

    winners = [0] * n_runs + list(range(n_runs))
    losers = [0] * n_runs
    for node in range(n_runs - 1, 0, -1):
        left, right = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (
            (left, right) if precedes(left, right) else (right, left)
        )
    winner = winners[1]
    while heads[winner] is not sentinel:
        yield heads[winner]
        heads[winner] = next(iterators[winner], sentinel)
        node = n_runs + winner
        while node := node // 2:
            if precedes(losers[node], winner):
                winner, losers[node] = losers[node], winner


def _keys(captures: pa.Table | pa.RecordBatch) -> list[tuple]:
    return list(zip(*(captures[name].to_pylist() for name in _SORT_COLUMNS)))


def _sample_keys(runs_df: DataFrame, n_captures: int, n_ranges: int) -> DataFrame:
    """Sample splitter candidates as sorted runs of keys. The sample affects partition balance, never sort order."""
    stride = max(math.ceil(n_captures / (n_ranges * _SAMPLES_PER_RANGE)), 1)
    return runs_df.select(*_SORT_COLUMNS).where(
        pmod(xxhash64(*_SORT_COLUMNS), lit(stride)) == 0
    )


def _choose_splitters(sample: pa.Table, n_ranges: int) -> pa.Table:
    """Return at most ``n_ranges - 1`` keys that split the sample evenly."""
    step = len(sample) // n_ranges + 1
    return sample.sort_by([(name, "ascending") for name in _SORT_COLUMNS]).take(
        np.arange(step, len(sample), step)
    )


def _pieces(runs_df: DataFrame, splitters: list[tuple]) -> DataFrame:
    """Range-partition each batch of the runs into one sorted ``captures`` list per ``range_no``."""
    capture_schema = pa.schema(get_arrow_fields(runs_df, *runs_df.columns))
    schema = pa.schema(
        {"range_no": pa.int64(), "captures": pa.list_(pa.struct(capture_schema))}
    )
    return map_batches(runs_df, lambda run: [_split_run(run, splitters)], schema)


def _split_run(
    run: pa.Table | pa.RecordBatch, splitters: list[tuple], first_range: int = 0
) -> Columns:
    range_nos, lengths = value_counts(
        np.array([bisect_right(splitters, key) for key in _keys(run)], np.int64)
    )
    captures = to_list_array(
        to_record_batch(run.schema, run).to_struct_array(), lengths
    )
    return {"range_no": first_range + range_nos, "captures": captures}


def _refine_ranges(pieces: DataFrame, sample_df: DataFrame, n_fine: int) -> DataFrame:
    """Merge each range's pieces into ``n_fine`` runs, then split those into ``n_fine`` subranges."""

    def choose_fine_splitters(group: pa.Table) -> Columns:
        return _split_run(
            _choose_splitters(_merge_pieces(group), n_fine),
            [],
            group["range_no"][0].as_py(),
        )

    def merge_and_split(group: pa.Table, splitter_pieces: pa.Table) -> pa.Table:
        if not len(group):
            return schema.empty_table()
        splitters = (
            _keys(_merge_pieces(splitter_pieces)) if len(splitter_pieces) else []
        )
        return to_arrow_table(
            schema,
            _split_run(
                _merge_pieces(group), splitters, group["range_no"][0].as_py() * n_fine
            ),
        )

    schema = pa.schema(get_arrow_fields(pieces, *pieces.columns))
    splitters_df = map_groups(
        sample_df,
        ["range_no"],
        choose_fine_splitters,
        pa.schema(get_arrow_fields(sample_df, *sample_df.columns)),
    )
    run_splitters_df = splitters_df.withColumn(
        "run", explode(sequence(lit(0), lit(n_fine - 1).cast("bigint")))
    )
    first_key = [col("captures")[0][name] for name in _SORT_COLUMNS]
    return (
        pieces.withColumn("run", pmod(xxhash64(lit("run"), *first_key), lit(n_fine)))
        .groupBy("range_no", "run")
        .cogroup(run_splitters_df.groupBy("range_no", "run"))
        .applyInArrow(merge_and_split, from_arrow_schema(schema))
    )


def _merge_pieces(pieces: pa.Table) -> pa.Table:
    captures = pa.Table.from_struct_array(pc.list_flatten(pieces["captures"]))
    entries = list(zip(_keys(captures), range(len(captures))))
    offsets = lengths_to_offsets(
        np.asarray(pc.list_value_length(pieces["captures"]))
    ).tolist()
    return captures.take(
        [
            row
            for _, row in merge_runs(
                [entries[start:end] for start, end in pairwise(offsets)]
            )
        ]
    )


def _merge_and_rank(pieces: pa.Table) -> Columns:
    merged = _merge_pieces(pieces)
    row_indices = np.arange(len(merged))
    url_starts = np.maximum.accumulate(
        row_indices * is_run_start(merged["url_key"].to_numpy())
    )
    return dict(zip(merged.column_names, merged.columns)) | {
        "range_no": np.full(len(merged), pieces["range_no"][0].as_py()),
        "position": row_indices + 1,
        "capture_no": row_indices - url_starts + 1,
    }


def _compute_range_offsets(merged_df: DataFrame, n_fine: int) -> DataFrame:
    """Count the captures ``before`` each range, in total (``earlier``) and for its ``first_key`` (``open_captures``)."""
    range_size = col("last.position")
    range_offset = col("earlier")
    ranges_df = checkpoint(
        merged_df.groupBy("range_no")
        .agg(
            F.min("url_key").alias("first_key"),
            F.max(struct("position", "url_key", "capture_no")).alias("last"),
        )
        .withColumn("coarse", expr(f"range_no div {n_fine}"))
    )
    coarse_sizes = dict(
        sorted(ranges_df.groupBy("coarse").agg(F.sum(range_size)).collect())
    )
    coarse_offsets = zip(coarse_sizes, accumulate(coarse_sizes.values(), initial=0))
    running_total = F.sum(range_size).over(
        Window.partitionBy("coarse").orderBy("range_no")
    )
    offsets_df = ranges_df.join(
        create_local_df(
            merged_df.sparkSession, coarse_offsets, "coarse bigint, earlier bigint"
        ),
        "coarse",
    )
    offsets_df = offsets_df.withColumn(
        "earlier", range_offset + running_total - range_size
    )
    # A URL key that spans several ranges is always the last key of the range where it starts.
    url_starts_df = offsets_df.groupBy(col("last.url_key").alias("first_key")).agg(
        F.min(range_offset + range_size - col("last.capture_no")).alias("history_start")
    )
    capture_offset = greatest(range_offset - col("history_start"), lit(0)).alias(
        "open_captures"
    )
    offsets_struct = struct("earlier", "first_key", capture_offset).alias("before")
    return join_lookup(offsets_df, url_starts_df, ["first_key"], "left").select(
        "range_no", offsets_struct
    )
