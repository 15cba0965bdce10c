"""Merge sorted runs of key counts by key range, and return the global totals for each run's keys.

Each run is range-partitioned and shuffled as one packed row (a piece) per range. The pieces of a range are merged in
one task. With more runs than ``fan_in``, a single pass would produce as many rows as keys, so the merge takes multiple
passes: the pieces of a few runs are merged into a run over a narrower range, which is partitioned again. Totals
propagate back along the same path. The row count therefore grows linearly with the number of runs, and because keys
are hashes, each task merges about as many keys as one run contains.
"""

from __future__ import annotations

from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from graftwood.limits import Limit
from graftwood.llm import rice, varints
from graftwood.llm.arrays import lengths_to_offsets, is_run_start
from graftwood.llm.batches import Columns, map_groups, to_arrow_table

# Maximum number of ranges a sorted run is partitioned into per merge pass.
MERGE_WAYS = Limit("spark.graftwood.llm.mergeWays", 1_024)


class Run(NamedTuple):
    """One of ``n_runs`` sorted runs over the key range ``[low, high)``. Each ``space`` is an independent keyspace."""

    space: int
    low: int
    high: int
    run: int
    n_runs: int


_MERGE_KEY = ["space", "low", "run"]
PIECES_SCHEMA = pa.schema(
    dict.fromkeys((*Run._fields, "from_low", "from_run"), pa.int64())
    | dict.fromkeys(("keys", "counts"), pa.binary())
)
_RESPONSES_SCHEMA = pa.schema(
    dict.fromkeys((*_MERGE_KEY, "range"), pa.int64()) | {"totals": pa.binary()}
)
EMPTY_PIECES = dict.fromkeys(PIECES_SCHEMA.names, ())


def get_merge_fan_in(spark: SparkSession) -> int:
    return max(MERGE_WAYS.of(spark), 2)


def scale_hashes(hashes: np.ndarray, n_keys: int) -> np.ndarray:
    """Scale unsigned 64-bit hashes to ``[0, n_keys)``, preserving sort order."""
    return (hashes // np.uint64(2**64 // n_keys + 1)).view(np.int64)


def cut(run: Run, keys: np.ndarray, counts: np.ndarray, fan_in: int) -> Columns:
    """Range-partition a run's sorted keys and counts into ``PIECES_SCHEMA`` rows."""
    n_passes = _count_merge_passes(run.n_runs, fan_in)
    n_ranges = next(n for n in count(1) if n**n_passes >= run.n_runs)
    range_width = -((run.low - run.high) // n_ranges)
    n_merged_runs = -(-run.n_runs // n_ranges)
    lower_bounds = keys - (keys - run.low) % range_width
    range_starts = np.flatnonzero(is_run_start(lower_bounds))
    offsets = np.append(range_starts, len(keys))
    target_run = (
        xxhash.xxh3_64_intdigest(f"{run.run} of {run.n_runs}".encode()) % n_merged_runs
    )
    metadata = {
        "space": run.space,
        "run": target_run,
        "n_runs": n_merged_runs,
        "from_low": run.low,
        "from_run": run.run,
    }
    return {
        name: np.full(len(range_starts), value) for name, value in metadata.items()
    } | {
        "low": lower_bounds[range_starts],
        "high": lower_bounds[range_starts]
        + np.minimum(range_width, run.high - lower_bounds[range_starts]),
        "keys": [rice.pack(keys[start:end]) for start, end in pairwise(offsets)],
        "counts": varints.pack(counts, offsets),
    }


def merge(pieces: DataFrame, max_runs: int, fan_in: int) -> DataFrame:
    """Return each piece's global totals, keyed by source ``space`` and ``run``. Assumes at most ``max_runs`` per space."""
    if max_runs <= fan_in:
        return map_groups(
            pieces,
            _MERGE_KEY,
            lambda group: _MergedRun(group).replies(),
            _RESPONSES_SCHEMA,
        )
    next_pass_df = map_groups(
        pieces,
        _MERGE_KEY,
        lambda group: _MergedRun(group).pieces(fan_in),
        PIECES_SCHEMA,
    )
    responses_df = merge(
        next_pass_df, fan_in ** (_count_merge_passes(max_runs, fan_in) - 1), fan_in
    )
    return (
        pieces.groupBy(*_MERGE_KEY)
        .cogroup(responses_df.groupBy(*_MERGE_KEY))
        .applyInArrow(
            lambda group, responses: to_arrow_table(
                _RESPONSES_SCHEMA, _MergedRun(group).replies(responses)
            ),
            from_arrow_schema(_RESPONSES_SCHEMA),
        )
    )


def decode_totals(responses: pa.Table) -> np.ndarray:
    """Decode all responses for one run into totals in key order."""
    return varints.unpack(responses.sort_by("range")["totals"])[0]


def _count_merge_passes(n_runs: int, fan_in: int) -> int:
    return next(n for n in count(1) if fan_in**n >= n_runs)


class _MergedRun:
    """A sorted run built by merging the pieces that share a merge key."""

    def __init__(self, pieces: pa.Table):
        self._pieces = pieces
        self._run = Run(*(pieces[name][0].as_py() for name in Run._fields))
        unpacked = list(map(rice.unpack, pieces["keys"].to_pylist()))
        keys = np.concatenate(unpacked)
        self._offsets = lengths_to_offsets(np.array(list(map(len, unpacked))))
        # The stable sort detects the presorted pieces and only has to merge them.
        self._order = np.argsort(keys, kind="stable")
        self._firsts = np.flatnonzero(is_run_start(keys[self._order]))
        self._keys = keys[self._order[self._firsts]]
        self._counts = np.add.reduceat(
            varints.unpack(pieces["counts"])[0][self._order], self._firsts
        )

    def pieces(self, fan_in: int) -> Columns:
        return (
            cut(self._run, self._keys, self._counts, fan_in)
            if self._run.n_runs > 1
            else EMPTY_PIECES
        )

    def replies(self, responses: pa.Table | None = None) -> Columns:
        """Return each piece's totals, from local counts if this is the only run in its range, else from ``responses``."""
        key_totals = self._counts if self._run.n_runs == 1 else decode_totals(responses)
        totals = np.empty(len(self._order), np.int64)
        pieces = self._pieces
        totals[self._order] = np.repeat(
            key_totals, np.diff(self._firsts, append=len(totals))
        )
        source_keys = {
            "space": pieces["space"],
            "low": pieces["from_low"],
            "run": pieces["from_run"],
        }
        return source_keys | {
            "range": pieces["low"],
            "totals": varints.pack(totals, self._offsets),
        }
