"""Test that merges return each run's totals for any number of passes and that tiled joins emit each pair once."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id, when

from graftwood.llm import rice, sorted_runs
from graftwood.llm.batches import to_arrow_table
from graftwood.llm.tiles import TILE_ROWS, tiled_join
from tests.support import session_settings

N_KEYS = 2**63 - 1


@pytest.mark.parametrize("ways", [3, 6, 1_000])
def test_merge_returns_key_space_totals_for_each_run(spark, ways):
    rng = random.Random(ways)
    runs = {}
    totals = Counter()
    key_pool = [0, N_KEYS - 1, *(rng.randrange(N_KEYS) for _ in range(60))]
    for key_space, n_runs in ((7, 20), (-1, 2), (0, 1)):
        for run_id in range(n_runs):
            key_counts = [
                (key, rng.randrange(300)) for key in sorted(rng.sample(key_pool, 25))
            ]
            runs[sorted_runs.Run(key_space, 0, N_KEYS, run_id, n_runs)] = np.array(
                key_counts
            ).T
            totals.update({(key_space, key): n for key, n in key_counts})
    chunk_tables = [
        to_arrow_table(
            sorted_runs.PIECES_SCHEMA, sorted_runs.cut(run, *key_counts, ways)
        )
        for run, key_counts in runs.items()
    ]
    assert max(map(len, chunk_tables)) <= ways
    merged_totals = sorted_runs.merge(
        spark.createDataFrame(pa.concat_tables(chunk_tables)), 20, ways
    ).toArrow()
    for run, (keys, _) in runs.items():
        run_totals = merged_totals.filter(
            (pc.field("space") == run.space) & (pc.field("run") == run.run)
        )
        assert sorted_runs.decode_totals(run_totals).tolist() == [
            totals[run.space, key] for key in keys
        ]


def test_chunks_per_run_are_bounded_with_millions_of_runs():
    keys = np.arange(0, 2**50, 2**32)
    chunks = sorted_runs.cut(
        sorted_runs.Run(0, 0, 2**50, 5, 25_000_000), keys, np.ones_like(keys), 1_024
    )
    assert len(chunks["keys"]) == 293


@given(st.lists(st.integers(0, 9) | st.integers(0, N_KEYS), min_size=1).map(sorted))
def test_rice_codes_round_trip(values):
    assert rice.unpack(rice.pack(np.array(values))).tolist() == values


def test_rice_code_overhead_is_under_two_bits_per_delta():
    assert (
        8
        * len(rice.pack(np.sort(np.random.default_rng(1).integers(2**34, size=2**14))))
        < 22 * 2**14
    )


def test_tiled_join_spreads_skewed_key_across_partitions(spark):
    join_key = when(col("id") < 200, 0).otherwise(col("id")).alias("key")
    left_df, right_df = (
        spark.range(size).select(join_key, col("id").alias(name))
        for name, size in (("a", 210), ("b", 205))
    )
    with session_settings(spark, {TILE_ROWS.setting: 20}):
        pairs = (
            tiled_join(left_df, right_df, ["key"])
            .select("a", "b", spark_partition_id())
            .collect()
        )
    expected = [
        *((a, b) for a in range(200) for b in range(200)),
        *((n, n) for n in range(200, 205)),
    ]
    assert sorted((a, b) for a, b, _ in pairs) == expected
    assert (
        max(Counter(partition_id for *_, partition_id in pairs).values())
        < len(pairs) / 4
    )
