"""Test that lookup tables of any size are joined without shuffling or reordering the input rows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    create_map,
    lit,
    sequence,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from graftwood.limits import BROADCAST_BYTES
from graftwood.llm.in_place import join_preserving_order, ensure_deterministic_order
from graftwood.operators.small_tables import create_local_df
from tests.llm.measures import measure_shuffle
from tests.support import session_settings


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Return Parquet-backed rows: half share a hot key, some keys are null, and random texts end in invalid UTF-8."""
    random_text = array_join(
        transform(sequence(lit(1), lit(100)), lambda n: F.hex(xxhash64("id", n))), ""
    )
    df = spark.range(600, numPartitions=5).select(
        "id",
        when(col("id") % 2 == 0, 0).when(col("id") % 7 != 0, col("id")).alias("key"),
        (col("id") % 3).cast("string").alias("kind"),
        struct(
            concat(random_text, unhex(lit("FF")).cast("string")).alias("text")
        ).alias("row"),
        create_map(lit("a"), "id").alias("odd.name"),
    )
    path = str(tmp_path_factory.mktemp("in_place") / "rows")
    df.write.parquet(path)
    return spark.read.parquet(path)


def make_lookup_tables(spark):
    key_lookup_df = create_local_df(
        spark,
        [(None, "none"), (0, "hot"), (5, "five"), (-1, "unused")],
        "key bigint, other string",
    )
    return (key_lookup_df, ["key"]), (
        create_local_df(spark, [("1", [1, 2])], "kind string, more array<int>"),
        ["kind"],
    )


def collect_with_hex_text(df):
    return df.withColumn("row", F.hex("row.text")).collect()


def test_non_broadcast_join_matches_broadcast_rows_and_order(spark, stored):
    expected = collect_with_hex_text(
        join_preserving_order(stored, *make_lookup_tables(spark))
    )
    with session_settings(spark, {BROADCAST_BYTES.setting: 0}):
        actual, shuffle_metrics = measure_shuffle(
            spark,
            lambda: collect_with_hex_text(
                join_preserving_order(stored, *make_lookup_tables(spark))
            ),
        )
    assert actual == expected and actual[0].__fields__ == [
        *stored.columns,
        "other",
        "more",
    ]
    assert {(row.key, row.other) for row in actual if row.other} == {
        (None, "none"),
        (0, "hot"),
        (5, "five"),
    }
    assert 0 < shuffle_metrics.n_bytes < 600 * 1600 / 10


def test_shuffled_input_is_materialized_before_join(spark, stored, large_scale_plans):
    shuffled_df = stored.repartition(3, "kind")
    assert (
        ensure_deterministic_order(stored) is stored
        and ensure_deterministic_order(shuffled_df) is not shuffled_df
    )
    actual = (
        join_preserving_order(shuffled_df, make_lookup_tables(spark)[1])
        .select("id", "more")
        .collect()
    )
    assert sorted(actual) == [(n, [1, 2] if n % 3 == 1 else None) for n in range(600)]


def test_empty_input_returns_no_rows(spark, stored, large_scale_plans):
    assert (
        collect_with_hex_text(
            join_preserving_order(stored.filter("id < 0"), *make_lookup_tables(spark))
        )
        == []
    )
