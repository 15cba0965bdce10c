"""Test that grid pruning never drops the nearest centroid and that codes match standard Lloyd iterations."""

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from graftwood.llm.grid_cells import CellCache
from graftwood.llm.jobs import embedding_codes
from graftwood.llm.sql_definitions import EMBEDDING_CODES
from graftwood.llm.vector_codes import (
    QuantizationSettings,
    decode_vectors,
    encode_vectors,
    train_codebooks,
)
from graftwood.operators.small_tables import create_local_df
from tests.llm import brute_force
from tests.llm.measures import run_duckdb_query
from tests.support import append_parquet_file, assert_same_rows

SMALL_QUANTIZATION = QuantizationSettings(n_parts=2, n_entries=5)
COMPONENTS = st.integers(-6, 6) | st.sampled_from([-(2**60), 2**31, 2**60])
POINTS = st.lists(st.tuples(COMPONENTS, COMPONENTS), min_size=1, max_size=30)


def embeddings(spark, rows):
    return create_local_df(spark, rows, "vec_id bigint, embedding array<double>")


def test_codes_match_reference_sql(spark, small):
    assert_same_rows(
        embedding_codes(spark, small),
        run_duckdb_query(EMBEDDING_CODES, small, "embeddings"),
    )


def test_null_labels_and_invalid_vectors_match_reference_sql(spark, tmp_path):
    rng = random.Random(2)
    rows = [
        (100 - n, [rng.randrange(-3, 3) / 256 for _ in range(32)], [None, 1, 2][n % 3])
        for n in range(90)
    ]
    rows += [
        (-n, [*[0.0] * 31, invalid_value], 1)
        for n, invalid_value in enumerate([None, math.nan, math.inf, -math.inf])
    ]
    append_parquet_file(tmp_path, "embeddings", [*rows, (-9, None, None)])
    assert_same_rows(
        embedding_codes(spark, str(tmp_path)),
        run_duckdb_query(EMBEDDING_CODES, tmp_path, "embeddings"),
    )


def test_empty_input_returns_no_codes(spark, empty):
    assert embedding_codes(spark, empty).collect() == []


@pytest.mark.parametrize("n_vectors", [1, 3, 200])
def test_codes_match_brute_force_with_ties_duplicates_and_large_components(
    spark, n_vectors
):
    rng = random.Random(n_vectors)
    values = [-0.0, -1e-30, 0.004, 0.008, -0.004, 0.5, 3e6]
    rows = sorted(
        (n // 3, rng.choices(values, [9] * 6 + [1], k=4)) for n in range(n_vectors)
    )
    rows += [(None, [0.25] * 4)] * 2
    embeddings_df = (
        embeddings(spark, rows[::-1])
        .withColumns({"Code": lit(1), "vector": lit("clash")})
        .repartition(3)
    )
    codebooks = train_codebooks(embeddings_df, SMALL_QUANTIZATION)
    codes, centroids = brute_force.product_quantize(
        [vector for _, vector in rows], 2, 5, 2
    )
    assert codebooks.entries.tolist() == centroids
    expected = [
        (vec_id, "clash", *code) for (vec_id, _), code in zip(rows, codes, strict=True)
    ]
    assert_same_rows(
        encode_vectors(embeddings_df, codebooks).select(
            "vec_id", "vector", "code", "error"
        ),
        expected,
    )


def test_dimension_mismatch_and_error_overflow_produce_nulls(spark):
    rows = [
        (1, [0.5, 1.0]),
        (2, [1.5, -1.0]),
        (3, []),
        (4, [1.0]),
        (5, [0.0] * 100_000),
        (6, None),
    ]
    codebooks = train_codebooks(embeddings(spark, rows), SMALL_QUANTIZATION)
    encoded_df = encode_vectors(
        embeddings(spark, [*rows, (7, [1e300, 1.0])]), codebooks
    )
    assert_same_rows(
        decode_vectors(encoded_df, codebooks).drop("embedding"),
        [
            (1, b"\0\0", 0, [0.5, 1.0]),
            (2, b"\1\1", 0, [1.5, -1.0]),
            *((vec_id, None, None, []) for vec_id in (3, 4, 5)),
            (7, b"\1\0", None, [1.5, 1.0]),
        ],
    )


def test_codes_are_null_when_vectors_cannot_be_split_into_subvectors(spark):
    embeddings_df = embeddings(spark, [(1, [1.0]), (2, [])])
    assert_same_rows(
        encode_vectors(
            embeddings_df, train_codebooks(embeddings_df, SMALL_QUANTIZATION)
        ).select("code"),
        [(None,)] * 2,
    )


@settings(deadline=None)
@given(
    POINTS,
    st.lists(POINTS, max_size=3),
    st.sampled_from([None, 1, 2, 5]),
    st.sampled_from([None, 1, 3]),
)
def test_finds_nearest_centroid_regardless_of_cell_size_and_collisions(
    codebook, batches, cell_size, n_slots
):
    cache = CellCache(np.array(codebook), cell_size, n_slots)
    for points in batches:
        indexes, distances = cache.nearest(np.array(points))
        assert list(zip(distances, indexes)) == [
            brute_force.find_nearest_centroid(point, codebook) for point in points
        ]


def test_cell_candidates_are_pruned_and_computed_once(monkeypatch):
    compute_candidates = CellCache._survey
    computed_cell_counts = []
    monkeypatch.setattr(
        CellCache,
        "_survey",
        lambda cache, cells: computed_cell_counts.append(len(cells))
        or compute_candidates(cache, cells),
    )
    points = np.random.default_rng(1).normal(0, 32, (5_000, 4)).astype(np.int64)
    assert len(CellCache(points[:64]).candidates(points)[0]) < len(points) * 64 / 6
    cache = CellCache(points[:64], side=16)
    corners = 16 * np.eye(4, dtype=np.int64)
    for offset in range(16):
        cache.nearest(np.concatenate([corners + offset] * 2))
    assert computed_cell_counts[1:] == [4]
