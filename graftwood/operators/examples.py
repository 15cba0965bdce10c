"""Filter, split and profile labeled examples: rows with ``features`` and ``label``."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    size,
    spark_partition_id,
    when,
)

from graftwood.functions.draws import portable_hash, uniform
from graftwood.functions.numbers import finite_or_null, is_finite_vector
from graftwood.operators.small_tables import create_index_df
from graftwood.settings import FLOWS_SHAPE, SEED, TRAIN_PERCENT, DatasetShape

TRAIN, WITHHELD, VALIDATION, TEST = SPLITS = ("train", "withheld", "validation", "test")

_SKETCHES_PER_MERGE = 1000


def has_valid_label(shape: DatasetShape = FLOWS_SHAPE) -> Column:
    return col("label").between(0, shape.classes - 1)


def filter_valid_examples(
    df: DataFrame, shape: DatasetShape = FLOWS_SHAPE
) -> DataFrame:
    """Keep rows usable for training and evaluation: those with a complete, finite feature vector and a valid label."""
    return df.filter(
        has_valid_label(shape) & is_finite_vector(col("features"), shape.width)
    )


def with_split(
    df: DataFrame,
    key_cols: Sequence[str],
    train_percent: float = TRAIN_PERCENT,
    validation_percent: float = 0,
    seed: int = SEED,
) -> DataFrame:
    """Add a random ``split`` column: train, validation or test. Rows with the same key get the same split."""
    return df.withColumn(
        "split",
        assign_split(random_percent(key_cols, seed), train_percent, validation_percent),
    )


def random_percent(
    key_cols: Sequence[str], seed: int = SEED, portable: bool = False
) -> Column:
    """Return a pseudorandom value in [0, 100). ``portable`` is slower, but reproducible in any tool with MD5."""
    if portable:
        return portable_hash(lit(seed), *map(col, key_cols)) % 10_000 / 100
    return uniform(seed, "split", *key_cols) * 100


def assign_split(
    draw: Column,
    train_percent: float,
    validation_percent: float = 0,
    labeled_percent: float = 100,
) -> Column:
    """Map a random draw in [0, 100) to a split. All but ``labeled_percent`` of the training portion is withheld."""
    return (
        when(draw < train_percent * (labeled_percent / 100), TRAIN)
        .when(draw < train_percent, WITHHELD)
        .when(draw < train_percent + validation_percent, VALIDATION)
        .otherwise(TEST)
    )


def side(df: DataFrame, split: str) -> DataFrame:
    return df.filter(col("split") == split)


def is_sampled(
    percent: float, salt: str, key_cols: Sequence[str], seed: int = SEED
) -> Column:
    """Return true for a random ``percent`` of rows. With the same salt, smaller samples are subsets of larger ones."""
    return uniform(seed, salt, *key_cols) < percent / 100


def profile_features(df: DataFrame, num_features: int = FLOWS_SHAPE.width) -> DataFrame:
    """Count invalid values and summarize finite values per feature, for vectors of length ``num_features``."""
    # Adding 0.0 normalizes -0.0 to 0.0.
    finite_value = finite_or_null(col("value")) + 0.0
    count_cols = ["n_null", "n_nonfinite", "n_finite"]
    profile = (
        _explode_features(df.filter(size("features") == num_features))
        .groupBy("feature")
        .agg(
            (count("*") - count("value")).alias("n_null"),
            (count("value") - count(finite_value)).alias("n_nonfinite"),
            count(finite_value).alias("n_finite"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            avg(finite_value).alias("mean_value"),
        )
    )
    return (
        create_index_df(df.sparkSession, num_features, "feature")
        .join(profile, "feature", "left")
        .fillna(0, count_cols)
        .withColumn(
            "is_constant", coalesce(col("min_value") == col("max_value"), lit(False))
        )
    )


def compute_bin_edges(
    examples: DataFrame, num_bins: int = 100, sketch_size: int = 8192
) -> DataFrame:
    """Compute the inner edges of ``num_bins`` equal-frequency bins per feature using KLL quantile sketches.

    At the default sketch size, the rank error is at most about 0.0004. Compaction is randomized, so edges can vary
    by that much between calls. Sketches are merged in two stages so that no single task receives one from every task.
    """
    quantiles = lit(np.arange(1, num_bins) / num_bins)
    return (
        _explode_features(
            examples.withColumn(
                "lane", floor(spark_partition_id() / _SKETCHES_PER_MERGE)
            ),
            "lane",
        )
        .groupBy("feature", "lane")
        .agg(kll_sketch_agg_double(col("value") + 0.0, sketch_size).alias("sketch"))
        .groupBy("feature")
        .agg(kll_merge_agg_double("sketch", sketch_size).alias("sketch"))
        .withColumn("edges", kll_sketch_get_quantile_double("sketch", quantiles))
        .withColumn("n", kll_sketch_get_n_double("sketch"))
        .select("feature", posexplode("edges").alias("index", "edge"), "n")
        .select("feature", (col("index") + 1).alias("edge_no"), "edge", "n")
    )


def _explode_features(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    return df.select(
        *passthrough_cols, posexplode("features").alias("feature", "value")
    )
