"""Skew-aware lookup joins, for data where a single join key may account for most of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from graftwood.folders import checkpoint
from graftwood.functions.names import column_named, unused_column_name
from graftwood.limits import BROADCAST_BYTES, GROUP_ROWS

# Number of hash slots for join keys. Each slot uses the salt count of its most skewed key, so every skewed
# key is salted and the salt count table stays within 16 MB regardless of how many there are.
_KEY_SLOTS = 2**20


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join ``df`` to ``lookup_df``, which has at most a few rows per key.

    The lookup table is checkpointed and its size estimated. If it is small, it is broadcast to avoid a shuffle.
    Otherwise each skewed key is salted in proportion to its row count. ``how`` is ``inner``, ``left``,
    ``left_semi`` or ``left_anti``.
    """
    lookup_df = checkpoint(lookup_df)
    return join_materialized(df, lookup_df, on, how, is_broadcastable(lookup_df))


def is_broadcastable(lookup_df: DataFrame) -> bool:
    return estimate_size_bytes(lookup_df) <= BROADCAST_BYTES.of(lookup_df.sparkSession)


def join_materialized(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str, broadcast: bool
) -> DataFrame:
    """Join as in :func:`join_lookup`, for a lookup table that is already materialized and sized."""
    salt_col = unused_column_name("salt", df, lookup_df)
    if not broadcast:
        df, lookup_df = salt_heavy_keys(df, lookup_df, on, salt_col)
        on = [*on, salt_col]
    key_aliases = {key: unused_column_name(f"fact_{key}", df, lookup_df) for key in on}
    lookup_df = lookup_df.withColumnsRenamed(key_aliases)
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    joined = df.join(
        F.broadcast(lookup_df) if broadcast else lookup_df.hint("merge"),
        join_conditions,
        how,
    )
    return joined.drop(salt_col, *key_aliases.values())


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the size of ``df`` from its JSON encoding, which tends to overestimate but supports any column type."""
    return df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0


def salt_heavy_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_col: str,
    weight: Column | None = None,
    colocate_by: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add ``salt_col`` to spread each skewed key across tasks, replicating its lookup rows for every salt value.

    The salt is a hash of the row and its input partition ID. It therefore splits a key held in one partition,
    separates identical rows from different partitions, and is deterministic across task retries.

    If ``colocate_by`` is given, only that value is hashed, so rows with the same key and value go to the same task.
    ``weight`` is the number of rows each input row expands to in that task, and defaults to one.
    """
    key_hash = xxhash64(*[col(key).cast(df.schema[key].dataType) for key in on])
    slot_col, n_salts_col = (
        unused_column_name(hint, df, lookup_df) for hint in ("slot", "salts")
    )
    n_rows = count("*") if weight is None else F.sum(weight)
    salt_counts = checkpoint(
        df.groupBy(key_hash.alias("key_hash"))
        .agg(ceil(n_rows / GROUP_ROWS.of(df.sparkSession)).alias("needed"))
        .filter(col("needed") > 1)
        .groupBy(pmod("key_hash", lit(_KEY_SLOTS)).alias(slot_col))
        .agg(F.max("needed").alias(n_salts_col))
    )
    n_salts = coalesce(n_salts_col, lit(1))
    hashable = [
        column_named(name)
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    row_hash = (
        xxhash64(spark_partition_id(), *hashable)
        if colocate_by is None
        else xxhash64(colocate_by)
    )

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        joined = side_df.join(
            F.broadcast(salt_counts),
            pmod(key_hash, lit(_KEY_SLOTS)) == col(slot_col),
            "left",
        )
        return joined.withColumn(salt_col, salt).drop(slot_col, n_salts_col)

    return (
        add_salt(df, pmod(row_hash, n_salts)),
        add_salt(lookup_df, explode(sequence(lit(0), n_salts - 1))),
    )
