"""Repeatable random draws.

A draw is a hash of a seed and a row's identity. It does not depend on the order or partitioning of the
rows, so a task that runs again after an executor is lost draws exactly what it drew before.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    conv,
    lit,
    md5,
    shiftrightunsigned,
    substring,
    xxhash64,
)


def uniform(seed: int, purpose: str, *identity: Column | str) -> Column:
    """A number in [0, 1). Draws for different purposes are independent of each other."""
    return shiftrightunsigned(
        xxhash64(lit(f"{seed}:{purpose}"), *identity), 11
    ) / float(2**53)


def portable_hash(*parts: Column) -> Column:
    """The first eight hex digits of the MD5 of the parts joined by colons, which any tool can reproduce."""
    return conv(substring(md5(concat_ws(":", *parts)), 1, 8), 16, 10).cast("bigint")


def portable_hash_values(*parts: object) -> int:
    """:func:`portable_draw` for plain values."""
    text = ":".join(map(str, parts))
    return int(hashlib.md5(text.encode(), usedforsecurity=False).hexdigest()[:8], 16)
