"""Strict parsing and validation of finite, decimal and integer values."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    coalesce,
    col,
    get,
    lit,
    regexp_extract_all,
    rint,
    size,
    try_divide,
    when,
)

# ASCII digits with optional sign, fraction and exponent. Possessive quantifiers prevent backtracking.
DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities. Uses plain comparisons to allow Parquet predicate pushdown."""
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    return when(is_finite(value), value)


def is_finite_vector(vector: Column, width: int) -> Column:
    """Check that an array has exactly ``width`` elements, none of them null, NaN or infinite. Never returns null.

    NaN sorts above infinity, and ``array_contains`` returns null if the array has a null and no match. Unlike
    ``forall``, both ``array_max`` and ``array_contains`` support whole-stage code generation.
    """
    all_finite = (array_max(vector) < math.inf) & ~array_contains(vector, -math.inf)
    return coalesce((size(vector) == width) & all_finite, lit(False))


def parse_decimal(text: Column) -> Column:
    """Parse ``text`` as a finite decimal number, allowing surrounding spaces; return null if invalid."""
    return finite_or_null(decimal_value(text))


def is_integer_in_range(value: Column, low: float, high: float) -> Column:
    return value.between(low, high) & (rint(value) == value)


def parse_whole(text: Column, low: int = -(2**31), high: int = 2**31 - 1) -> Column:
    """Parse ``text`` as an int from ``low`` to ``high``, accepting forms like ``1e+02``; return null if invalid."""
    value = decimal_value(text)
    return when(is_integer_in_range(value, low, high), value.cast("int"))


def decimal_value(text: Column) -> Column:
    """Parse a decimal string to the nearest double; return infinity on overflow and null for invalid text.

    A plain cast would also accept ``NaN``, ``Infinity``, ``1d`` and hexadecimal floats.
    """
    return get(
        regexp_extract_all(text, lit(rf"\A *+({DECIMAL_PATTERN}) *+\z")), 0
    ).try_cast("double")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or null when ``denominator`` is 0."""
    return try_divide(numerator, denominator)


def sum_if(condition: Column, value_col: str = "n") -> Column:
    """Sum ``value_col`` over the rows that match ``condition``; return 0 if none match."""
    return coalesce(F.sum(when(condition, col(value_col))), lit(0))
