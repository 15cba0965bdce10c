"""Naming and ordering of a run's stages: forests first, then the selection, then generations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, substring, when

# Stage names as they appear in reports and results sheets, and their short labels in charts.
FOREST_PREFIX = "RANDOM FOREST "
FOREST_LABEL = "RF"
SELECTION = "BEST TREES SELECTION MODEL"
SELECTION_LABEL = "BTSM"
GENERATION_PREFIX = "GENERATION-"
GENERATION_LABEL = "G"

_DIGITS = 6
_SELECTION_RANK = 10**_DIGITS


def forest_stage(forest_no: int) -> str:
    return f"{FOREST_PREFIX}{forest_no}"


def generation_stage(generation: int) -> str:
    """Return the stage name of a generation. Generation 0 is the selection stage."""
    return f"{GENERATION_PREFIX}{generation}" if generation else SELECTION


def _parse_number_after_prefix(prefix: str, stage: Column, max_digits: int) -> Column:
    is_numbered = stage.rlike(rf"\A{prefix}[1-9][0-9]{{0,{max_digits - 1}}}\z")
    number = substring(stage, len(prefix) + 1, max_digits)
    return when(is_numbered, number.try_cast("int" if max_digits < 10 else "bigint"))


def forest_number(stage: Column, max_digits: int = _DIGITS) -> Column:
    """Parse the number of a forest stage; return null for any other text, including numbers with leading zeros."""
    return _parse_number_after_prefix(FOREST_PREFIX, stage, max_digits)


def generation_number(stage: Column, max_digits: int = _DIGITS) -> Column:
    """Parse the number of a generation stage; return 0 for the selection stage and null for any other text."""
    return when(stage == SELECTION, 0).otherwise(
        _parse_number_after_prefix(GENERATION_PREFIX, stage, max_digits)
    )


def stage_rank(stage: Column) -> Column:
    """Return a unique integer sort key for a stage, or null for an unknown stage."""
    return coalesce(generation_number(stage) + _SELECTION_RANK, forest_number(stage))


def generation_rank(generation: int) -> int:
    return _SELECTION_RANK + generation


def rank_kind(rank: Column) -> Column:
    return (
        when(rank < _SELECTION_RANK, "forest")
        .when(rank == _SELECTION_RANK, "selection")
        .when(rank > _SELECTION_RANK, "generation")
    )


def rank_number(rank: Column) -> Column:
    """Return the forest or generation number encoded in a rank, or 0 for the selection stage."""
    return rank % _SELECTION_RANK


def rank_label(rank: Column) -> Column:
    """Return the short label of a stage, such as ``RF3``, ``BTSM`` or ``G15``."""
    number = rank_number(rank).cast("string")
    return (
        when(rank < _SELECTION_RANK, concat(lit(FOREST_LABEL), number))
        .when(rank == _SELECTION_RANK, SELECTION_LABEL)
        .when(rank > _SELECTION_RANK, concat(lit(GENERATION_LABEL), number))
    )
