"""Quality rules based on line frequency: strip each host's boilerplate and reject documents with too little left."""

from __future__ import annotations

import string
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count_distinct, explode, least, lit

from graftwood.folders import checkpoint
from graftwood.functions.names import unused_column_name
from graftwood.limits import Limit
from graftwood.llm.batches import (
    Columns,
    add_columns,
    map_batches,
    text_key,
    text_slices,
)
from graftwood.llm.in_place import join_preserving_order
from graftwood.llm.text_statistics import COUNTS, TextStatistics
from graftwood.llm.words import to_utf8_bytes
from graftwood.operators.lookups import join_lookup, is_broadcastable

# Maximum number of a host's frequent lines to attach to each of its documents. Above this, a line-level join is used.
HOST_LINES = Limit("spark.graftwood.llm.hostLines", 1_000)

_NORMALIZATION_TABLE = bytes.maketrans(string.digits.encode(), b"0" * 10).lower()
_IGNORED_BYTES = (string.punctuation + string.whitespace.replace("\n", "")).encode()
# Sentinel added to every document's line hashes, so that its count equals the host's document count.
_ANY_LINE = -1

_LINES_SCHEMA = pa.schema(
    {"host": pa.string(), "document": pa.int64(), "lines": pa.list_(pa.int64())}
)
_QUALITY_RESULTS_SCHEMA = pa.schema(
    [
        *COUNTS,
        ("base_failed", pa.bool_()),
        ("n_removed_lines", pa.int64()),
        ("n_kept_words", pa.int64()),
        ("depleted", pa.bool_()),
        ("kept", pa.bool_()),
        ("clean_text", pa.string()),
    ]
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for removing boilerplate lines and rejecting documents."""

    # A line is removed if its document frequency within a host exceeds both this count and this fraction.
    line_documents: int = 10
    line_share: float = 0.005
    # A document is depleted if line removal leaves fewer words than this count, or than this fraction of its words.
    kept_words: int = 15
    kept_share: float = 0.25
    # Minimum word count and maximum percentage of words in repeated n-grams, regardless of line removal.
    words: int = 20
    repeated_percent: int = 30
    # A line is always removed if its document frequency within a host exceeds this count, regardless of host size.
    line_ceiling: int = 100
    # Texts are near-duplicates if their longest lines, enough to cover this fraction of each text, are identical.
    version_share: float = 0.95


def apply_quality_rules(
    docs: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
    text: str = "text",
    host: str = "source",
) -> DataFrame:
    """Add ``clean_text``, the text with its host's frequent lines removed, and the ``kept`` flag.

    A document is kept unless it is ``depleted`` (too little remains after line removal) or ``base_failed`` (the
    original is too short or too repetitive). Also adds ``n_removed_lines``, ``n_kept_words`` and the counts from
    :class:`TextStatistics`. A null or empty text has no words and is rejected; its ``clean_text`` is empty. A count
    equal to a threshold passes. Texts are never truncated, and task memory is proportional to text length.

    Exact duplicates count as one document, as do near-duplicates that differ only in a short line, such as a byline or
    a date. Versions with larger differences are counted separately. If a host has more of those than the thresholds
    allow, their shared lines are treated as boilerplate, and all of them may be marked as depleted.
    """
    frequent_lines = checkpoint(
        find_frequent_lines(docs, limits, text, host).select("host", "line_hash")
    )
    join_keys = {"host": col(host).cast("string")}
    hosts_over_limit = (
        frequent_lines.groupBy("host")
        .count()
        .filter(col("count") > HOST_LINES.of(docs.sparkSession))
    )
    # If the per-host lists are short and broadcastable, attach the full list to each of the host's documents.
    # Otherwise attach only the lines that each document contains.
    if not (is_broadcastable(frequent_lines) and hosts_over_limit.isEmpty()):
        join_keys["text_key"] = text_key(text)
        texts = docs.select(
            *(key.alias(name) for name, key in join_keys.items()),
            col(text).alias("text"),
        )
        frequent_lines = join_lookup(
            _explode_line_hashes(texts),
            frequent_lines,
            ["host", "line_hash"],
            "left_semi",
        )
    key_aliases = {name: unused_column_name(name, docs) for name in join_keys}
    lines_col = unused_column_name("lines", docs)
    lines_by_key = (
        frequent_lines.groupBy(*join_keys)
        .agg(collect_set("line_hash"))
        .toDF(*key_aliases.values(), lines_col)
    )
    keyed_docs = docs.withColumns(
        {key_aliases[name]: key for name, key in join_keys.items()}
    )
    docs_with_lines = join_preserving_order(
        keyed_docs, (lines_by_key, list(key_aliases.values()))
    )
    evaluated_docs = add_columns(
        docs_with_lines,
        lambda *arrays: _evaluate_quality(*arrays, limits),
        _QUALITY_RESULTS_SCHEMA,
        text,
        lines_col,
    )
    return evaluated_docs.drop(*key_aliases.values(), lines_col)


def find_frequent_lines(
    docs: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
    text: str = "text",
    host: str = "source",
) -> DataFrame:
    """Return the ``host``, ``line_hash`` and ``n_documents`` of each line that exceeds the frequency thresholds.

    Line comparison ignores ASCII case, punctuation, whitespace and digit values; a line that is empty after
    normalization is never frequent. Exact and near-duplicate documents count once, so they are left to deduplication.
    Documents without a host are grouped as one host.
    """
    texts = docs.select(col(host).cast("string").alias("host"), col(text).alias("text"))
    hashed_docs = map_batches(
        texts, partial(_hash_documents, limits.version_share), _LINES_SCHEMA
    )
    line_counts = (
        hashed_docs.select("host", "document", explode("lines").alias("line_hash"))
        .groupBy("host", "line_hash")
        .agg(count_distinct("document").alias("n_documents"))
        .filter(col("n_documents") > min(limits.line_documents, limits.line_ceiling))
    )
    line_counts = checkpoint(line_counts)
    is_total = col("line_hash") == _ANY_LINE
    host_totals = line_counts.filter(is_total).select(
        "host", col("n_documents").alias("host_documents")
    )
    return (
        join_lookup(line_counts.filter(~is_total), host_totals, ["host"])
        .filter(
            col("n_documents")
            > least(limits.line_share * col("host_documents"), lit(limits.line_ceiling))
        )
        .drop("host_documents")
    )


def _explode_line_hashes(docs: DataFrame) -> DataFrame:
    """Return one row per distinct ``line_hash`` in each ``text``, preserving the other columns."""

    def hash_lines(text_array: pa.Array) -> Columns:
        return {
            "line_hash": [
                list(set(_line_hashes(text)) - {None})
                for text in to_utf8_bytes(text_array)
            ]
        }

    hashed_docs = add_columns(
        docs, hash_lines, pa.schema({"line_hash": pa.list_(pa.int64())}), "text"
    )
    return hashed_docs.drop("text").withColumn("line_hash", explode("line_hash"))


def _line_hashes(text: bytes) -> list[int | None]:
    lines = text.translate(_NORMALIZATION_TABLE, _IGNORED_BYTES).split(b"\n")
    return [xxhash.xxh3_64_intdigest(line) >> 1 if line else None for line in lines]


def _document_hash(text: bytes, share: float) -> int:
    """Hash the longest lines that cover the fraction ``share`` of a text, breaking length ties lexicographically."""
    lines = sorted(sorted(text.split(b"\n")), key=len, reverse=True)
    cumulative_lengths = list(accumulate(map(len, lines)))
    return (
        xxhash.xxh3_64_intdigest(
            b"\n".join(
                lines[
                    : bisect_left(cumulative_lengths, share * cumulative_lengths[-1])
                    + 1
                ]
            )
        )
        >> 1
    )


def _hash_documents(share: float, batch: pa.RecordBatch) -> Iterator[Columns]:
    for chunk in text_slices(batch["text"]):
        texts = to_utf8_bytes(batch["text"][chunk])
        yield {
            "host": batch["host"][chunk],
            "document": [_document_hash(text, share) for text in texts],
            "lines": [
                [_ANY_LINE, *(set(_line_hashes(text)) - {None})] for text in texts
            ],
        }


def _evaluate_quality(
    text_array: pa.Array, frequent: pa.Array, limits: QualityThresholds
) -> Columns:
    texts = to_utf8_bytes(text_array)
    counts = TextStatistics(texts).counts()
    n_words = counts["n_words"]
    clean_texts, removed_lines = zip(
        *map(_strip_lines, texts, frequent.to_numpy(zero_copy_only=False))
    )
    n_kept_words = n_words - [
        sum(len(line.split()) for line in lines) for lines in removed_lines
    ]
    base_failed = (n_words < limits.words) | (
        100 * counts["n_repeat_words"] > limits.repeated_percent * n_words
    )
    depleted = (n_kept_words < n_words) & (
        n_kept_words < np.maximum(limits.kept_words, limits.kept_share * n_words)
    )
    return counts | {
        "base_failed": base_failed,
        "n_removed_lines": [len(lines) for lines in removed_lines],
        "n_kept_words": n_kept_words,
        "depleted": depleted,
        "kept": ~base_failed & ~depleted,
        "clean_text": [text.decode(errors="replace") for text in clean_texts],
    }


def _strip_lines(text: bytes, frequent: np.ndarray | None) -> tuple[bytes, list[bytes]]:
    """Remove the frequent lines, and return the cleaned text and the removed lines."""
    if frequent is None:
        return text, []
    frequent_hashes = set(frequent.tolist())
    kept_lines = []
    removed_lines = []
    for line, line_hash in zip(text.split(b"\n"), _line_hashes(text), strict=True):
        (removed_lines if line_hash in frequent_hashes else kept_lines).append(line)
    return b"\n".join(kept_lines), removed_lines
