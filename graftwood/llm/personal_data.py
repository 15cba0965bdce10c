"""Detect personal data (PII) by bootstrapping from known identifiers to those recognizable only from context.

Seeds are the matches from :mod:`identifiers` plus any entities supplied by the caller. A mention's patterns are its
adjacent words, such as ``call me _``. Patterns and instances, the distinct strings in their slots, form a bipartite
graph. Confidence propagates alternately from known instances to patterns and from trusted patterns to new instances. An
accepted instance is tagged everywhere, so it is accepted only if enough of its mentions match trusted patterns.
"""

from __future__ import annotations

import re
import warnings
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    lit,
    lower,
    product,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from graftwood.folders import checkpoint
from graftwood.functions.names import column_named, unused_column_name
from graftwood.llm.arrays import distinct, merge_value_counts, value_counts
from graftwood.llm.batches import (
    Columns,
    add_columns,
    collect_in_chunks,
    map_batches,
    map_partitions,
    text_key,
    text_slices,
)
from graftwood.llm.identifiers import (
    IDENTIFIER,
    IDENTIFYING_CHARACTER,
    KINDS,
    find_candidate_spans,
    find_identifier_spans,
)
from graftwood.llm.in_place import join_preserving_order
from graftwood.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    to_utf8_bytes,
    hash_windows,
)
from graftwood.operators.lookups import join_lookup, is_broadcastable, join_materialized

_PATTERN_WIDTHS = (1, 2)
_TOKEN = re.compile(r"[^\W_]+|\S")
# Bloom filter size in 64-bit words (8 MB). The filter avoids counting most phrases that belong to no pattern.
_FILTER_WORDS = 2**20
# Each task pre-aggregates its phrase counts and flushes them early only if the buffer exceeds this size.
_MAX_BUFFERED_COUNTS = 2**19

_MENTIONS_SCHEMA = pa.schema(
    {
        "text_key": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "kind": pa.string(),
        "value": pa.string(),
        "patterns": pa.list_(pa.string()),
    }
)
_PHRASES_SCHEMA = pa.schema({"phrase": pa.int64()})
_PHRASE_COUNTS_SCHEMA = pa.schema(
    {"phrase": pa.int64(), "n": pa.int64(), "copies": pa.int64()}
)


@dataclass(frozen=True)
class Bootstrapping:
    """Thresholds for trusting patterns and accepting instances."""

    # Maximum iterations. None runs until no new instance is accepted. Stopping before convergence emits a warning.
    iterations: int | None = None
    # A pattern's support is its number of known instances. Its confidence is their summed confidence divided by its
    # total number of instances plus one.
    min_support: int = 3
    min_confidence: float = 0.4
    # Minimum of instances / (instances + other uses of the pattern's words). Excludes generic patterns like "of the _".
    min_selectivity: float = 0.2
    # Multiplier on the confidence an instance inherits from patterns, so that it decays with distance from the seeds.
    decay: float = 0.9
    # An instance's score is its confidence times the fraction of its mentions that match trusted patterns.
    min_score: float = 0.25

    def __post_init__(self):
        if self.iterations is not None and self.iterations < 1:
            raise ValueError("Bootstrapping needs at least one iteration")


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: Bootstrapping = Bootstrapping(),
    text: str = "text",
) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start`` and exclusive ``end``, in code points, of all personal data in a text.

    ``seeds`` may list additional known identifiers of any format in a ``value`` column. They are matched
    case-insensitively at word boundaries. Patterns discover ASCII tokens containing a digit, an ``@`` or an
    underscore, but not plain words or short numbers, because discovered values are tagged in all texts. Supplied
    seeds and discovered values both have the kind ``identifier``.

    Spans are sorted by start, then by ``KINDS`` order, and may overlap if their kinds differ or one is a supplied seed.
    They depend only on the text, so duplicate texts and rows get the same spans and count once when scoring a
    pattern. A null or empty text has no spans. Texts of any length are searched in full, in linear time, and there is
    no limit on the distance between a mention and its pattern's words.
    """
    mentions = checkpoint(_extract_mentions(docs, seeds, text))
    _, known_instances = _bootstrap(docs, mentions, seeds, settings, text)
    is_recognized = col("kind").isNotNull()
    discovered_mentions = join_lookup(
        mentions.filter(~is_recognized),
        known_instances.select("instance"),
        ["instance"],
        "left_semi",
    )
    kind = coalesce("kind", lit(IDENTIFIER))
    sortable_span = struct(
        "start",
        array_position(lit(list(KINDS)), kind).alias("rank"),
        "end",
        kind.alias("kind"),
    )
    key_col = unused_column_name("text_key", docs)
    spans_col = unused_column_name("found", docs)
    spans_by_text = (
        mentions.filter(is_recognized)
        .unionByName(discovered_mentions)
        .groupBy(col("text_key").alias(key_col))
        .agg(sort_array(collect_set(sortable_span)).alias(spans_col))
    )
    spans = transform(
        spans_col,
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    docs_with_spans = join_preserving_order(
        docs.withColumn(key_col, text_key(text)), (spans_by_text, [key_col])
    )
    return docs_with_spans.withColumn("spans", coalesce(spans, array())).drop(
        key_col, spans_col
    )


def learn_patterns(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: Bootstrapping = Bootstrapping(),
    text: str = "text",
) -> DataFrame:
    """Return each ``pattern`` trusted by :func:`find_personal_data`, with its ``support`` and ``confidence``."""
    return _bootstrap(
        docs, checkpoint(_extract_mentions(docs, seeds, text)), seeds, settings, text
    )[0]


def redact_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: Bootstrapping = Bootstrapping(),
    text: str = "text",
) -> DataFrame:
    """Replace each span from :func:`find_personal_data` with its kind, e.g. ``[EMAIL]``, merging overlapping spans.

    All rows and columns are preserved. Texts without spans, including nulls, are unchanged.
    """
    wrapped_docs = docs.select(
        struct(*map(column_named, docs.columns)).alias("row"), col(text).alias("text")
    )
    docs_with_spans = find_personal_data(wrapped_docs, seeds, settings)
    text_to_redact = when(size("spans") > 0, col("text"))
    redacted_docs = add_columns(
        docs_with_spans,
        _redact,
        pa.schema({"redacted": pa.string()}),
        text_to_redact,
        "spans",
    )
    return redacted_docs.select(
        col("row").withField(text, coalesce("redacted", "text")).alias("row")
    ).select("row.*")


def _hash_instance(value_col: str) -> Column:
    """Hash the lowercased value so that the graph on shared storage contains no plaintext identifiers."""
    return xxhash64(lower(value_col)).alias("instance")


def _extract_mentions(docs: DataFrame, seeds: DataFrame | None, text: str) -> DataFrame:
    texts = docs.select(text_key(text).alias("text_key"), col(text).alias("text"))
    mentions = map_batches(texts, _find_mentions, _MENTIONS_SCHEMA)
    if seeds is not None:
        for seed_chunk in collect_in_chunks(
            seeds.select(col("value").cast("string")).dropna().distinct()
        ):
            mentions = mentions.union(
                map_partitions(
                    texts, partial(_find_seeds, seed_chunk), _MENTIONS_SCHEMA
                )
            )
    return mentions.select("*", _hash_instance("value")).drop("value")


def _find_mentions(batch: pa.RecordBatch) -> Iterator[Columns]:
    def find_spans(text: str) -> list[tuple]:
        recognized_spans = find_identifier_spans(text)
        return [
            *recognized_spans,
            *((*span, None) for span in find_candidate_spans(text, recognized_spans)),
        ]

    may_contain_identifier = pc.match_substring_regex(
        batch["text"].cast(pa.large_binary()), IDENTIFYING_CHARACTER
    )
    return _build_mention_rows(batch.filter(may_contain_identifier), find_spans)


def _find_seeds(
    seeds: pa.Table, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    seed_values = set()
    lengths_by_first_token = defaultdict(set)
    for value in seeds["value"].to_pylist():
        if tokens := _TOKEN.findall(value):
            seed_values.add(value.strip().casefold())
            lengths_by_first_token[tokens[0].casefold()].add(len(tokens))

    def find_spans(text: str) -> Iterator[tuple]:
        tokens = list(_TOKEN.finditer(text))
        for i, first_token in enumerate(tokens):
            for n_tokens in lengths_by_first_token.get(first_token[0].casefold(), ()):
                if i + n_tokens <= len(tokens):
                    start = first_token.start()
                    end = tokens[i + n_tokens - 1].end()
                    if text[start:end].casefold() in seed_values:
                        yield start, end, IDENTIFIER

    for batch in batches:
        yield from _build_mention_rows(batch, find_spans)


def _build_mention_rows(
    batch: pa.RecordBatch, find_spans: Callable[[str], Iterable[tuple]]
) -> Iterator[Columns]:
    """Build a ``_MENTIONS_SCHEMA`` row for each (start, end, kind) that ``find_spans`` returns for a text."""
    for chunk in text_slices(batch["text"]):
        rows = []
        for key, raw in zip(
            batch["text_key"][chunk].to_pylist(),
            to_utf8_bytes(batch["text"][chunk]),
            strict=True,
        ):
            if spans := list(find_spans(text := raw.decode(errors="replace"))):
                boundaries = _WordBoundaries(raw.lower().decode(errors="replace"))
                rows += [
                    (key, *span, kind, text[slice(*span)], boundaries.patterns(*span))
                    for *span, kind in spans
                ]
        if rows:
            yield dict(zip(_MENTIONS_SCHEMA.names, zip(*rows), strict=True))


class _WordBoundaries:
    """Start and end offsets of the words in a text."""

    def __init__(self, text: str):
        code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
        is_word_char = np.frombuffer(ALPHANUMERIC, bool)[
            np.minimum(code_points, 255).astype(np.uint8)
        ]
        boundaries = memoryview(np.flatnonzero(is_word_char[1:] != is_word_char[:-1]))
        self._text = text
        self._starts = boundaries[0::2]
        self._ends = boundaries[1::2]

    def patterns(self, start: int, end: int) -> list[str]:
        """Return the whole-word patterns before and after a span, skipping any side where the span splits a word."""
        n_before = bisect_right(self._ends, start)
        first_after = bisect_left(self._starts, end)
        max_width = max(_PATTERN_WIDTHS)
        before = (
            self._words(n_before - max_width, n_before)
            if bisect_left(self._starts, start) == n_before
            else []
        )
        after = (
            self._words(first_after, first_after + max_width)
            if bisect_right(self._ends, end) == first_after
            else []
        )
        return [
            " ".join([*before[-width:], "_"])
            for width in _PATTERN_WIDTHS
            if width <= len(before)
        ] + [
            " ".join(["_", *after[:width]])
            for width in _PATTERN_WIDTHS
            if width <= len(after)
        ]

    def _words(self, first: int, stop: int) -> list[str]:
        word_slice = slice(max(first, 0), stop)
        return [
            self._text[start:end]
            for start, end in zip(self._starts[word_slice], self._ends[word_slice])
        ]


def _bootstrap(
    docs: DataFrame,
    mentions: DataFrame,
    seeds: DataFrame | None,
    settings: Bootstrapping,
    text: str,
) -> tuple[DataFrame, DataFrame]:
    """Propagate confidence from the seeds, and return the trusted patterns and known instances.

    An instance's confidence is fixed once it is accepted, so the loop has converged when an iteration accepts none.
    """
    distinct_mentions = mentions.select(
        "text_key", "start", "patterns", "instance"
    ).distinct()
    contexts = checkpoint(
        distinct_mentions.groupBy("instance", "patterns").agg(
            F.count("*").alias("n_mentions")
        )
    )
    graph = checkpoint(_build_selective_graph(docs, contexts, settings, text))
    seed_instances = mentions.filter(col("kind").isNotNull()).select("instance")
    if seeds is not None:
        seed_instances = seed_instances.union(
            seeds.filter(col("value").isNotNull()).select(_hash_instance("value"))
        )
    known_instances = checkpoint(
        seed_instances.distinct().withColumn("confidence", lit(1.0))
    )
    confidence = col("confidence")
    for iteration in count(1):
        trusted_patterns = checkpoint(
            join_lookup(graph, known_instances, ["instance"])
            .groupBy("pattern")
            .agg(
                F.count("*").alias("support"),
                (F.sum(confidence) / (F.max("n_instances") + 1)).alias("confidence"),
            )
            .filter(
                (col("support") >= settings.min_support)
                & (F.round(confidence, 9) >= settings.min_confidence)
            )
        )
        candidates = _score_instances(
            graph, contexts, trusted_patterns, settings.decay
        ).join(known_instances, "instance", "left_anti")
        new_instances = checkpoint(
            candidates.filter(F.round("score", 9) >= settings.min_score).select(
                "instance", confidence
            )
        )
        if new_instances.isEmpty():
            break
        known_instances = known_instances.union(new_instances)
        if iteration == settings.iterations:
            warnings.warn(
                f"Bootstrapping was stopped at iteration {iteration}, which still found identifiers"
            )
            break
    return trusted_patterns, known_instances


def _score_instances(
    graph: DataFrame, contexts: DataFrame, trusted_patterns: DataFrame, decay: float
) -> DataFrame:
    """Return each ``instance`` of a trusted pattern, with its propagated ``confidence`` and its ``score``."""
    can_broadcast = is_broadcastable(trusted_patterns)
    confidences = (
        join_materialized(graph, trusted_patterns, ["pattern"], "inner", can_broadcast)
        .groupBy("instance")
        .agg((decay * (1 - product(1 - col("confidence")))).alias("confidence"))
    )
    trusted_counts = (
        join_materialized(
            contexts.withColumn("pattern", explode("patterns")),
            trusted_patterns,
            ["pattern"],
            "left_semi",
            can_broadcast,
        )
        .drop("pattern")
        .distinct()
        .groupBy("instance")
        .agg(F.sum("n_mentions").alias("n_trusted"))
    )
    mention_counts = contexts.groupBy("instance").agg(
        F.sum("n_mentions").alias("n_mentions")
    )
    score = col("confidence") * col("n_trusted") / col("n_mentions")
    return (
        confidences.join(trusted_counts, "instance")
        .join(mention_counts, "instance")
        .withColumn("score", score)
    )


def _build_selective_graph(
    docs: DataFrame, contexts: DataFrame, settings: Bootstrapping, text: str
) -> DataFrame:
    """Return (``pattern``, ``instance``, ``n_instances``) edges for patterns with enough instances and selectivity."""
    n_instances = col("n_instances")
    n_mentions = F.sum("n_mentions").alias("n_mentions")
    edges = (
        contexts.withColumn("pattern", explode("patterns"))
        .groupBy("pattern", "instance")
        .agg(n_mentions)
    )
    patterns = edges.groupBy("pattern").agg(
        F.count("*").alias("n_instances"), n_mentions
    )
    patterns = patterns.filter(n_instances >= settings.min_support)
    patterns = checkpoint(
        add_columns(patterns, _hash_phrases, _PHRASES_SCHEMA, "pattern")
    )
    n_other_uses = greatest(col("n") - col("n_mentions"), lit(0))
    selective_patterns = (
        patterns.join(_count_phrases(docs, patterns, text), "phrase", "left")
        .filter(n_instances >= settings.min_selectivity * (n_instances + n_other_uses))
        .select("pattern", n_instances)
    )
    return join_lookup(edges.drop("n_mentions"), selective_patterns, ["pattern"])


def _hash_phrases(patterns: pa.Array) -> Columns:
    words = TokenizedTexts(to_utf8_bytes(patterns), ALPHANUMERIC)
    word_hashes = words.hashes()
    phrase_hashes = np.zeros(len(patterns), np.uint64)
    for width in _PATTERN_WIDTHS:
        indices = np.flatnonzero(words.counts == width)
        phrase_hashes[indices] = hash_windows(word_hashes, width)[
            words.offsets[indices]
        ]
    return {"phrase": phrase_hashes.view(np.int64)}


def _count_phrases(docs: DataFrame, target_phrases: DataFrame, text: str) -> DataFrame:
    """Count occurrences of each target ``phrase`` in the distinct texts. May include Bloom filter false positives.

    Phrases are counted map-side. To deduplicate, counts from texts with the same number of copies are summed and then
    divided by that number.
    """
    filter_words = (
        target_phrases.groupBy(
            shiftright("phrase", 6).bitwiseAND(_FILTER_WORDS - 1).alias("word")
        )
        .agg(expr("bit_or(shiftleft(1L, int(phrase & 63)))").alias("bits"))
        .toArrow()
    )
    word_indices = np.asarray(filter_words["word"])
    bits = np.asarray(filter_words["bits"])

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        phrase_filter = np.zeros(_FILTER_WORDS, np.int64)
        buffer = {}
        phrase_filter[word_indices] = bits

        def flush() -> Iterator[Columns]:
            while buffer:
                n_copies, (phrases, n) = buffer.popitem()
                yield {"phrase": phrases, "n": n, "copies": np.full(len(n), n_copies)}

        for batch in batches:
            copies = np.asarray(batch["copies"].fill_null(1))
            for n_copies in distinct(copies):
                counts = _count_phrases_in_batch(
                    batch["text"].filter(copies == n_copies), phrase_filter
                )
                buffer[n_copies] = (
                    merge_value_counts([buffer[n_copies], counts])
                    if n_copies in buffer
                    else counts
                )
            if (
                sum(len(phrases) for phrases, _ in buffer.values())
                > _MAX_BUFFERED_COUNTS
            ):
                yield from flush()
        yield from flush()

    texts = docs.select(text_key(text).alias("text_key"), col(text).alias("text"))
    duplicates = (
        texts.groupBy("text_key").agg(F.count("*").alias("copies")).filter("copies > 1")
    )
    return (
        map_partitions(
            join_preserving_order(texts, (duplicates, ["text_key"])).drop("text_key"),
            count_partition,
            _PHRASE_COUNTS_SCHEMA,
        )
        .groupBy("phrase", "copies")
        .agg(expr("sum(n) div copies").alias("n"))
        .groupBy("phrase")
        .agg(F.sum("n").alias("n"))
    )


def _count_phrases_in_batch(
    texts: pa.Array, phrase_filter: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    partial_counts = []
    for chunk in text_slices(texts):
        words = TokenizedTexts(to_utf8_bytes(texts[chunk]), ALPHANUMERIC, fold=True)
        word_hashes = words.hashes()
        for width in _PATTERN_WIDTHS:
            phrase_hashes = words.windows(width, word_hashes)[1].view(np.int64)
            in_filter = (
                phrase_filter[(phrase_hashes >> 6) & (_FILTER_WORDS - 1)]
                >> (phrase_hashes & 63)
                & 1
            )
            partial_counts.append(value_counts(phrase_hashes[in_filter == 1]))
    return merge_value_counts(partial_counts)


def _redact(texts: pa.Array, spans: pa.Array) -> Columns:
    redacted = []
    for raw, text_spans in zip(to_utf8_bytes(texts), spans.to_pylist(), strict=True):
        text = raw.decode(errors="replace")
        segments = []
        cursor = 0
        for span in text_spans:
            if span["start"] >= cursor:
                segments += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
            cursor = max(cursor, span["end"])
        redacted.append("".join([*segments, text[cursor:]]) if text_spans else None)
    return {"redacted": redacted}
