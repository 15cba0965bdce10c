"""Detect benchmark contamination in training documents by searching corpus suffix arrays for the items' suffixes.

Each input partition is split into shards of whole documents, so the search never shuffles the corpus. A benchmark too
large to broadcast is processed in chunks. Each additional chunk rescans the texts and checkpoints only its matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    greatest,
    lit,
    size,
    sort_array,
    struct,
)

from graftwood.folders import checkpoint
from graftwood.functions.names import column_named, unused_column_name
from graftwood.llm.arrays import is_run_start, concat_ranges, slice_by_weight, sums
from graftwood.llm.batches import (
    Columns,
    add_columns,
    collect_in_chunks,
    to_list_array,
    text_key,
    text_slices,
)
from graftwood.llm.in_place import join_preserving_order
from graftwood.llm.suffix_array import SuffixArray
from graftwood.llm.suffix_automaton import SuffixAutomaton
from graftwood.llm.words import ALPHANUMERIC, TokenizedTexts, to_utf8_bytes

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5
_SHARD_BYTES = 2 * 2**20
_OCCURRENCE_BATCH_SIZE = 2**19


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    threshold_pct: int = CONTAMINATED_PERCENT,
    text_col: str = "text",
) -> DataFrame:
    """Add each document's verbatim ``matches`` against ``benchmark_df``, which has ``item_id`` and ``text`` columns.

    Words are runs of digits, letters and non-ASCII characters, compared ignoring ASCII case. A match spans at least
    ``window`` words, or an entire shorter item, and is not contained in a longer match with that item. Each match has
    a ``start`` in the document, an ``item_start`` (the first occurrence if the item repeats it), a ``length`` and an
    ``item_id``. Both starts are 0-based word offsets.

    Also adds ``n_words``, ``n_hit`` (words covered by any match), ``longest_match``, the distinct ``items``, and
    ``contaminated``, true if at least one word and ``threshold_pct`` percent of all words are covered. Documents and
    items with null text or no words never match. Duplicate items count once. Items with a null ID count toward
    ``n_hit`` but are omitted from ``items``. A text is never split across suffix arrays, so memory use is
    proportional to its length.
    """
    chunks = collect_in_chunks(benchmark_df.select("item_id", "text").distinct())
    n_hit = col("n_hit")
    return (
        _search_parts(docs_df, chunks, window, text_col)
        .withColumn("matches", sort_array("matches"))
        .withColumns(
            {
                "n_hit": _count_covered_words(col("matches")),
                "longest_match": coalesce(array_max("matches.length"), lit(0)),
                "items": sort_array(array_distinct(array_compact("matches.item_id"))),
            }
        )
        .withColumn(
            "contaminated",
            (n_hit > 0) & (100 * n_hit >= threshold_pct * col("n_words")),
        )
    )


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    threshold_pct: int = CONTAMINATED_PERCENT,
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated and return the rest unchanged."""
    nested_df = docs_df.select(
        struct(*map(column_named, docs_df.columns)).alias("row"),
        col(text_col).alias("text"),
    )
    return (
        find_contamination(nested_df, benchmark_df, window, threshold_pct)
        .filter(~col("contaminated"))
        .select("row.*")
    )


def _search_parts(
    docs_df: DataFrame, chunks: Iterator[pa.Table], window: int, text_col: str
) -> DataFrame:
    """Add ``n_words`` and the combined ``matches`` from all benchmark chunks."""

    def search_chunk(df: DataFrame, chunk: pa.Table, input_col: str) -> DataFrame:
        index = _BenchmarkSuffixIndex(chunk, window)
        shard_slicer = partial(text_slices, slice_bytes=max(_SHARD_BYTES, chunk.nbytes))
        return add_columns(
            df, index.find_in, index.schema, input_col, slicer=shard_slicer
        )

    join_key = unused_column_name("text_key", docs_df)
    extra_col = unused_column_name("further", docs_df)
    first_chunk = next(chunks)
    texts_df = docs_df.select(
        text_key(text_col).alias(join_key), col(text_col).alias("text")
    )
    match_dfs = [
        checkpoint(
            search_chunk(texts_df, chunk, "text")
            .filter(size("matches") > 0)
            .select(join_key, "matches")
            .distinct()
        )
        for chunk in chunks
    ]
    if not match_dfs:
        return search_chunk(docs_df, first_chunk, text_col)
    extra_matches_df = (
        reduce(DataFrame.union, match_dfs)
        .groupBy(join_key)
        .agg(flatten(collect_list("matches")).alias(extra_col))
    )
    joined_df = join_preserving_order(
        docs_df.withColumn(join_key, text_key(text_col)), (extra_matches_df, [join_key])
    )
    matches = concat("matches", coalesce(extra_col, array()))
    return (
        search_chunk(joined_df, first_chunk, text_col)
        .withColumn("matches", matches)
        .drop(join_key, extra_col)
    )


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. Matches must be sorted by start."""

    def make_state(n_covered: Column, max_end: Column) -> Column:
        return struct(
            n_covered.cast("bigint").alias("words"),
            max_end.cast("bigint").alias("reach"),
        )

    def merge_match(acc: Column, match: Column) -> Column:
        max_end = greatest(acc["reach"], match["start"] + match["length"])
        return make_state(
            acc["words"] + max_end - greatest(acc["reach"], match["start"]), max_end
        )

    return aggregate(matches, make_state(lit(0), lit(0)), merge_match)["words"]


class _BenchmarkSuffixIndex:
    """Index of all benchmark item suffixes long enough to match, with words encoded as benchmark vocabulary IDs."""

    def __init__(self, items: pa.Table, window: int):
        words = TokenizedTexts(to_utf8_bytes(items["text"]), ALPHANUMERIC, fold=True)
        encoded = words.spellings().dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._tokens = np.asarray(encoded.indices, np.int64)
        self._item_ids = items["item_id"].combine_chunks()
        self._window = window
        min_lengths = np.minimum(words.counts, window)
        n_suffixes = np.where(words.counts > 0, words.counts - min_lengths + 1, 0)
        self._item = np.repeat(np.arange(len(items)), n_suffixes)
        self._place = concat_ranges(0, n_suffixes)
        self._start, self._needed = (
            words.offsets[self._item] + self._place,
            min_lengths[self._item],
        )
        fields = {
            "start": pa.int64(),
            "length": pa.int64(),
            "item_id": self._item_ids.type,
            "item_start": pa.int64(),
        }
        self.schema = pa.schema(
            {"n_words": pa.int64(), "matches": pa.list_(pa.struct(fields))}
        )

    def find_in(self, texts: pa.Array) -> Columns:
        words = TokenizedTexts(to_utf8_bytes(texts), ALPHANUMERIC, fold=True)
        tokens, text_starts = self._shard_tokens(words)
        index = SuffixArray(tokens, self._window)
        suffix, position, length = self._matches(index)
        text_idx = np.searchsorted(text_starts, position, side="right") - 1
        matches = pa.StructArray.from_arrays(
            [
                position - text_starts[text_idx],
                length,
                self._item_ids.take(self._item[suffix]),
                self._place[suffix],
            ],
            fields=list(self.schema.field("matches").type.value_type),
        )
        return {
            "n_words": words.counts,
            "matches": to_list_array(
                matches, np.bincount(text_idx, minlength=len(texts))
            ),
        }

    def _shard_tokens(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard's token IDs and the start offset of each text.

        Every end-of-text marker and out-of-vocabulary word gets a unique sentinel token.
        """
        token_ids = np.asarray(
            pc.index_in(words.spellings(), self._vocabulary).fill_null(-1), np.int64
        )
        tokens = np.insert(token_ids, words.offsets[1:], -1)
        sentinel_idx = np.flatnonzero(tokens < 0)
        tokens[sentinel_idx] = len(self._vocabulary) + sentinel_idx
        return tokens, words.offsets[:-1] + np.arange(len(words.counts))

    def _matches(self, index: SuffixArray) -> np.ndarray:
        """Return the first suffix, position and length of every match, sorted by position.

        Items sharing an instruction prefix each match all its occurrences, so occurrences are expanded in batches.
        """
        suffixes, low, high, has_repeats = self._search(index)
        item_offsets = np.append(
            np.flatnonzero(is_run_start(self._item[suffixes])), len(suffixes)
        )
        counts = high - low
        match_batches = [np.zeros((3, 0), np.int64)]
        for item_slice in slice_by_weight(
            sums(counts, item_offsets), _OCCURRENCE_BATCH_SIZE
        ):
            span = slice(item_offsets[item_slice.start], item_offsets[item_slice.stop])
            suffix = np.repeat(suffixes[span], counts[span])
            position = index.order[concat_ranges(low[span], counts[span])]
            is_ambiguous = has_repeats[self._item[suffix]]
            match_batches.append(
                self._chain(suffix[~is_ambiguous], position[~is_ambiguous])
            )
            match_batches.append(
                self._trace(
                    self._item[suffix[is_ambiguous]],
                    position[is_ambiguous],
                    index.tokens,
                )
            )
        matches = np.concatenate(match_batches, axis=1)
        return matches.take(np.argsort(matches[1]), axis=1)

    def _search(
        self, index: SuffixArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the matching suffixes, their suffix array bounds, and a mask of items that repeat a matched window."""
        low = np.zeros(len(self._start), np.int64)
        high = np.full(len(self._start), len(index.order))
        for depth in range(self._window):
            active = np.flatnonzero((low < high) & (self._needed > depth))
            low[active], high[active] = index.narrow(
                low[active],
                high[active],
                depth,
                self._tokens[self._start[active] + depth],
            )
        matched = np.flatnonzero(low < high)
        # Deduplicate each item's windows, keeping the first, to avoid a quadratic number of matches on repetitive text.
        window_keys = self._item[matched] * len(index.order) + low[matched]
        _, first_idx, counts = np.unique(
            window_keys, return_index=True, return_counts=True
        )
        matched = matched[first_idx]
        has_repeats = np.zeros(len(self._item_ids), bool)
        has_repeats[self._item[matched[counts > 1]]] = True
        return matched, low[matched], high[matched], has_repeats

    def _chain(self, suffix: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Merge occurrences that are consecutive in both the item and the shard."""
        order = np.lexsort((suffix, position - suffix))
        suffix, position = suffix[order], position[order]
        is_start = (
            is_run_start(position - suffix)
            | is_run_start(suffix - np.arange(len(suffix)))
            | (self._place[suffix] == 0)
        )
        run_starts = np.flatnonzero(is_start)
        length = (
            np.diff(run_starts, append=len(suffix))
            - 1
            + self._needed[suffix[run_starts]]
        )
        return np.stack([suffix[run_starts], position[run_starts], length])

    def _trace(
        self, item: np.ndarray, position: np.ndarray, tokens: np.ndarray
    ) -> np.ndarray:
        """Scan each run of occurrences with a suffix automaton, since a repeated window has several alignments."""
        order = np.lexsort((position, item))
        item = item[order]
        position = position[order]
        matches = []
        is_item_start = is_run_start(item)
        run_starts = np.flatnonzero(
            is_item_start | is_run_start(position - np.arange(len(position)))
        )
        for run_start, n_windows in zip(
            run_starts, np.diff(run_starts, append=len(position))
        ):
            if is_item_start[run_start]:
                suffix, suffix_end = np.searchsorted(
                    self._item, [item[run_start], item[run_start] + 1]
                )
                item_tokens = self._tokens[
                    self._start[suffix] : self._start[suffix_end - 1] + self._window
                ]
                automaton = SuffixAutomaton(item_tokens.tolist())
            start = position[run_start]
            run = tokens[start : start + n_windows - 1 + self._window].tolist()
            matches += [
                (suffix + item_pos, start + run_pos, length)
                for item_pos, run_pos, length in automaton.matches(run, self._window)
            ]
        return np.array(matches, np.int64).reshape(-1, 3).T
