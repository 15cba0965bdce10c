"""Score documents with a byte-level prediction by partial matching (PPM) model and a word unigram baseline.

Both models split the text into words, lowercase A-Z and append an end-of-text marker. A model is a Spark table of
``key`` and ``value`` that covers every count in its training documents. It is never collected to a single machine: each
block of documents looks up only the entries it needs.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    log10,
    rint,
    shiftright,
    when,
)

from graftwood.folders import checkpoint
from graftwood.llm.arrays import (
    distinct,
    merge_value_counts,
    unique_with_inverse,
    lengths_to_offsets,
    sums,
    value_counts,
)
from graftwood.llm.batches import (
    Columns,
    get_arrow_fields,
    group_batches_by_size,
    map_partitions,
    text_slices,
)
from graftwood.llm.blocks import BLOCK_BYTES, LookupFn, stored_blocks
from graftwood.llm.words import TokenizedTexts, to_utf8_bytes

DEFAULT_ORDER, MAX_ORDER = 4, 5

# A symbol is a byte value plus one, or one of these special symbols. _END also left-pads contexts; 0 means no symbol.
_END, _ESCAPE = 257, 258
N_SYMBOLS = _END
_SYMBOL_BITS = 9
_SYMBOL_MASK = 2**_SYMBOL_BITS - 1
# The trie stores costs (negative log10 probabilities) as fixed-point integers in this unit.
_COST_UNIT = 1e-11
# Word keys are greater than all trie keys, so both models can be looked up in a single exchange.
_END_WORD = 2**62

_COUNTS_SCHEMA = pa.schema({"key": pa.int64(), "n": pa.int64()})

ValueLookupFn = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class ByteContextReader:
    """Encodes texts as PPM trie keys. An edge key packs the context symbols and then the edge symbol, nine bits each.

    Masking off the oldest symbol gives the key of the same symbol at the parent node, the next shorter context.
    """

    order: int
    columns = pa.schema({"n_symbols": pa.int64(), "score": pa.float64()})

    def __post_init__(self):
        if not 0 <= self.order <= MAX_ORDER:
            raise ValueError(f"The order must be from 0 to {MAX_ORDER}")

    def events(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the key of each symbol in its longest context, and each text's offset into those keys."""
        normalized = [b" ".join(text.lower().split()) for text in texts]
        offsets = lengths_to_offsets(np.array([len(text) + 1 for text in normalized]))
        symbols = (
            np.frombuffer(
                bytes(self.order) + b"\0".join([*normalized, b""]), np.uint8
            ).astype(np.uint16)
            + 1
        )
        symbols[self.order + offsets[1:] - 1] = _END
        keys = np.zeros(offsets[-1], np.int64)
        for lag in range(self.order, -1, -1):
            lagged = symbols[self.order - lag : len(symbols) - lag].copy()
            pad_positions = (offsets[:-1, None] + np.arange(lag)).ravel()
            lagged[pad_positions[pad_positions < len(keys)]] = _END
            keys <<= _SYMBOL_BITS
            keys |= lagged
        return keys, offsets

    @staticmethod
    def symbols(events: np.ndarray, lag: int) -> np.ndarray:
        """Return the symbol ``lag`` positions before each event's own symbol."""
        return (events >> _SYMBOL_BITS * lag) & _SYMBOL_MASK

    def needed(self, events: np.ndarray) -> np.ndarray:
        """Return the edge and escape keys on the backoff path from each event's node to the root."""
        keys = []
        for order in range(self.order, -1, -1):
            events = distinct(events & _context_mask(order))
            keys += [events, distinct(_escape_keys(events))]
        return np.concatenate(keys)

    def weights(
        self, events: np.ndarray, lookup: ValueLookupFn
    ) -> dict[str, np.ndarray]:
        return {"score": -_COST_UNIT * self._costs(events, self.order, lookup)}

    def summary(self, totals: dict[str, np.ndarray], n_events: np.ndarray) -> Columns:
        return totals | {"n_symbols": n_events}

    def _costs(
        self, edges: np.ndarray, order: int, lookup: ValueLookupFn
    ) -> np.ndarray:
        """Look up each edge's cost. An unseen edge backs off to its node's escape cost plus the lower-order cost."""
        values = lookup(edges)
        costs = _decode_costs(values)
        unseen = np.flatnonzero(values == 0)
        escapes = lookup(_escape_keys(edges[unseen]))
        if order:
            backoff_edges, inverse = unique_with_inverse(
                edges[unseen] & _context_mask(order - 1)
            )
            costs[unseen] = (
                _decode_costs(escapes)
                + self._costs(backoff_edges, order - 1, lookup)[inverse]
            )
        else:
            costs[unseen] = np.where(
                escapes == 0,
                round(math.log10(N_SYMBOLS) / _COST_UNIT),
                _decode_costs(escapes),
            )
        return costs


@dataclass(frozen=True)
class UnigramReader:
    """Encodes texts as word hashes for an add-one unigram model of ``total`` tokens and vocabulary size ``kinds``."""

    total: int = 0
    kinds: int = 0
    columns = pa.schema(
        {"n_tokens": pa.int64(), "n_known": pa.int64(), "base_score": pa.float64()}
    )

    def events(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        words = TokenizedTexts(texts, fold=True)
        keys = (words.hashes() >> 2).view(np.int64) | _END_WORD
        return np.insert(keys, words.offsets[1:], _END_WORD), lengths_to_offsets(
            words.counts + 1
        )

    def needed(self, events: np.ndarray) -> np.ndarray:
        return events

    def weights(
        self, events: np.ndarray, lookup: ValueLookupFn
    ) -> dict[str, np.ndarray]:
        counts = lookup(events)
        return {
            "n_known": counts > 0,
            "base_score": np.log10((counts + 1) / (self.total + self.kinds + 1)),
        }

    def summary(self, totals: dict[str, np.ndarray], n_events: np.ndarray) -> Columns:
        return totals | {"n_tokens": n_events}


Reader = ByteContextReader | UnigramReader


@dataclass(frozen=True)
class LanguageModel:
    """A model's key-value table, which can be saved and loaded like any other, and the reader that encodes its input."""

    table: DataFrame
    reader: Reader


def train_ppm(
    docs: DataFrame, order: int = DEFAULT_ORDER, text: str = "text"
) -> LanguageModel:
    """Train a PPM trie on contexts of up to ``order`` bytes, using escape method C and symbol exclusion.

    At a node with n observations of d distinct symbols, a symbol has probability count / (n + d) and the escape has
    probability d / (n + d). After an escape, the node's symbols are excluded from the shorter context. This only
    shrinks that context's denominator, so the correction is included in the escape cost. Escaping from the root falls
    back to a uniform distribution over unseen symbols. Duplicate rows are all counted, and null text is treated as
    empty.
    """
    reader = ByteContextReader(order)
    key = col("key")
    n = col("n")
    total = col("total")
    masks = array(
        *(lit(_context_mask(depth)).cast("bigint") for depth in range(order + 1))
    )
    edges = checkpoint(
        _count_events(docs, reader, text)
        .withColumn("mask", explode(masks))
        .groupBy(
            key.bitwiseAND(col("mask")).alias("key"),
            shiftright("mask", _SYMBOL_BITS).alias("parent_mask"),
        )
        .agg(F.sum(n).alias("n"))
        # No key is skewed here: a node has at most 257 edges, and an edge has at most 257 higher-order extensions.
        .withColumn(
            "total",
            F.sum(n + 1).over(Window.partitionBy(shiftright(key, _SYMBOL_BITS))),
        )
    )
    parents = edges.where(key <= _context_mask(order - 1)).select(
        key.alias("parent"), n.alias("parent_n"), total.alias("parent_total")
    )
    n_distinct = count("*")
    parent_total = F.max("parent_total")
    n_unseen = greatest(N_SYMBOLS - n_distinct, lit(1))
    exclusion_factor = coalesce(
        parent_total / (parent_total - F.sum("parent_n")), 1 / n_unseen
    )
    escapes = (
        edges.withColumn("parent", key.bitwiseAND(col("parent_mask")))
        .join(parents, "parent", "left")
        .groupBy(key.bitwiseAND(~_SYMBOL_MASK).bitwiseOR(_ESCAPE).alias("key"))
        .agg(_encode_cost(n_distinct / F.max(total) * exclusion_factor).alias("value"))
    )
    table = edges.select(key, _encode_cost(n / total).alias("value")).union(
        checkpoint(escapes)
    )
    return LanguageModel(table, reader)


def train_unigrams(docs: DataFrame, text: str = "text") -> LanguageModel:
    """Train a word unigram model with add-one smoothing: P = (count + 1) / (N + V + 1) for N tokens and V types."""
    table = checkpoint(
        _count_events(docs, UnigramReader(), text).withColumnRenamed("n", "value")
    )
    n_tokens, vocab_size = table.agg(F.sum("value"), count("*")).first()
    return LanguageModel(table, UnigramReader(n_tokens or 0, vocab_size))


def score_documents(
    docs: DataFrame, *models: LanguageModel, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return each row's id and the scores of its full text under a PPM model, a unigram model, or one of each.

    PPM adds ``n_symbols`` and ``score``, the log10 probability, whose negative is the code length in decimal digits.
    The unigram model adds ``n_tokens``, ``n_known`` and the log10 probability ``base_score``. A null or empty text is
    scored as just the end-of-text marker. Null ids and duplicate rows are preserved, and other columns are ignored.
    When trained on no documents, a PPM model is uniform over all symbols and a unigram model scores 0. Each text is
    scored by a single task, so task memory grows with text length.
    """
    readers = [model.reader for model in models]
    if not readers or len(set(map(type, readers))) < len(readers):
        raise ValueError("Give a PPM model, a unigram model, or one of each")
    input_df = docs.select(col(doc_id).alias("doc_id"), col(text).alias("text"))
    schema = pa.schema(
        [
            *get_arrow_fields(input_df, "doc_id"),
            *(field for reader in readers for field in reader.columns),
        ]
    )
    with stored_blocks(input_df) as blocks:
        scores = blocks.with_values(
            lambda block: _plan_lookups(block["text"], readers)[1],
            reduce(DataFrame.union, (model.table for model in models)),
            lambda block, lookup: _score_block(block, lookup, readers),
            schema,
        )
        return checkpoint(scores).withColumnRenamed("doc_id", doc_id)


def _context_mask(order: int) -> int:
    return 2 ** (_SYMBOL_BITS * (order + 1)) - 1


def _escape_keys(edges: np.ndarray) -> np.ndarray:
    return edges & ~_SYMBOL_MASK | _ESCAPE


def _encode_cost(factor: Column) -> Column:
    """Encode a cost as a positive integer: odd if it is non-negative, even if exclusion has made it negative."""
    cost = rint(-log10(factor) / _COST_UNIT).cast("bigint")
    return when(cost >= 0, 2 * cost + 1).otherwise(-2 * cost)


def _decode_costs(values: np.ndarray) -> np.ndarray:
    return np.where(values & 1, values >> 1, -(values >> 1))


def _count_events(docs: DataFrame, reader: Reader, text: str) -> DataFrame:
    def count_keys(batch_group: list[pa.RecordBatch]) -> Columns:
        partial_counts = [
            value_counts(reader.events(to_utf8_bytes(batch["text"]))[0])
            for batch in batch_group
        ]
        return dict(
            zip(_COUNTS_SCHEMA.names, merge_value_counts(partial_counts), strict=True)
        )

    texts = docs.select(col(text).alias("text"))
    counts = map_partitions(
        texts,
        lambda batches: map(count_keys, group_batches_by_size(batches, BLOCK_BYTES)),
        _COUNTS_SCHEMA,
    )
    return counts.groupBy("key").agg(F.sum("n").alias("n"))


def _plan_lookups(
    texts: pa.Array, readers: list[Reader]
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each reader's distinct events in a block, and all the lookup keys needed to score them."""
    chunks = [to_utf8_bytes(texts[text_slice]) for text_slice in text_slices(texts)]
    events_by_reader = [
        distinct(
            np.concatenate([distinct(reader.events(chunk)[0]) for chunk in chunks])
        )
        for reader in readers
    ]
    return events_by_reader, distinct(
        np.concatenate(
            [
                reader.needed(events)
                for reader, events in zip(readers, events_by_reader, strict=True)
            ]
        )
    )


def _score_block(block: pa.Table, lookup: LookupFn, readers: list[Reader]) -> Columns:
    texts = block["text"]
    columns = {"doc_id": block["doc_id"]}
    events_by_reader, keys = _plan_lookups(texts, readers)
    values = lookup(keys)
    for reader, events in zip(readers, events_by_reader, strict=True):
        weights, event_index, summaries = (
            reader.weights(
                events, lambda query_keys: values[np.searchsorted(keys, query_keys)]
            ),
            pd.Index(events),
            [],
        )
        for text_slice in text_slices(texts):
            event_sequence, offsets = reader.events(to_utf8_bytes(texts[text_slice]))
            positions = event_index.get_indexer(event_sequence)
            totals = {
                name: sums(weight[positions], offsets)
                for name, weight in weights.items()
            }
            summaries.append(reader.summary(totals, np.diff(offsets)))
        columns |= {
            name: np.concatenate([summary[name] for summary in summaries])
            for name in reader.columns.names
        }
    return columns
