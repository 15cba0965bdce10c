"""Build per-document word shingle sets, sorted by ascending document frequency."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from graftwood.folders import scratch_table
from graftwood.llm.arrays import (
    unique_with_inverse,
    lengths_to_offsets,
    is_run_start,
    sums,
    value_counts,
)
from graftwood.llm.batches import Columns, get_arrow_fields, to_list_array, text_slices
from graftwood.llm.blocks import LookupFn, stored_blocks
from graftwood.llm.sorted_runs import scale_hashes
from graftwood.llm.words import TokenizedTexts, to_utf8_bytes

# Most shingles are unique, so larger blocks would use more memory without reducing shuffle volume.
_BLOCK_BYTES = 4 * 2**20
# Shingles are counted by truncated hash. Collisions only overestimate frequency, so no similar pair is missed.
_KEYS_PER_BYTE, _FEWEST_KEYS = 64, 2**33

_SETS_SCHEMA = pa.schema(
    {
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "anchor": pa.int64(),
        "close_anchor": pa.int64(),
        "n_close": pa.int64(),
        "leads": pa.bool_(),
        "shingles": pa.list_(pa.int64()),
    }
)


@contextmanager
def shingle_sets(docs: DataFrame, width: int, percent: int) -> Iterator[DataFrame]:
    """Yield a temporary table of the input rows with ``text`` replaced by ``n_shingles`` and a unique ``row_no``.

    A document is a match candidate only if at least ``percent`` of its shingles occur in other documents. Candidates
    also get a ``digest`` of their set, an ``anchor`` (a blocking key that near-duplicates usually share), and their
    shared ``shingles`` as 64-bit hashes, rarest first. ``leads`` is true if a set shares enough shingles to match a set
    of equal size, which always holds for the smaller set of a similar pair. Such pairs usually also share a
    ``close_anchor``, which occurs in at most ``n_close`` documents.
    """
    schema = pa.schema(
        [*get_arrow_fields(docs, *docs.drop("text").columns), *_SETS_SCHEMA]
    )
    with ExitStack() as stack:
        with stored_blocks(docs, _BLOCK_BYTES) as blocks:
            n_keys = max(blocks.n_bytes * _KEYS_PER_BYTE, _FEWEST_KEYS)
            shingled_df = blocks.with_totals(
                lambda block: value_counts(
                    scale_hashes(_distinct_shingles(block["text"], width)[0], n_keys)
                ),
                n_keys,
                lambda block, lookup_frequencies: _build_shingle_sets(
                    block, lookup_frequencies, width, percent, n_keys
                ),
                schema,
            )
            shingled_df = shingled_df.withColumn(
                "row_no", monotonically_increasing_id()
            )
            sets_df = stack.enter_context(scratch_table(shingled_df, "shingles"))
        yield sets_df


def min_overlap(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Return the minimum overlap that a set of each size needs to reach the Jaccard threshold."""
    return -(-percent * sizes // 100)


def max_candidate_size(
    sizes: np.ndarray, overlaps: np.ndarray, percent: int
) -> np.ndarray:
    """Return the largest candidate size that can reach the Jaccard threshold, given each set's size and maximum overlap."""
    return (100 + percent) * overlaps // percent - sizes


def _distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, deduplicated shingle hashes in one flat array, and the count per text."""
    sets, sizes = [], []
    for batch_slice in text_slices(texts):
        words = TokenizedTexts(to_utf8_bytes(texts[batch_slice]), fold=True)
        hashes = words.hashes()
        _, shingles = words.windows(width, hashes)
        counts = np.maximum(words.counts - width + 1, 0)
        short_docs = np.flatnonzero((words.counts > 0) & (counts == 0))
        short_doc_hashes = [
            xxhash.xxh3_64_intdigest(
                hashes[words.offsets[doc_idx] : words.offsets[doc_idx + 1]]
            )
            for doc_idx in short_docs
        ]
        shingles = np.insert(
            shingles,
            lengths_to_offsets(counts)[short_docs],
            np.array(short_doc_hashes, np.uint64),
        )
        counts[short_docs] = 1
        offsets = lengths_to_offsets(counts)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            shingles[start:end].sort()
        is_first = is_run_start(shingles)
        is_first[offsets[:-1][counts > 0]] = True
        sets.append(shingles[is_first])
        sizes.append(sums(is_first, offsets))
    return np.concatenate(sets), np.concatenate(sizes)


def _build_shingle_sets(
    block: pa.Table, lookup_frequencies: LookupFn, width: int, percent: int, n_keys: int
) -> Columns:
    shingles, sizes = _distinct_shingles(block["text"], width)
    keys, inverse = unique_with_inverse(scale_hashes(shingles, n_keys))
    frequencies = lookup_frequencies(keys)[inverse]
    offsets = lengths_to_offsets(sizes)
    n_shared = sums(frequencies > 1, offsets)
    required_overlap = min_overlap(sizes, percent)
    n_shared[n_shared < required_overlap] = 0
    equal_size_overlap = np.minimum(
        -(-2 * percent * sizes // (100 + percent)), n_shared
    )
    digests, anchors, close_anchors, n_close = ([None] * len(sizes) for _ in range(4))
    shared = [np.zeros(0, np.int64)]
    for doc_idx in np.flatnonzero(n_shared).tolist():
        doc_slice = slice(offsets[doc_idx], offsets[doc_idx + 1])
        order = np.argsort(frequencies[doc_slice], kind="stable")[-n_shared[doc_idx] :]
        shared.append(shingles[doc_slice][order].view(np.int64))
        digests[doc_idx], sorted_frequencies = (
            xxhash.xxh3_128_digest(shingles[doc_slice]),
            frequencies[doc_slice][order],
        )
        anchors[doc_idx], _ = _select_anchor(
            shared[-1], sorted_frequencies, required_overlap[doc_idx]
        )
        close_anchors[doc_idx], n_close[doc_idx] = _select_anchor(
            shared[-1], sorted_frequencies, equal_size_overlap[doc_idx]
        )
    return dict(zip(block.column_names, block.columns)) | {
        "n_shingles": sizes,
        "digest": digests,
        "anchor": anchors,
        "close_anchor": close_anchors,
        "n_close": n_close,
        "leads": max_candidate_size(sizes, n_shared, percent) >= sizes,
        "shingles": to_list_array(np.concatenate(shared), n_shared),
    }


def _select_anchor(
    shingles: np.ndarray, frequencies: np.ndarray, required_overlap: int
) -> tuple[int, int]:
    """Return the anchor shingle and its frequency.

    The anchor is the minimum hash among shingles whose frequency is within a factor of two of the last shingle in the
    prefix-filter prefix. This skips chance matches, and skips boilerplate unless it alone is enough to match documents.
    """
    pivot_frequency = frequencies[-required_overlap]
    low, high = np.searchsorted(
        frequencies, [(pivot_frequency + 1) // 2, 2 * pivot_frequency + 1]
    )
    anchor_idx = low + shingles[low:high].argmin()
    return int(shingles[anchor_idx]), int(frequencies[anchor_idx])
