"""Pack documents into fixed-capacity training sequences, with few splits and little padding.

Documents are hash-partitioned into groups of a few megabytes. Each group is tokenized and packed with first-fit
decreasing in a single task, independently of the others. The text is therefore shuffled once, which also mixes the
sources, and the larger token ids are never shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from graftwood.llm.arrays import lengths_to_offsets, sums
from graftwood.llm.batches import (
    Columns,
    PickledByValue,
    get_arrow_fields,
    to_list_array,
    map_groups,
)
from graftwood.llm.first_fit import compact_bins, first_fit_decreasing
from graftwood.llm.in_place import ensure_deterministic_order
from graftwood.llm.token_ids import TextEncoder
from graftwood.llm.words import to_utf8_bytes

# The dtype of the ids in the binary ``tokens`` column. Decode with ``numpy.frombuffer(tokens, TOKEN_TYPE)``.
TOKEN_TYPE = np.dtype("<u4")

_ROW_BYTES = 64
_SEQUENCES_PER_GROUP = 2**32
_PIECE_NUMERIC_FIELDS = ("start", "length", "doc_tokens", "offset")


@dataclass(frozen=True)
class PackingSettings:
    capacity: int = 2048
    # Ids of the end-of-document token and the padding token.
    end_id: int = 1
    pad_id: int = 0
    # Target bytes of text per packing group, and the seed of the hash that assigns documents to groups.
    group_bytes: int = 8 * 2**20
    seed: int = 0
    # If a group's fill ratio is below this value, a few pieces are split to fill the gaps. 0 disables this splitting.
    min_fill: float = 0.99

    def __post_init__(self):
        if self.capacity < 1 or self.group_bytes < 1 or not 0 <= self.min_fill <= 1:
            raise ValueError(
                "The capacity and a group's bytes must be positive, and min_fill from 0 to 1"
            )

    def padded_length(self, n_tokens: int) -> int:
        """Return the length after padding: ``n_tokens`` if it is a power of two, otherwise the capacity."""
        return n_tokens if n_tokens.bit_count() == 1 else self.capacity


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    settings: PackingSettings = PackingSettings(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per sequence, with a unique ``sequence_id``, padded ``tokens``, ``n_tokens`` and ``n_padding``.

    ``pieces`` records the document boundaries needed for an attention mask. A piece holds ``length`` tokens of document
    ``doc_id``, from position ``start`` in the document, at ``offset`` in the sequence. ``doc_tokens`` is the full
    document length, including the end token. Every token belongs to exactly one piece, and pieces are contiguous.
    Texts are never truncated, even if they contain no spaces, and task memory is proportional to group size.

    A null or empty text yields only the end token. Null ids and duplicate rows are treated as ordinary documents, other
    columns are ignored, and empty input yields no sequences. Pieces of equal length are ordered by the seeded hash. The
    result is independent of input partitioning, unless the duplicates of a single row would fill half a group.
    """
    input_df = docs.select(col(doc_id).alias("doc_id"), col(text).alias("text"))
    piece_type = pa.struct(
        [
            *get_arrow_fields(input_df, "doc_id"),
            *((name, pa.int64()) for name in _PIECE_NUMERIC_FIELDS),
        ]
    )
    size_fields = dict.fromkeys(("n_tokens", "n_padding"), pa.int64())
    schema = pa.schema(
        {
            "sequence_id": pa.int64(),
            "tokens": pa.binary(),
            **size_fields,
            "pieces": pa.list_(piece_type),
        }
    )
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(
        PickledByValue(encoder)
    )
    return map_groups(
        _assign_groups(input_df, settings),
        ["group"],
        lambda group: _pack_group(group, broadcast_encoder.value, settings),
        schema,
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with the piece's ``tokens`` and its sequence's ``sequence_id`` and ``n_padding``."""
    byte_offset, byte_length = (
        TOKEN_TYPE.itemsize * col(name).cast("int") for name in ("offset", "length")
    )
    piece_tokens = col("tokens").substr(byte_offset + 1, byte_length)
    return sequences.select(
        "sequence_id", inline("pieces"), "n_padding", "tokens"
    ).withColumn("tokens", piece_tokens)


def _assign_groups(docs: DataFrame, settings: PackingSettings) -> DataFrame:
    """Add ``draw``, a seeded hash that is stable across task retries, and the ``group`` derived from it."""
    row_hash = xxhash64(lit(settings.seed), "doc_id", "text")
    sizes_by_hash = docs.groupBy(row_hash).agg(
        F.sum(zeroifnull(octet_length("text")) + _ROW_BYTES).alias("n_bytes"),
        count("*").alias("n_rows"),
    )
    max_duplicate_size = F.max(when(col("n_rows") > 1, col("n_bytes")))
    total_bytes, duplicate_bytes = sizes_by_hash.agg(
        F.sum("n_bytes"), max_duplicate_size
    ).first()
    if 2 * (duplicate_bytes or 0) > settings.group_bytes:
        docs = ensure_deterministic_order(docs)
        row_hash = xxhash64(row_hash, monotonically_increasing_id())
    n_groups = max(math.ceil((total_bytes or 0) / settings.group_bytes), 1)
    return docs.withColumn("draw", row_hash).withColumn(
        "group", pmod("draw", lit(n_groups))
    )


def _pack_group(
    group: pa.Table, encoder: TextEncoder, settings: PackingSettings
) -> Columns:
    group = group.sort_by("draw")
    token_ids, n_ids = encoder.encode(to_utf8_bytes(group["text"]))
    token_ids, doc_tokens = (
        np.insert(token_ids, np.cumsum(n_ids), settings.end_id).astype(
            TOKEN_TYPE, copy=False
        ),
        n_ids + 1,
    )
    bins = first_fit_decreasing(doc_tokens.tolist(), settings.capacity)
    bins = compact_bins(bins, settings.capacity, settings.min_fill)
    doc_indices, starts, lengths = np.array(
        [piece for pieces in bins for piece in pieces], np.int64
    ).T
    n_pieces = np.array(list(map(len, bins)))
    n_tokens = sums(lengths, lengths_to_offsets(n_pieces))
    offsets = lengths_to_offsets(lengths)[:-1] - np.repeat(
        lengths_to_offsets(n_tokens)[:-1], n_pieces
    )
    n_padding = [
        settings.padded_length(length) - length for length in n_tokens.tolist()
    ]
    doc_offsets = lengths_to_offsets(doc_tokens).tolist()
    padding = np.full(settings.capacity, settings.pad_id, TOKEN_TYPE)
    tokens = [
        b"".join(
            [
                *(
                    token_ids[doc_offsets[piece.document] + piece.start :][
                        : piece.length
                    ]
                    for piece in pieces
                ),
                padding[:pad_length],
            ]
        )
        for pieces, pad_length in zip(bins, n_padding, strict=True)
    ]
    fields = [
        group["doc_id"].take(doc_indices).combine_chunks(),
        starts,
        lengths,
        doc_tokens[doc_indices],
        offsets,
    ]
    return {
        "sequence_id": group["group"][0].as_py() * _SEQUENCES_PER_GROUP
        + np.arange(len(bins)),
        "tokens": tokens,
        "n_tokens": n_tokens,
        "n_padding": n_padding,
        "pieces": to_list_array(
            pa.StructArray.from_arrays(fields, ["doc_id", *_PIECE_NUMERIC_FIELDS]),
            n_pieces,
        ),
    }
