"""Extract the main text of web pages by removing content that is repeated across pages of the same host.

A host's pages are concatenated into one token stream of tags and words. Its suffix array identifies the long substrings
shared by distinct pages, which gives each text block a page frequency. Blocks covered by repeated substrings are
dropped as boilerplate, and runs of unique blocks are kept.

A large host is partitioned into shards, each with its own suffix array. Each shard emits its substrings and their page
counts as a sorted run, and a host's runs are merged by key range. Every page is therefore evaluated against host-wide
counts, regardless of the host's size or how it was sharded.

Frequency alone misclassifies rotating ads as article text, and articles that a host republishes many times as
boilerplate. Where a page's markup identifies these cases, it overrides the frequency-based classification.
"""

from __future__ import annotations

import math
import pickle
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from graftwood.folders import checkpoint
from graftwood.llm.batches import (
    Columns,
    get_arrow_fields,
    map_batches,
    map_groups,
    to_arrow_table,
    text_slices,
)
from graftwood.llm.html_blocks import Block, parse_blocks
from graftwood.llm.in_place import join_preserving_order
from graftwood.llm.repeats import TokenStream
from graftwood.llm.sorted_runs import (
    EMPTY_PIECES,
    PIECES_SCHEMA,
    Run,
    cut,
    scale_hashes,
    merge,
    get_merge_fan_in,
    decode_totals,
)
from graftwood.llm.unique_runs import Thresholds, select_article_blocks
from graftwood.llm.url_rules import extract_host
from graftwood.llm.words import to_utf8_bytes

_PAGE_BYTES = 256
_COMPRESSION_LEVEL = 6
_PARSE_BATCH_BYTES = 8 * 2**20
# Size of the key space that identifies substrings across shards. The collision rate is about one in two million.
_KEYS_PER_SHARD, _MOST_KEYS = 2**40, 2**63 - 1

_SHARD_COLUMNS = ["host", "shard", "n_shards", "host_pages"]
_PACKED_PAGES_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _SHARD_COLUMNS), ("pages", pa.binary())]
)
_SIZE_COLUMNS = ("n_boilerplate_chars", "n_furniture_chars", "rows")


@dataclass(frozen=True)
class ExtractionSettings:
    # Minimum length of a repeated substring, in tags and words. A shorter block must be repeated in full to count.
    repeat_tokens: int = 6
    # Outside a page's unique text, any repeated block is dropped. Within it, prose is dropped only if its page
    # frequency is higher by this factor.
    boilerplate_factor: int = 10
    # Target bytes of HTML indexed per shard.
    shard_bytes: int = 4 * 2**20
    # A block that appears on this many pages and this fraction of its host's pages is dropped, even within the unique
    # text of a marked-up article.
    template_pages: int = 4
    template_share: float = 0.6

    def thresholds(self, host_pages: int) -> Thresholds:
        template_threshold = max(
            self.template_pages, math.ceil(self.template_share * host_pages)
        )
        return Thresholds(template_threshold, self.boilerplate_factor)


def extract_main_text(
    pages: DataFrame, settings: ExtractionSettings = ExtractionSettings()
) -> DataFrame:
    """Extract the article from each page's ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Blocks are joined in page order with a single space. ``n_boilerplate_chars`` counts the repeated text removed, and
    ``n_furniture_chars`` the text removed because of its markup or position. Ties between article candidates go to the
    earlier one. Pages are never truncated; time and memory are linear in page length.

    Null HTML yields an empty text. Pages without a host are grouped as one host. Pages with identical HTML count as
    one page, so duplicates keep their text. Null ids and duplicate rows are preserved, and other columns are ignored.
    """
    sharded_pages, max_shards = _assign_shards(pages, settings.shard_bytes)
    fan_in = get_merge_fan_in(pages.sparkSession)
    size_fields = [(name, pa.int64()) for name in _SIZE_COLUMNS]
    schema = pa.schema(
        [
            *get_arrow_fields(pages, "page_id", "url"),
            ("text", pa.string()),
            *size_fields,
        ]
    )

    def build_sorted_run(packed_pages: pa.Table) -> Columns:
        return (
            _Shard(packed_pages, settings).run(fan_in)
            if packed_pages["n_shards"][0].as_py() > 1
            else EMPTY_PIECES
        )

    def extract_articles(packed_pages: pa.Table, merged_counts: pa.Table) -> pa.Table:
        return to_arrow_table(
            schema, _Shard(packed_pages, settings).articles(merged_counts)
        )

    # Parse pages map-side so that only their text is shuffled. Both passes reuse that single shuffle.
    packed_pages = map_batches(sharded_pages, _parse_pages, _PACKED_PAGES_SCHEMA)
    totals = merge(
        map_groups(packed_pages, ["host", "shard"], build_sorted_run, PIECES_SCHEMA),
        max_shards,
        fan_in,
    )
    return (
        packed_pages.groupBy("host", "shard")
        .cogroup(totals.groupBy("space", "run"))
        .applyInArrow(extract_articles, from_arrow_schema(schema))
        .withColumn("copy", explode(sequence(lit(1), "rows")))
        .withColumn("n_chars", length("text").cast("bigint"))
        .select(
            "page_id",
            "url",
            "text",
            "n_chars",
            "n_boilerplate_chars",
            "n_furniture_chars",
        )
    )


def _assign_shards(pages: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """Assign each page to a shard, and return the pages along with the maximum shard count of any host.

    ``host_pages`` is set only for multi-shard hosts. ``counts`` flags the page that is counted among duplicates.
    """
    hashed_pages = pages.select(
        "page_id",
        "url",
        "html",
        xxhash64(extract_host(col("url"))).alias("host"),
        xxhash64("html").alias("content"),
        xxhash64("page_id", "url", "html").alias("row"),
    )
    size = F.sum(zeroifnull(octet_length("html")) + _PAGE_BYTES).alias("size")
    content_stats = checkpoint(
        hashed_pages.groupBy("host", "content").agg(
            size, F.min("row").alias("first"), count("*").alias("copies")
        )
    )
    large_hosts = checkpoint(
        content_stats.groupBy("host")
        .agg(
            ceil(F.sum("size") / shard_bytes).alias("n_shards"),
            count("*").alias("host_pages"),
        )
        .where("n_shards > 1")
    )
    duplicates = content_stats.where("copies > 1").select("host", "content", "first")
    sharded_pages = (
        join_preserving_order(
            hashed_pages, (duplicates, ["host", "content"]), (large_hosts, ["host"])
        )
        .fillna({"n_shards": 1})
        .withColumns(
            {
                "counts": coalesce("first", "row") == col("row"),
                "shard": pmod("row", "n_shards"),
            }
        )
        .drop("first", "row")
    )
    return sharded_pages, large_hosts.agg(F.max("n_shards")).first()[0] or 1


def _parse_pages(batch: pa.RecordBatch) -> Iterator[Columns]:
    for chunk in text_slices(batch["html"], _PARSE_BATCH_BYTES):
        shards = defaultdict(dict)
        for page, html in zip(
            batch[chunk].drop_columns("html").to_pylist(),
            to_utf8_bytes(batch["html"][chunk]),
            strict=True,
        ):
            parsed = shards[tuple(page[name] for name in _SHARD_COLUMNS)]
            key = page["page_id"], page["url"], page["content"], page["counts"]
            if key not in parsed:
                parsed[key] = [
                    0,
                    list(map(tuple, parse_blocks(html.decode(errors="replace")))),
                ]
            parsed[key][0] += 1
        payloads = [
            zstandard.compress(pickle.dumps(parsed), _COMPRESSION_LEVEL)
            for parsed in shards.values()
        ]
        yield dict(zip(_SHARD_COLUMNS, zip(*shards), strict=True)) | {"pages": payloads}


class _Shard:
    """A subset of one host's pages and their suffix array."""

    def __init__(self, packed_pages: pa.Table, settings: ExtractionSettings):
        host, shard, n_shards, host_pages = (
            packed_pages[name][0].as_py() for name in _SHARD_COLUMNS
        )
        # Maps (page id, URL, HTML hash, is counted) to [row count, blocks].
        self._pages: dict[tuple, list] = {}
        for payload in packed_pages["pages"]:
            for key, (n_rows, blocks) in pickle.loads(
                zstandard.decompress(payload.as_buffer())
            ).items():
                self._pages.setdefault(key, [0, list(map(Block._make, blocks))])[
                    0
                ] += n_rows
        self._is_counted = np.array([is_counted for *_, is_counted in self._pages])
        self._thresholds = settings.thresholds(
            host_pages or int(self._is_counted.sum())
        )
        self._stream = TokenStream(
            [blocks for _, blocks in self._pages.values()], settings.repeat_tokens
        )
        self._run = Run(
            host, 0, min(n_shards * _KEYS_PER_SHARD, _MOST_KEYS), shard, n_shards
        )

    def run(self, fan_in: int) -> Columns:
        fingerprints = self._stream.fingerprints()
        order = np.argsort(fingerprints)
        keys = scale_hashes(fingerprints[order], self._run.high)
        return cut(
            self._run, keys, self._stream.page_counts(self._is_counted)[order], fan_in
        )

    def articles(self, merged_counts: pa.Table) -> Columns:
        if self._run.n_runs == 1:
            page_counts = self._stream.page_counts(self._is_counted)
        else:
            page_counts = np.empty_like(totals := decode_totals(merged_counts))
            page_counts[np.argsort(self._stream.fingerprints())] = totals
        page_frequencies = iter(self._stream.spreads(page_counts).tolist())
        rows = [
            (
                page_id,
                url,
                *_extract_article(
                    blocks,
                    list(islice(page_frequencies, len(blocks))),
                    self._thresholds,
                ),
                n_rows,
            )
            for (page_id, url, *_), (n_rows, blocks) in self._pages.items()
        ]
        return dict(zip(("page_id", "url", "text", *_SIZE_COLUMNS), zip(*rows)))


def _extract_article(
    blocks: list[Block], page_frequencies: list[int], thresholds: Thresholds
) -> tuple[str, int, int]:
    """Return the article text and the numbers of characters dropped from repeated and from non-repeated blocks."""
    article_indices = select_article_blocks(blocks, page_frequencies, thresholds)
    dropped_chars = Counter()
    for i in set(range(len(blocks))).difference(article_indices):
        dropped_chars[page_frequencies[i] > 1] += len(blocks[i].text)
    return (
        " ".join(blocks[i].text for i in article_indices),
        dropped_chars[True],
        dropped_chars[False],
    )
