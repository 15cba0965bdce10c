"""Find long substrings shared across pages, using a suffix array over one shard's stream of tags and words."""

from __future__ import annotations

import numpy as np

from graftwood.llm.arrays import (
    distinct,
    lengths_to_offsets,
    is_run_start,
    parent_indices,
    concat_ranges,
)
from graftwood.llm.html_blocks import Block
from graftwood.llm.suffix_array import SuffixArray
from graftwood.llm.words import TokenizedTexts, hash_windows


class TokenStream:
    """Concatenated pages, with each block encoded as a start tag, its words and an end tag.

    A substring is ``width`` consecutive tokens within one block. A shorter block is padded with end tags to form a
    single substring. Suffixes that start with the same substring are adjacent in the suffix array, and distinct
    substrings are assigned ids in that order.
    """

    def __init__(self, pages: list[list[Block]], width: int):
        blocks = [block for page in pages for block in page]
        tokens = TokenizedTexts(
            [
                f"<{block.tag}> {block.text}{' </>' * max(width - 1 - block.n_words, 1)}".encode()
                for block in blocks
            ]
        )
        self._width, self._tokens = width, tokens.hashes()
        self._first_words = tokens.offsets[:-1] + 1
        self._n_words = np.array([block.n_words for block in blocks], np.int64)
        suffix_array = SuffixArray(self._tokens, width)
        block_indices = tokens.owners()
        fits_in_block = (
            np.arange(len(tokens)) + width <= tokens.offsets[block_indices + 1]
        )
        self._starts = suffix_array.order[fits_in_block[suffix_array.order]]
        self._is_first = is_run_start(suffix_array.rank[self._starts])
        self._substring = np.cumsum(self._is_first) - 1
        self._page = parent_indices(np.array(list(map(len, pages)), np.int64))[
            block_indices[self._starts]
        ]

    def fingerprints(self) -> np.ndarray:
        """Return a hash of each substring that is consistent across shards."""
        return hash_windows(self._tokens, self._width)[self._starts[self._is_first]]

    def page_counts(self, is_counted: np.ndarray) -> np.ndarray:
        """Return the number of pages containing each substring, among those flagged by ``is_counted``."""
        n_pages = len(is_counted)
        counted_mask = is_counted[self._page]
        substring_page_pairs = distinct(
            self._substring[counted_mask] * n_pages + self._page[counted_mask]
        )
        return np.bincount(
            substring_page_pairs // n_pages, minlength=self._is_first.sum()
        )

    def spreads(self, page_counts: np.ndarray) -> np.ndarray:
        """Return each block's page frequency.

        This is the largest n such that substrings found on at least n pages cover more than half of the block's words.
        """
        counts_by_start = np.ones(len(self._tokens), np.int64)
        counts_by_start[self._starts] = page_counts[self._substring]
        max_counts = counts_by_start.copy()
        for shift in range(1, self._width):
            np.maximum(
                max_counts[shift:], counts_by_start[:-shift], out=max_counts[shift:]
            )
        radix = max_counts.max(initial=0) + 1
        sorted_keys = np.sort(
            parent_indices(self._n_words) * radix
            + max_counts[concat_ranges(self._first_words, self._n_words)]
        )
        return (
            sorted_keys[
                lengths_to_offsets(self._n_words)[:-1] + (self._n_words - 1) // 2
            ]
            % radix
        )
