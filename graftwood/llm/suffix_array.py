"""Suffix arrays over one shard of tokens."""

from __future__ import annotations

import numpy as np

from graftwood.llm.arrays import is_run_start


class SuffixArray:
    """A suffix array whose ``order`` sorts the suffixes of ``tokens`` by their first ``depth`` tokens.

    Two positions have the same ``rank`` if and only if those prefixes are equal. Longer common substrings appear as
    consecutive positions that each match to that depth, so sorting deeper would only waste time on long duplicates.
    """

    def __init__(self, tokens: np.ndarray, depth: int):
        n_tokens = len(tokens)
        self.tokens = tokens
        self.order = np.argsort(tokens)
        rank = np.zeros(n_tokens + depth, np.int64)
        # Prefix doubling. Only suffixes that are still tied are re-sorted.
        slots = np.arange(n_tokens)
        suffixes = self.order
        keys = tokens[self.order]
        prefix_length = 1
        while True:
            is_first = is_run_start(keys)
            rank[suffixes] = np.maximum.accumulate(slots * is_first) + 1
            is_tied = ~is_first
            is_tied[:-1] |= ~is_first[1:]
            slots = slots[is_tied]
            suffixes = suffixes[is_tied]
            if prefix_length >= depth or not len(slots):
                break
            step = min(prefix_length, depth - prefix_length)
            keys = rank[suffixes] * (n_tokens + 1) + rank[suffixes + step]
            key_order = np.argsort(keys)
            suffixes = suffixes[key_order]
            keys = keys[key_order]
            prefix_length = prefix_length + step
            self.order[slots] = suffixes
        self.rank = rank[:n_tokens]
        # Start positions of ``depth``-token substrings that occur more than once.
        self.repeated = suffixes

    def narrow(
        self, low: np.ndarray, high: np.ndarray, depth: int, next_tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Binary-search ranges that share a ``depth``-token prefix for the subranges that continue with ``next_tokens``."""
        low = np.tile(low, 2)
        high = np.tile(high, 2)
        next_tokens = np.concatenate([next_tokens, next_tokens + 1])
        active = np.flatnonzero(low < high)
        while len(active):
            lows, highs = low[active], high[active]
            middle = (lows + highs) // 2
            is_before = self.tokens[self.order[middle] + depth] < next_tokens[active]
            lows = np.where(is_before, middle + 1, lows)
            highs = np.where(is_before, highs, middle)
            low[active], high[active] = lows, highs
            active = active[lows < highs]
        return tuple(np.split(low, 2))
