"""Character, word and line statistics used as text quality signals."""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
import pyarrow as pa

from graftwood.llm.arrays import coverage_mask, is_run_start, sums, value_counts
from graftwood.llm.words import TokenizedTexts

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

COUNTS = pa.schema(
    [
        (name, pa.int64())
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    ]
)

_UTF8_LEAD_BYTES = bytes([*range(0x80), *range(0xC0, 0x100)])
_CHARACTER_CLASSES = {
    "upper": string.ascii_uppercase.encode(),
    "lower": string.ascii_lowercase.encode(),
    "digit": string.digits.encode(),
    "non_ascii": bytes(range(0xC0, 0x100)),
    "punctuation": string.punctuation.encode(),
    "symbol": SYMBOLS,
    "full_stop": b".",
    "comma": b",",
    "exclamation": b"!?",
    "bar": b"|",
    "bracket": b"()[]{}",
}

FEATURES = (
    "log_words",
    "log_lines",
    "word_length",
    "line_length",
    "distinct_word_share",
    "short_word_share",
    "long_word_share",
    "repeated_word_share",
    "repeated_line_share",
    *(f"{name}_share" for name in _CHARACTER_CLASSES),
)


class TextStatistics:
    """Statistics for a batch of texts. Words are split on ASCII whitespace and are case-sensitive."""

    def __init__(self, texts: list[bytes]):
        self._words = TokenizedTexts(texts)
        self._hashes = self._words.hashes()
        self._lines = [
            [line for line in text.split(b"\n") if line.strip()] for text in texts
        ]
        self._bytes = np.array(
            [
                np.bincount(np.frombuffer(text, np.uint8), minlength=256)
                for text in texts
            ]
        )

    def counts(self) -> dict[str, np.ndarray]:
        """Compute the columns of the ``COUNTS`` schema.

        ``word_chars`` counts the code points in words, ``n_dup_lines`` the non-blank lines that duplicate an earlier
        line, and ``n_repeat_words`` the words in any 8-gram that occurs more than once in the text.
        """
        return {
            "n_words": self._words.counts,
            "word_chars": self._count(_UTF8_LEAD_BYTES)
            - self._count(string.whitespace.encode()),
            "n_symbols": self._count(SYMBOLS),
            "n_dup_lines": np.array(
                [len(lines) - len(set(lines)) for lines in self._lines]
            ),
            "n_repeat_words": self._words_in_repeated_windows(),
        }

    def features(self) -> np.ndarray:
        """Return one row of ``FEATURES`` per text. All values are finite, and zero for a text with no words."""
        words, counts = self._words, self.counts()
        n_lines = np.array([len(lines) for lines in self._lines])
        per_word, per_line, per_char = (
            1 / np.maximum(n, 1) for n in (words.counts, n_lines, counts["word_chars"])
        )
        values = {
            "log_words": np.log1p(words.counts),
            "log_lines": np.log1p(n_lines),
            "word_length": counts["word_chars"] * per_word,
            "line_length": words.counts * per_line,
            "distinct_word_share": self._distinct_words() * per_word,
            "short_word_share": sums(words.lengths <= 3, words.offsets) * per_word,
            "long_word_share": sums(words.lengths > 20, words.offsets) * per_word,
            "repeated_word_share": counts["n_repeat_words"] * per_word,
            "repeated_line_share": counts["n_dup_lines"] * per_line,
            **{
                f"{name}_share": self._count(byte_values) * per_char
                for name, byte_values in _CHARACTER_CLASSES.items()
            },
        }
        return np.column_stack([values[name] for name in FEATURES]).astype(np.float32)

    def _count(self, byte_values: bytes) -> np.ndarray:
        return self._bytes[:, list(byte_values)].sum(axis=1)

    def _distinct_words(self) -> np.ndarray:
        return np.array(
            [
                is_run_start(np.sort(hashes)).sum()
                for hashes in np.split(self._hashes, self._words.offsets[1:-1])
            ]
        )

    def _words_in_repeated_windows(self) -> np.ndarray:
        words = self._words
        # Salt the word hashes with the text index so that identical n-grams in different texts do not collide.
        starts, ngram_hashes = words.windows(
            REPEAT_WINDOW, self._hashes + words.owners().view(np.uint64)
        )
        unique_hashes, counts = value_counts(ngram_hashes)
        is_repeated = pd.Index(unique_hashes[counts > 1]).get_indexer(ngram_hashes) >= 0
        return sums(
            coverage_mask(len(words), starts[is_repeated], REPEAT_WINDOW), words.offsets
        )
