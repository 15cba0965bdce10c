"""Group spelling variants in a corpus by linking each word to a much more frequent one at edit distance 1.

The vocabulary is searched with frequency-vector tries, many per task. Each trie indexes one bucket of words with
length n or n + 1. Oversized buckets are split without missing any pairs, since two neighbours whose first mismatch is
in one half are identical in the other.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    shiftright,
    struct,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from graftwood.folders import checkpoint
from graftwood.limits import Limit
from graftwood.llm.batches import Columns, map_groups
from graftwood.llm.frequency_trie import FrequencyTrie
from graftwood.operators.lookups import join_lookup

# Maximum words per trie. Larger buckets are split in two as long as they cover more than one edit position.
TRIE_WORDS = Limit("spark.graftwood.llm.trieWords", 2_000)
_LETTERS_PER_TASK = 2**20

_NEIGHBOURS_SCHEMA = pa.schema(
    {
        "word": pa.string(),
        "n_near": pa.int64(),
        "best": pa.string(),
        "best_n": pa.int64(),
    }
)


@dataclass(frozen=True)
class SpellingSettings:
    # Word characters, as the body of a regex character class.
    letters: str = "A-Za-zÀ-ÿ"
    # Shorter words have too many neighbours, and rarer words are noise.
    min_length: int = 5
    min_count: int = 3
    # Minimum frequency ratio of a preferred form to its variant.
    form_factor: int = 2

    def __post_init__(self):
        if self.form_factor <= 1 or self.min_length < 1:
            raise ValueError(
                "A form must be commoner than its variants, and a word needs a letter"
            )


def count_words(
    docs: DataFrame, settings: SpellingSettings = SpellingSettings(), text: str = "text"
) -> DataFrame:
    """Return each ``word`` that meets the minimum length and count, with its corpus frequency ``n``.

    A word is a maximal run of letters, with only A-Z lowercased. Texts are never truncated, null or empty text has
    no words, and duplicate rows are counted each time. Other columns are ignored.
    """
    tokens = regexp_extract_all(
        text, lit(f"[{settings.letters}]{{{settings.min_length},}}+"), 0
    )
    return (
        docs.select(explode(tokens).alias("run"))
        .groupBy(_ascii_lower(col("run")).alias("word"))
        .agg(count("*").alias("n"))
        .filter(col("n") >= settings.min_count)
    )


def group_spelling_variants(
    docs: DataFrame, settings: SpellingSettings = SpellingSettings(), text: str = "text"
) -> DataFrame:
    """Return ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each ``word`` from :func:`count_words`.

    Two words are neighbours if they differ by one code point insertion, deletion or substitution. A word's form is its
    most frequent neighbour (ties go to the first in code-point order) if that is at least ``form_factor`` times as
    frequent, and null otherwise. The root is the end of the chain of forms. The result is empty if there are no words.
    """
    words_df = checkpoint(count_words(docs, settings, text))
    most_frequent = F.min(
        struct((-col("best_n")).alias("rarity"), "best", "best_n")
    ).alias("commonest")
    neighbours_df = (
        map_groups(
            _assign_buckets(words_df), ["task"], _find_neighbours, _NEIGHBOURS_SCHEMA
        )
        .groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), most_frequent)
    )
    form = when(
        col("commonest.best_n") >= settings.form_factor * col("n"), col("commonest")
    )
    forms_df = checkpoint(
        words_df.join(neighbours_df, "word", "left")
        .withColumns(
            {
                "form": form["best"],
                "form_n": form["best_n"],
                "n_near": zeroifnull("n_near"),
            }
        )
        .drop("commonest")
    )
    resolved_df = join_lookup(forms_df, _resolve_root_forms(forms_df), ["form"], "left")
    return resolved_df.select(
        "word",
        "form",
        coalesce("root", "form", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def _ascii_lower(token: Column) -> Column:
    """Lowercase only A-Z. ASCII strings use Spark's built-in ``lower``, which is equivalent and much faster."""
    is_ascii = F.length(token) == octet_length(token)
    return when(is_ascii, lower(token)).otherwise(
        translate(token, string.ascii_uppercase, string.ascii_lowercase)
    )


def _assign_buckets(words_df: DataFrame) -> DataFrame:
    """Return one row per word and ``bucket``, with the ``task`` assigned to search that bucket.

    A bucket covers the pairs whose shorter word has ``size`` letters and whose first mismatch is in ``[low, high)``.
    Its words share the same prefix and suffix outside that range.
    """
    size = col("size")
    low = col("low")
    high = col("high")
    length = F.length("word")
    bucket = xxhash64(
        size, low, high, F.left("word", low), F.right("word", size - high)
    )
    entries = words_df.withColumn(
        "size", explode(array(length - 1, length))
    ).withColumns({"low": lit(0), "high": size + 1, "is_new": lit(True)})
    n_letters = 2 * (words_df.agg(F.sum(length)).first()[0] or 0)
    while True:
        entries = entries.withColumn("bucket", bucket)
        oversized_df = checkpoint(
            entries.filter(col("is_new") & (high - low > 1))
            .groupBy("bucket")
            .agg(count("*").alias("n_words"), F.sum(length).alias("n_letters"))
            .filter(col("n_words") > TRIE_WORDS.of(words_df.sparkSession))
        )
        if not (
            n_replicated_letters := oversized_df.agg(F.sum("n_letters")).first()[0]
        ):
            break
        n_letters += n_replicated_letters
        entries = _split_entries(
            join_lookup(
                entries, oversized_df.select("bucket", "n_words"), ["bucket"], "left"
            )
        )
    n_tasks = max(
        math.ceil(n_letters / _LETTERS_PER_TASK),
        2 * words_df.sparkSession.sparkContext.defaultParallelism,
    )
    task = pmod("bucket", lit(n_tasks)).alias("task")
    return entries.select(
        "word", "n", "bucket", (length > size).alias("is_longer"), low, high, task
    )


def _split_entries(entries: DataFrame) -> DataFrame:
    """Split each entry of an oversized bucket (non-null ``n_words``) into one row per half of its position range."""

    def make_range(low: Column, high: Column) -> Column:
        return struct(low.alias("low"), high.alias("high"))

    low = col("low")
    high = col("high")
    is_oversized = col("n_words").isNotNull()
    middle = shiftright(low + high, 1)
    ranges = when(
        is_oversized, array(make_range(low, middle), make_range(middle, high))
    ).otherwise(array(make_range(low, high)))
    return entries.select(
        "word", "n", "size", is_oversized.alias("is_new"), inline(ranges)
    )


def _find_neighbours(entries: pa.Table) -> Columns:
    """Return the neighbour count and most frequent neighbour for each entry that has neighbours in its bucket."""
    entries = entries.sort_by([("n", "descending"), ("word", "ascending")])
    buckets, is_longer, low, high = (
        np.asarray(entries[name]) for name in ("bucket", "is_longer", "low", "high")
    )
    n_neighbours = np.zeros(len(entries), np.int64)
    best_idx = np.full(len(entries), len(entries))
    for left, right, edit_pos in FrequencyTrie(
        entries["word"].to_pylist(), buckets, is_longer
    ).near_pairs():
        in_range = (low[left] <= edit_pos) & (edit_pos < high[left])
        for word_idx, neighbour_idx in (
            (left[in_range], right[in_range]),
            (right[in_range], left[in_range]),
        ):
            np.add.at(n_neighbours, word_idx, 1)
            np.minimum.at(best_idx, word_idx, neighbour_idx)
    matched_idx = np.flatnonzero(n_neighbours)
    return {
        "word": pc.take(entries["word"], matched_idx),
        "n_near": n_neighbours[matched_idx],
        "best": pc.take(entries["word"], best_idx[matched_idx]),
        "best_n": pc.take(entries["n"], best_idx[matched_idx]),
    }


def _resolve_root_forms(forms_df: DataFrame) -> DataFrame:
    """Use pointer jumping to resolve the ``root`` of every ``form`` that is itself a variant.

    Counts grow geometrically along a chain and each jump doubles the distance covered, so a few iterations suffice.
    """
    referenced_df = forms_df.select(col("form").alias("word")).distinct()
    pointers_df = checkpoint(
        forms_df.filter(col("form").isNotNull())
        .join(referenced_df, "word", "left_semi")
        .select(
            col("word").alias("form"),
            col("form").alias("root"),
            lit(True).alias("moved"),
        )
    )
    while not pointers_df.filter("moved").isEmpty():
        next_hop_df = pointers_df.select(
            col("form").alias("root"), col("root").alias("further")
        )
        updated_df = join_lookup(
            pointers_df.filter("moved"), next_hop_df, ["root"], "left"
        ).select("form", coalesce("further", "root"), col("further").isNotNull())
        pointers_df = checkpoint(pointers_df.filter(~col("moved")).union(updated_df))
    return pointers_df.drop("moved")
