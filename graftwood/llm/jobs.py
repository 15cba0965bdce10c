"""Jobs that run each operator on the corpus tables in a data directory and return per-row results.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html), ``benchmark``
(item_id, text), ``labels`` (doc_id, quality) and ``embeddings`` (vec_id, embedding, label).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    lower,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from graftwood.folders import Output, checkpoint
from graftwood.llm.batches import with_small_batches
from graftwood.llm.capture_index import index_captures
from graftwood.llm.decontamination import find_contamination
from graftwood.llm.identifiers import VALIDATED_KINDS
from graftwood.llm.jaccard_join import jaccard_join
from graftwood.llm.language_models import score_documents, train_ppm, train_unigrams
from graftwood.llm.main_text import extract_main_text
from graftwood.llm.packing import pack_documents, explode_pieces
from graftwood.llm.personal_data import find_personal_data
from graftwood.llm.quality_classifier import fit_quality_classifier, score_quality
from graftwood.llm.quality_rules import apply_quality_rules
from graftwood.llm.sentence_pieces import encode_pieces, load_vocabulary
from graftwood.llm.spelling_variants import group_spelling_variants
from graftwood.llm.text_statistics import COUNTS
from graftwood.llm.token_ids import TextEncoder
from graftwood.llm.url_rules import (
    ALLOW,
    BLOCK,
    apply_url_rules,
    compile_pattern_rules,
    compile_site_rules,
)
from graftwood.llm.vector_codes import encode_vectors, train_codebooks
from graftwood.llm.warc import read_archives, write_archives
from graftwood.operators.lookups import join_lookup
from graftwood.operators.small_tables import create_local_df
from graftwood.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"

# Crawl policy: rules for site sections, then URL patterns for pages that have no prose or are unsuitable for training.
SITE_RULES = (
    (BLOCK, "net/"),
    (ALLOW, "example.net/en/"),
    (BLOCK, "example.com/de/"),
    (ALLOW, "org/fr/"),
)
PATTERN_RULES = (
    (BLOCK, "||ads."),
    (BLOCK, "||tracking."),
    (BLOCK, "/banners/"),
    (BLOCK, "/login^"),
    (BLOCK, "/signup^"),
    (BLOCK, "/cart^"),
    (BLOCK, "/checkout^"),
    (BLOCK, "/search?*q="),
    (BLOCK, "^sessionid="),
    (BLOCK, "^replytocom="),
    (BLOCK, "^casino^"),
    (BLOCK, "^porn^"),
    (BLOCK, ".exe|"),
    (BLOCK, ".zip|"),
    (ALLOW, "/wiki/casino^"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


@with_small_batches
def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it is kept after removing its source's boilerplate lines."""
    evaluated = apply_quality_rules(
        read_corpus_table(spark, data_dir, "documents").select(
            "doc_id", "text", "source"
        )
    )
    return evaluated.select(
        "doc_id",
        *COUNTS.names,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_kept_words",
        "depleted",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path and verdict, with the site ``rule`` or URL ``pattern`` that determined it."""
    schema = "action string, rule string"
    sites, patterns = (
        create_local_df(spark, rules, schema) for rules in (SITE_RULES, PATTERN_RULES)
    )
    evaluated = apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"),
        compile_site_rules(sites).union(compile_pattern_rules(patterns)),
    )
    rule = col("rule")
    is_site_rule = rule.isin([site for _, site in SITE_RULES])
    site = when(is_site_rule, rule).alias("rule")
    pattern = when(~is_site_rule, rule).alias("pattern")
    return evaluated.select("page_id", "host", "path", site, "verdict", pattern)


@with_small_batches
def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of the validated spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return find_personal_data(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in VALIDATED_KINDS
        ),
        sha2(format_spans(filter_spans(*VALIDATED_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


@with_small_batches
def piece_encodings(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Return each document's token ids and whether they decode back to the original text."""
    return encode_and_verify(
        read_corpus_table(spark, data_dir, "documents"), model_file
    )


def encode_and_verify(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Compute the :func:`piece_encodings` rows for ``docs``. The default model is ``PIECE_MODEL`` in $TOKENIZER_DIR."""
    vocabulary = load_vocabulary(
        model_file or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )
    encoded = encode_pieces(docs.select("doc_id", "text"), vocabulary, verify=True)
    n_tokens = size("token_ids").cast("bigint").alias("n_tokens")
    return encoded.select(
        "doc_id", "token_ids", n_tokens, "n_fallback", "log_score", "round_trip"
    )


@with_small_batches
def archived_captures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC files under ``archives``, index them under ``index``, and return each page's entry."""
    output = Output.claim(spark, output_dir)
    write_archives(read_corpus_table(spark, data_dir, "pages"), output.path("archives"))
    captures = read_archives(spark, output.path("archives"), payloads=False).drop(
        "payload"
    )
    return output.write_table("index", index_captures(captures)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "position",
        "capture_no",
    )


@with_small_batches
def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under PPM and word unigram models trained on six of seven folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, 7)
    unigrams = train_unigrams(docs.filter(~is_held_out))
    ppm = train_ppm(docs.filter(~is_held_out))
    return score_documents(docs, ppm, unigrams).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(unigrams.reader.total).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "n_symbols",
    )


@with_small_batches
def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


@with_small_batches
def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (5-word shingles, Jaccard threshold 0.75)."""
    return jaccard_join(read_corpus_table(spark, data_dir, "documents"))


@with_small_batches
def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, matched items and position of each document's benchmark overlap, with a contamination flag."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, table_name)
        for table_name in ("documents", "benchmark")
    )
    item_ids = sort_array(col("items").cast("array<string>"))
    return find_contamination(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("bigint").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
        get(
            F.filter("matches", lambda match: match.length == col("longest_match")), 0
        ).start.alias("match_start"),
    )


@with_small_batches
def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality with a classifier trained on the labels of two thirds of the documents."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    is_held_out = _in_fold(1, 3)
    model = fit_quality_classifier(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_quality(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


@with_small_batches
def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece's position and token id checksum.

    The default tokenizer is ``PACKING_TOKENIZER`` in $TOKENIZER_DIR.
    """
    encoder = TextEncoder(
        tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], PACKING_TOKENIZER)
    )
    pieces = explode_pieces(
        pack_documents(read_corpus_table(spark, data_dir, "documents"), encoder)
    )
    checksum = crc32("tokens").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "n_padding",
    )


@with_small_batches
def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word in the documents to the more frequent spelling it is a variant of, and to that chain's root."""
    return group_spelling_variants(read_corpus_table(spark, data_dir, "documents"))


@with_small_batches
def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's 16-byte code in hex, its quantization error, its label's total and the codebook digest.

    Null labels form a single group, and a total that overflows 64 bits is null.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    codebooks = train_codebooks(embeddings)
    encoded = checkpoint(encode_vectors(embeddings, codebooks).drop("embedding"))
    label_error = (
        F.sum(col("error").cast("decimal(38, 0)"))
        .try_cast("bigint")
        .alias("label_error")
    )
    return join_lookup(
        encoded, encoded.groupBy("label").agg(label_error), ["label"]
    ).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(codebooks.sha256()).alias("codebooks_sha256"),
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
