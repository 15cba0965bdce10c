"""From raw documents to token ids: quality rules, near duplicates, decontamination, redaction and encoding.

Every stage takes a session, the previous stage's output, and the data folder. All but the last preserve the input
columns and update ``n_chars`` when they modify the text. Null text is treated as empty, null ids and duplicate rows
get no special handling, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from graftwood.folders import Output
from graftwood.functions.names import column_named
from graftwood.llm.batches import with_small_batches
from graftwood.llm.decontamination import decontaminate
from graftwood.llm.jaccard_join import drop_near_duplicates
from graftwood.llm.jobs import encode_and_verify, read_corpus_table
from graftwood.llm.personal_data import redact_personal_data
from graftwood.llm.quality_rules import apply_quality_rules


@with_small_batches
def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines, and drop documents that lose too much text or are short or repetitive.

    Texts are evaluated without truncation. Near duplicates that differ only in a short line, such as a byline, are left
    for the next stage to deduplicate. If one source has over ten versions with larger differences, their shared lines
    can be classified as boilerplate, in which case all of them are dropped here.
    """
    evaluated_df = apply_quality_rules(docs.select(_pack_row(docs), "text", "source"))
    return _unpack_row_with_text(evaluated_df.filter("kept"), col("clean_text"))


@with_small_batches
def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id per group. Texts are compared without truncation."""
    return drop_near_duplicates(docs)


@with_small_batches
def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents, of any length, in which at least 5% of the text overlaps the folder's benchmark."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


@with_small_batches
def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type throughout the full text. No documents are dropped."""
    return _unpack_row_with_text(
        redact_personal_data(docs.select(_pack_row(docs), "text")), col("text")
    )


@with_small_batches
def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's id, its token ids, and whether they decode back to its text. Texts are not truncated."""
    return encode_and_verify(docs)


STAGES = [
    ("quality_rules", keep_quality),
    ("jaccard_join", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("personal_data", redact),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on the folder's ``documents``. Each writes a Parquet table named after it for the next to read."""
    output = Output.claim(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = output.write_table(name, stage(spark, docs, sf_dir))
    return docs


def _pack_row(docs: DataFrame) -> Column:
    """Pack all columns into a struct to avoid name collisions with columns that an operator adds."""
    return struct(*map(column_named, docs.columns)).alias("row")


def _unpack_row_with_text(packed_df: DataFrame, text: Column) -> DataFrame:
    row = col("row").withField("text", text)
    if "n_chars" in packed_df.schema["row"].dataType.names:
        is_changed = text != col("row.text")
        row = row.withField(
            "n_chars", when(is_changed, length(text)).otherwise(col("row.n_chars"))
        )
    return packed_df.select(row.alias("row")).select("row.*")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for each stage's table")
    options = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus_pipeline").getOrCreate(),
        options.data_dir,
        options.output_dir,
    )
