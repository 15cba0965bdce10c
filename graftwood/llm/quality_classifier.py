"""Score document quality with gradient-boosted trees trained on text statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from graftwood.llm.batches import Columns, add_columns, flatten_lists, to_list_array
from graftwood.llm.boosting import BoostedTrees, BoostingSettings, fit_trees
from graftwood.llm.text_statistics import FEATURES, TextStatistics
from graftwood.llm.words import to_utf8_bytes
from graftwood.operators.lookups import join_lookup

MAX_EXAMPLES = 100_000
_SAMPLING_BUCKETS = 2**40

_FEATURES_SCHEMA = pa.schema({"features": pa.list_(pa.float32())})
_SCORES_SCHEMA = pa.schema({"score": pa.float64()})


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    settings: BoostingSettings = BoostingSettings(),
    max_examples: int = MAX_EXAMPLES,
    label: str = "quality",
) -> BoostedTrees:
    """Train a binary classifier on features of ``text`` alone, with 0/1 ``labels`` joined on ``doc_id``.

    Training uses a hash-based sample of at most ``max_examples`` labelled documents, which bounds memory and makes the
    result independent of row order. Null ids and labels other than 0 and 1 are ignored, duplicate rows count once, and
    a document with both labels gets a label of 0.5. With no training examples, every score is 0.5.
    """
    sample_bucket = pmod(xxhash64("doc_id"), lit(_SAMPLING_BUCKETS))
    valid_labels = labels.filter(col("doc_id").isNotNull() & col(label).isin(0, 1))
    sample_fraction = min(max_examples / max(valid_labels.count(), 1), 1)
    sampled_labels = (
        valid_labels.filter(sample_bucket < sample_fraction * _SAMPLING_BUCKETS)
        .groupBy("doc_id")
        .agg(((F.min(label) + F.max(label)) / 2).alias("label"))
    )
    features_df = add_columns(
        join_lookup(docs.select("doc_id", "text"), sampled_labels, ["doc_id"]),
        _compute_features,
        _FEATURES_SCHEMA,
        "text",
    )
    examples = (
        features_df.drop("text")
        .distinct()
        .orderBy(sample_bucket, "doc_id", "features")
        .limit(max_examples)
        .toArrow()
    )
    features = flatten_lists(examples["features"])[0].reshape(-1, len(FEATURES))
    return fit_trees(features, np.asarray(examples["label"], float), settings)


def score_quality(
    docs: DataFrame, model: BoostedTrees, text: str = "text"
) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``, which is 1 if the score is at least 0.5.

    Texts are scored map-side without truncation, using memory proportional to their length. A null text is scored as
    an empty one, whose statistics are all zero.
    """

    def score_batch(texts: pa.Array) -> Columns:
        return {
            "score": model.probabilities(
                TextStatistics(to_utf8_bytes(texts)).features()
            )
        }

    return add_columns(docs, score_batch, _SCORES_SCHEMA, text).withColumn(
        "predicted", (col("score") >= 0.5).cast("int")
    )


def _compute_features(texts: pa.Array) -> Columns:
    features = TextStatistics(to_utf8_bytes(texts)).features()
    return {
        "features": to_list_array(
            features.ravel(), np.full(len(features), len(FEATURES))
        )
    }
