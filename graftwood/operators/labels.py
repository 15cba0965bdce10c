"""Map analyst tags on ingested flows to numeric class labels. Duplicate flows are counted once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, when

from graftwood.folders import checkpoint
from graftwood.functions.flows import normalize_class_name
from graftwood.functions.numbers import is_finite_vector, safe_divide
from graftwood.operators.ranking import number_rows
from graftwood.settings import BENIGN, FLOWS_SHAPE

WRITTEN = "written"


def deduplicate_flows(flows: DataFrame) -> DataFrame:
    """Deduplicate by ``flow_id``. Duplicates are identical, and each task deduplicates locally before the shuffle."""
    return flows.dropDuplicates(["flow_id"])


def get_flow_tags(flows: DataFrame) -> DataFrame:
    return flows.select(
        "flow_id", normalize_class_name(col("class_name")).alias("tag")
    ).distinct()


def with_label(flows: DataFrame, classes: DataFrame) -> DataFrame:
    """Add ``tag`` (the normalized ``class_name``) and its matching ``label`` from ``classes``."""
    return _join_labels(
        flows.withColumn("tag", normalize_class_name(col("class_name"))), classes
    )


def with_export_status(
    flows: DataFrame, classes: DataFrame, num_features: int = FLOWS_SHAPE.width
) -> DataFrame:
    """Add ``label`` and ``status``: untagged, unknown_class, bad_features, or written for a valid example."""
    status = (
        when(col("tag").isNull(), "untagged")
        .when(col("label").isNull(), "unknown_class")
        .when(~is_finite_vector(col("features"), num_features), "bad_features")
        .otherwise(WRITTEN)
    )
    return with_label(flows, classes).withColumn("status", status).drop("tag")


def index_tags(tagged_flows: DataFrame) -> DataFrame:
    """Assign each tag a dense, 0-based ``class_no`` by descending frequency, breaking ties by code point order."""
    counts = checkpoint(tagged_flows.groupBy("tag").agg(count("*").alias("n_flows")))
    ranked_tags = number_rows(counts, [], [desc("n_flows"), "tag"])
    return ranked_tags.select(
        "tag", (col("row_no") - 1).cast("int").alias("class_no"), "n_flows"
    )


def count_classes(flows: DataFrame, classes: DataFrame) -> DataFrame:
    """Compute flow counts and proportions at three levels: per tag, per tag kind and overall."""
    kind = (
        when(col("tag").isNull(), "untagged")
        .when(col("label").isNull(), "unknown")
        .when(col("label") == BENIGN, "benign")
        .otherwise("attack")
    )
    tag_counts = get_flow_tags(flows).groupBy("tag").agg(count("*").alias("n"))
    counts = checkpoint(
        _join_labels(tag_counts, classes).select(kind.alias("kind"), "tag", "n")
    )
    n_flows = coalesce(F.sum("n"), lit(0)).alias("n_flows")
    # Unlike a rollup, three separate aggregations produce a total row even when the input is empty.
    level_counts = [
        counts.groupBy(*keys).agg(n_flows).withColumn("level", lit(level))
        for level, keys in {
            "class": ["kind", "tag"],
            "kind": ["kind"],
            "total": [],
        }.items()
    ]
    share = safe_divide("n_flows", counts.agg(n_flows).scalar())
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), level_counts
    ).select("level", "kind", "tag", "n_flows", share.alias("share"))


def _join_labels(df: DataFrame, classes: DataFrame) -> DataFrame:
    return df.join(
        classes.select(col("class_name").alias("tag"), "label"), "tag", "left"
    )
