"""Jobs that load, label, profile and split the flows before training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, struct, when

from graftwood.concurrency import run_concurrently
from graftwood.folders import Output, checkpoint
from graftwood.operators.examples import (
    TEST,
    compute_bin_edges,
    is_sampled,
    profile_features,
    with_split,
)
from graftwood.operators.labels import (
    WRITTEN,
    count_classes,
    deduplicate_flows,
    get_flow_tags,
    index_tags,
    with_export_status,
)
from graftwood.operators.lookups import join_lookup
from graftwood.settings import FLOWS_SHAPE, SEED, TRAIN_PERCENT, DatasetShape
from graftwood.sources.inputs import FLOW_KEY, read_valid_flows
from graftwood.sources.labeled_csv import (
    LINE_KEY,
    REJECTIONS,
    fail_on_rejected,
    filter_rejected_lines,
    parse_valid_examples,
    with_verdict,
    write_labeled_csv,
)
from graftwood.sources.lines import read_lines
from graftwood.sources.tables import read_table, table_path


def audit_labeled_csv(
    spark: SparkSession,
    input_path: str,
    output_dir: str | None = None,
    overwrite: bool = False,
    strict: bool = False,
    shape: DatasetShape = FLOWS_SHAPE,
) -> DataFrame:
    """Validate labeled CSV files, or a table of their lines, and count lines by file and validation status.

    Lines that fail validation are written to ``rejected``. With ``strict``, they raise an error instead.
    """
    output = Output.claim(spark, output_dir, overwrite)
    # Include rejected lines in the grouping key so that a single pass retains them and only counts the rest.
    rejected_line = when(
        col("verdict").isin(*REJECTIONS), struct("line_no", "line")
    ).alias("rejected")
    line_counts = checkpoint(
        with_verdict(read_lines(spark, input_path), shape)
        .groupBy("file_name", "verdict", rejected_line)
        .agg(count("*").alias("n_lines"), F.min("line_no").alias("first_line"))
    )
    lines = line_counts.dropna(subset="rejected").select(
        "*", "rejected.*", explode(sequence(lit(1), "n_lines"))
    )
    if strict:
        fail_on_rejected(lines)
    output.write_table("rejected", filter_rejected_lines(lines))
    return line_counts.groupBy("file_name", "verdict").agg(
        F.sum("n_lines").alias("n_lines"), F.min("first_line").alias("first_line")
    )


def scan_labeled_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Count the ``flow_lines`` rows by file and validation status: header, valid, or a rejection reason."""
    return audit_labeled_csv(
        spark, table_path(data_dir, "flow_lines"), output_dir, overwrite, strict
    )


def labeled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid CSV lines into typed examples. The last field is the label and the others are the features."""
    examples = parse_valid_examples(
        with_verdict(read_table(spark, data_dir, "flow_lines"))
    )
    return examples.select(*LINE_KEY, "features", "label")


def prepare_labeled_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the feed's tagged flows as labeled CSV input for a run, and return each flow's export status.

    Examples are written to ``csv`` and all other flows to ``set_aside``. Rerunning overwrites both.
    """
    output = Output.claim(spark, output_dir, overwrite=True)
    feed = with_export_status(
        read_table(spark, data_dir, "flow_feed"),
        read_table(spark, data_dir, "traffic_classes"),
    )
    is_exportable = col("status") == WRITTEN
    run_concurrently(
        spark,
        lambda: write_labeled_csv(
            deduplicate_flows(feed.filter(is_exportable)),
            output.path("csv"),
            mode=output.mode,
        ),
        lambda: output.write_table(
            "set_aside", deduplicate_flows(feed.filter(~is_exportable))
        ),
    )
    return feed.select("flow_id", "status", "label").distinct()


def encode_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Index the feed's tags by descending frequency and add the class index to each tagged flow.

    The mapping is saved as ``class_numbers``.
    """
    output = Output.claim(spark, output_dir, overwrite)
    tagged_flows = get_flow_tags(read_table(spark, data_dir, "flow_feed")).filter(
        col("tag").isNotNull()
    )
    tag_mapping = output.write_table("class_numbers", index_tags(tagged_flows))
    return join_lookup(tagged_flows, tag_mapping.select("tag", "class_no"), ["tag"])


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's flows by tag, with subtotals for benign, attack, unknown and untagged, and a grand total."""
    return count_classes(
        read_table(spark, data_dir, "flow_feed"),
        read_table(spark, data_dir, "traffic_classes"),
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature's invalid values and range to detect broken or constant features before a run."""
    return profile_features(read_table(spark, data_dir, "labeled_flows"))


def feature_bin_edges(
    spark: SparkSession, data_dir: str, num_bins: int = 100
) -> DataFrame:
    """Compute approximate quantile bin edges per feature. Duplicate edges indicate that fewer bins would suffice."""
    return compute_bin_edges(read_valid_flows(spark, data_dir), num_bins)


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    train_percent: float = TRAIN_PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """Assign each valid flow to the training or test set using a reproducible random split."""
    flows = with_split(
        read_valid_flows(spark, data_dir), FLOW_KEY, train_percent, seed=seed
    )
    return flows.select("flow_id", "label", "split")


def split_keyless_lines(
    spark: SparkSession,
    data_dir: str,
    train_percent: float = TRAIN_PERCENT,
    validation_percent: float = 15,
    seed: int = SEED,
) -> DataFrame:
    """Split valid CSV lines into train, validation and test sets by text, so duplicates cannot leak across sets."""
    examples = parse_valid_examples(
        with_verdict(read_table(spark, data_dir, "flow_lines"))
    )
    return with_split(
        examples, ["line"], train_percent, validation_percent, seed
    ).select(*LINE_KEY, "label", "split")


def labeled_fraction(
    spark: SparkSession,
    data_dir: str,
    labeled_percent: float = 10,
    train_percent: float = TRAIN_PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """Simulate label scarcity by marking a random sample of training flows as labeled and the rest as withheld."""
    role = (
        when(col("split") == TEST, TEST)
        .when(is_sampled(labeled_percent, "labeled", FLOW_KEY, seed), "labeled")
        .otherwise("withheld")
    )
    flows = with_split(
        read_valid_flows(spark, data_dir), FLOW_KEY, train_percent, seed=seed
    )
    return flows.select("flow_id", "label", role.alias("role"))
