"""Jobs that train standard random forests."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    floor,
    get,
    lit,
    row_number,
)

from graftwood.concurrency import run_concurrently
from graftwood.folders import Output
from graftwood.functions.numbers import safe_divide, sum_if
from graftwood.functions.trees import MAX_TREES, depth
from graftwood.operators.ensemble import Ensemble
from graftwood.operators.examples import (
    TEST,
    TRAIN,
    is_sampled,
    side,
    filter_valid_examples,
    with_split,
)
from graftwood.operators.fitness import evaluate_trees
from graftwood.operators.metrics import is_right
from graftwood.operators.small_tables import create_local_df
from graftwood.operators.training import union_pools, train_forests, training_set
from graftwood.operators.voting import (
    compute_ballot_confusion,
    classify,
    uniform_weights,
)
from graftwood.settings import SEED, ForestSettings, DatasetShape
from graftwood.sources.inputs import FLOW_KEY, read_valid_flows
from graftwood.sources.tables import SCHEMAS, read_table

EMBEDDINGS_SHAPE = DatasetShape(width=64, classes=10)
LABELED_PERCENTS = (1, 10, 50, 100)

# Hyperparameter variations to compare. Each overrides at most one default setting.
VARIATIONS = {
    "base": {},
    "entropy": {"impurity": "entropy"},
    "depth_0": {"max_depth": 0},
    "depth_8": {"max_depth": 8},
    "bins_32": {"max_bins": 32},
    "subset_all": {"feature_subset": "all"},
    "subset_log2": {"feature_subset": "log2"},
    "subset_onethird": {"feature_subset": "onethird"},
}


def train_forest(
    spark: SparkSession,
    data_dir: str,
    settings: ForestSettings = ForestSettings(),
    seed: int = SEED,
) -> DataFrame:
    """Train one random forest on all valid flows and return it in the node table format that other jobs read."""
    flows = read_table(spark, data_dir, "labeled_flows")
    with training_set(
        filter_valid_examples(flows), FLOW_KEY, size=flows.count(), exact=False
    ) as training:
        return train_forests(training, settings, seed=seed).drop("forest_no")


def train_forest_pool(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
    num_forests: int = 5,
    settings: ForestSettings = ForestSettings(),
    seed: int = SEED,
) -> DataFrame:
    """Train a pool of forests, save it as the ``pool_nodes`` table, and evaluate each tree on the test set."""
    output = Output.claim(spark, output_dir, overwrite)
    flows = with_split(read_valid_flows(spark, data_dir), FLOW_KEY, seed=seed)
    with training_set(side(flows, TRAIN), FLOW_KEY) as training:
        nodes = output.write_table(
            "pool_nodes.parquet", train_forests(training, settings, num_forests, seed)
        )
    tree_sizes = nodes.groupBy("tree_no").agg(
        count("*").cast("int").alias("n_nodes"), depth(F.max("node_pos")).alias("depth")
    )
    metrics = evaluate_trees(side(flows, TEST), Ensemble(nodes)).join(
        tree_sizes, "tree_no"
    )
    return metrics.select(
        "tree_no",
        "forest_no",
        "n_nodes",
        "depth",
        col("n_flows").alias("test_rows"),
        "fitness",
    )


def scarce_label_curve(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Compute a learning curve of accuracy by percentage of labeled training flows; null for an empty sample."""
    flows = with_split(read_valid_flows(spark, data_dir), FLOW_KEY, seed=seed)
    sample_filters = [
        (col("split") == TRAIN) & is_sampled(pct, "labeled", FLOW_KEY, seed)
        for pct in LABELED_PERCENTS
    ]
    test_rows, *train_sizes = flows.agg(
        *map(count_if, [col("split") == TEST, *sample_filters])
    ).first()

    def train_on_sample(sample_filter: Column, train_size: int) -> DataFrame:
        if not train_size:
            return create_local_df(spark, [], SCHEMAS["pool_nodes"])
        with training_set(
            flows.filter(sample_filter), FLOW_KEY, size=train_size
        ) as training:
            return train_forests(training, seed=seed)

    forests = run_concurrently(
        spark,
        *[
            partial(train_on_sample, *sample)
            for sample in zip(sample_filters, train_sizes)
        ],
    )
    rows = [
        (index, *sample, test_rows)
        for index, sample in enumerate(zip(LABELED_PERCENTS, train_sizes))
    ]
    return (
        create_local_df(
            spark,
            rows,
            "forest_no int, labeled_percent int, train_rows bigint, test_rows bigint",
        )
        .join(
            _evaluate_forests(forests, side(flows, TEST)).select(
                "forest_no", "accuracy"
            ),
            "forest_no",
            "left",
        )
        .drop("forest_no")
    )


def tune_tree_settings(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Rank forests by accuracy on the same split, varying one hyperparameter at a time from the defaults."""
    flows = with_split(read_valid_flows(spark, data_dir), FLOW_KEY, seed=seed)
    configs = [
        replace(ForestSettings(), **overrides) for overrides in VARIATIONS.values()
    ]
    with training_set(side(flows, TRAIN), FLOW_KEY) as training:
        forests = run_concurrently(
            spark,
            *[
                partial(train_forests, training, config, seed=seed)
                for config in configs
            ],
        )
    rank = row_number().over(Window.orderBy(desc("accuracy"), "setting"))
    return (
        create_local_df(spark, enumerate(VARIATIONS), "forest_no int, setting string")
        .join(_evaluate_forests(forests, side(flows, TEST)), "forest_no")
        .select("setting", "n_nodes", "test_rows", "accuracy", rank.alias("place"))
    )


def forest_on_embeddings(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Train a forest on ``embeddings``, which has its own feature and class counts, and classify every valid row."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "features", col("embedding").cast("array<double>")
    )
    examples = with_split(
        filter_valid_examples(vectors, EMBEDDINGS_SHAPE), ["vec_id"], seed=seed
    )
    with training_set(side(examples, TRAIN), ["vec_id"], EMBEDDINGS_SHAPE) as training:
        forest = Ensemble(train_forests(training, seed=seed))
    return classify(
        examples, forest, ["vec_id", "label", "split"], EMBEDDINGS_SHAPE.width
    )


def _evaluate_forests(forests: Sequence[DataFrame], examples: DataFrame) -> DataFrame:
    """Compute each forest's node count and majority-vote accuracy in one pass. ``forest_no`` indexes ``forests``."""
    pool = Ensemble(
        union_pools(forests).withColumn("forest_no", floor(col("tree_no") / MAX_TREES))
    )
    trees_by_forest = pool.forests()
    metrics = (
        compute_ballot_confusion(
            examples,
            pool,
            [uniform_weights(tree_nos) for tree_nos in trees_by_forest.values()],
        )
        .groupBy(
            get(lit(list(trees_by_forest)).cast("array<int>"), "ballot_no").alias(
                "forest_no"
            )
        )
        .agg(
            F.sum("n").alias("test_rows"),
            safe_divide(sum_if(is_right()), F.sum("n")).alias("accuracy"),
        )
    )
    node_counts = pool.nodes.groupBy("forest_no").agg(
        count("*").cast("int").alias("n_nodes")
    )
    return node_counts.join(metrics, "forest_no", "left").fillna(0, ["test_rows"])
