"""Jobs that score flows with the stored tree pool."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from graftwood.folders import Output
from graftwood.operators.ensemble import Ensemble
from graftwood.operators.examples import is_sampled
from graftwood.operators.fitness import (
    compare_trees,
    compute_node_coverage,
    compute_gini_importance,
    evaluate_trees,
    select_fittest,
    rank_by_fitness,
    weight_fittest_trees,
)
from graftwood.operators.labels import deduplicate_flows
from graftwood.operators.voting import (
    classify,
    compute_precision_by_agreement,
    uniform_weights,
    compute_size_curve,
    get_stored_weights,
    vote,
)
from graftwood.settings import POPULATION_SIZE, SEED
from graftwood.sources.inputs import FLOW_KEY, load_pool, read_valid_flows
from graftwood.sources.models import load_model, save_model
from graftwood.sources.tables import read_table


def predict_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terminal node and predicted class for each valid flow and each tree in the pool."""
    return load_pool(spark, data_dir).stops(
        read_valid_flows(spark, data_dir), ["flow_id"]
    )


def majority_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each valid flow with each stored forest by unweighted majority vote."""
    pool = load_pool(spark, data_dir)
    weights_by_forest = {
        forest_no: uniform_weights(tree_nos)
        for forest_no, tree_nos in pool.forests().items()
    }
    return vote(
        read_valid_flows(spark, data_dir), pool, weights_by_forest, ["flow_id", "label"]
    ).select(
        "flow_id",
        col("ballot_no").alias("forest_no"),
        "label",
        "prediction",
        "votes",
        (col("margin") == 0).alias("tied"),
    )


def weighted_vote(
    spark: SparkSession, data_dir: str, size: int = POPULATION_SIZE
) -> DataFrame:
    """Classify each valid flow by a fitness-weighted vote of the fittest trees."""
    flows = read_valid_flows(spark, data_dir)
    ensemble = Ensemble(weight_fittest_trees(flows, load_pool(spark, data_dir), size))
    votes = vote(
        flows, ensemble, {0: get_stored_weights(ensemble)}, ["flow_id", "label"]
    )
    return votes.select("flow_id", "label", "prediction", "weight", "margin")


def vote_confidence(
    spark: SparkSession, data_dir: str, size: int = POPULATION_SIZE
) -> DataFrame:
    """Compute the precision of the weighted vote by predicted class and number of agreeing trees."""
    flows = read_valid_flows(spark, data_dir)
    return compute_precision_by_agreement(
        flows, Ensemble(weight_fittest_trees(flows, load_pool(spark, data_dir), size))
    )


def ensemble_size_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flows that the top k trees classify correctly, for every k, to help choose the ensemble size."""
    flows = read_valid_flows(spark, data_dir)
    pool = load_pool(spark, data_dir)
    return compute_size_curve(
        flows, Ensemble(weight_fittest_trees(flows, pool, len(pool.roots)))
    )


def tree_fitness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fitness and accuracy of each tree in the pool on the valid flows."""
    fitness_df = evaluate_trees(
        read_valid_flows(spark, data_dir), load_pool(spark, data_dir)
    )
    return fitness_df.select("tree_no", "forest_no", "n_flows", "fitness", "accuracy")


def sampled_tree_fitness(
    spark: SparkSession, data_dir: str, percent: float = 10, seed: int = SEED
) -> DataFrame:
    """Estimate the accuracy of each tree in the pool from a single shared random sample."""
    sample = read_valid_flows(spark, data_dir).filter(
        is_sampled(percent, "sample", FLOW_KEY, seed)
    )
    return evaluate_trees(sample, load_pool(spark, data_dir)).select(
        "tree_no",
        col("n_flows").alias("sample_size"),
        col("fitness").alias("sample_right"),
        col("accuracy").alias("est_accuracy"),
    )


def select_best_trees(
    spark: SparkSession, data_dir: str, size: int = POPULATION_SIZE
) -> DataFrame:
    """Select the fittest trees in the pool, which form the initial population for evolution."""
    selected = select_fittest(tree_fitness(spark, data_dir), size)
    return selected.select("place", "tree_no", "forest_no", "fitness", "accuracy")


def select_best_per_forest(
    spark: SparkSession, data_dir: str, per_forest: int = 2
) -> DataFrame:
    """Select the fittest trees in each forest, along with their overall rank in the pool."""
    ranked_df = tree_fitness(spark, data_dir).withColumn(
        "pool_place", rank_by_fitness()
    )
    selected = select_fittest(ranked_df, per_forest, "forest_no")
    return selected.select("forest_no", "place", "tree_no", "fitness", "pool_place")


def node_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flows that reach each node in the pool and their outcomes, to expose unused and inaccurate branches."""
    return compute_node_coverage(
        read_valid_flows(spark, data_dir), load_pool(spark, data_dir)
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Gini importance: each feature's share of the total impurity decrease across the pool's splits."""
    return compute_gini_importance(
        read_valid_flows(spark, data_dir), read_table(spark, data_dir, "pool_nodes")
    )


def tree_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pool diversity: how often any two trees agree, are both correct and are both wrong."""
    return compare_trees(read_valid_flows(spark, data_dir), load_pool(spark, data_dir))


def predict_unlabeled(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size: int = POPULATION_SIZE,
) -> DataFrame:
    """Save the fittest trees as ``model``, reload it, and classify every flow in the feed, ignoring its tag.

    The flows are written to ``classified`` with all their columns. Rerunning overwrites both outputs.
    """
    output = Output.claim(spark, output_dir, overwrite=True)
    weighted_nodes = weight_fittest_trees(
        read_valid_flows(spark, data_dir), load_pool(spark, data_dir), size
    )
    save_model(weighted_nodes, output.path("model"), output.mode)
    model = Ensemble(load_model(spark, output.path("model")))

    feed = deduplicate_flows(read_table(spark, data_dir, "flow_feed"))
    class_names = read_table(spark, data_dir, "traffic_classes").select(
        col("label").alias("prediction"), col("class_name").alias("predicted_name")
    )
    classified = classify(feed, model, feed.columns).join(
        class_names, "prediction", "left"
    )
    output_df = output.write_table(
        "classified", classified.select(*feed.columns, "prediction", "predicted_name")
    )
    return output_df.select("flow_id", "host", "prediction", "predicted_name")
