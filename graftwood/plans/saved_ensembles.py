"""Jobs that process the saved ensembles of all runs at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from graftwood.folders import Output, checkpoint
from graftwood.operators.fitness import evaluate_trees_by_run, rank_by_fitness
from graftwood.operators.grafting import breed_by_run, sample_donors, graft
from graftwood.operators.lookups import join_lookup
from graftwood.operators.tree_audit import (
    SAVED_TREE_KEY,
    count_feature_usage,
    find_duplicate_trees,
    find_corrupt_trees,
    extract_leaf_rules,
    format_rule,
)
from graftwood.sources.inputs import read_valid_flows
from graftwood.sources.models import load_run_models, save_run_models
from graftwood.sources.tables import read_table


def saved_tree_fitness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate and rank each run's saved trees on that run's holdout flows."""
    fitness_df = evaluate_trees_by_run(
        read_table(spark, data_dir, "saved_nodes"),
        read_table(spark, data_dir, "stage_predictions"),
        read_valid_flows(spark, data_dir),
    )
    return fitness_df.withColumn("place", rank_by_fitness("run_id"))


def pair_donors(spark: SparkSession, data_dir: str, generation: int = 1) -> DataFrame:
    """Deterministically sample another tree from the same run as the donor for each side of every saved tree."""
    pairs = sample_donors(read_table(spark, data_dir, "saved_nodes"), generation)
    return pairs.select(*SAVED_TREE_KEY, "side", "donor_no")


def graft_branches(
    spark: SparkSession, data_dir: str, generation: int = 1
) -> DataFrame:
    """Return the nodes of every saved tree's two offspring, each with one root branch from its sampled donor."""
    nodes = read_table(spark, data_dir, "saved_nodes")
    return graft(nodes, sample_donors(nodes, generation)).drop("child_no")


def evolve_saved_ensembles(
    spark: SparkSession, data_dir: str, generation: int = 1
) -> DataFrame:
    """Evolve every saved ensemble for one more generation to find runs that stopped before converging."""
    return breed_by_run(
        read_table(spark, data_dir, "saved_nodes"),
        read_table(spark, data_dir, "stage_predictions"),
        read_valid_flows(spark, data_dir),
        generation,
    )


def describe_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Return the decision rules of all reachable leaves and write them as text to ``rules``, by tree, left to right."""
    output = Output.claim(spark, output_dir, overwrite)
    rules = checkpoint(extract_leaf_rules(read_table(spark, data_dir, "saved_nodes")))
    line = concat(
        lit("run "), "run_id", lit(" tree "), "tree_no", lit(": "), format_rule()
    )
    rules.orderBy(*SAVED_TREE_KEY, "turns").select(line).write.mode(output.mode).text(
        output.path("rules")
    )
    return rules


def model_roundtrip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Save the valid trees to the ``models`` store, then reload and return them.

    Corrupt trees are quarantined in ``unsound`` with the rejection reason.
    """
    output = Output.claim(spark, output_dir, overwrite)
    nodes = read_table(spark, data_dir, "saved_nodes")
    validated_df = join_lookup(nodes, find_corrupt_trees(nodes), SAVED_TREE_KEY, "left")
    output.write_table("unsound", validated_df.filter(col("reason").isNotNull()))
    save_run_models(
        validated_df.filter(col("reason").isNull()),
        output.path("models"),
        nodes.count(),
        output.mode,
    )
    return load_run_models(spark, output.path("models"))


def feature_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the features that the saved trees split on, with their split depths and threshold ranges."""
    return count_feature_usage(read_table(spark, data_dir, "saved_nodes"))


def duplicate_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trees within each saved ensemble. Duplicates slow down scoring and mask a loss of diversity."""
    return find_duplicate_trees(read_table(spark, data_dir, "saved_nodes"))
