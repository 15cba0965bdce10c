"""Jobs that evolve the stored tree pool. Each scans the flows at most twice, regardless of the generation count."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode, lit, when

from graftwood.folders import Output
from graftwood.functions.draws import portable_hash
from graftwood.functions.numbers import safe_divide, sum_if
from graftwood.functions.trees import SIDES
from graftwood.operators.evolution import (
    Generation,
    breed,
    evolve,
    sort_by_fitness,
    select,
    build_weighted_model,
)
from graftwood.operators.experiment import (
    Stage,
    Trial,
    evolve_trials,
    compute_stage_confusion,
)
from graftwood.operators.gene_pool import FitnessCounts, GenePool
from graftwood.operators.metrics import SUMMARY_METRICS, is_right
from graftwood.operators.small_tables import create_index_df, create_local_df
from graftwood.operators.tree_audit import extract_leaf_rules, format_rule
from graftwood.plans.publishing import publish
from graftwood.settings import GENERATIONS, POPULATION_SIZE, SEED
from graftwood.sources.inputs import read_valid_flows
from graftwood.sources.tables import read_table

_PROGRESS_SCHEMA = "accepted int, best_fitness bigint, total_fitness bigint"


def accept_offspring(
    spark: SparkSession, data_dir: str, size: int = POPULATION_SIZE
) -> DataFrame:
    """Evaluate every graft among the selected trees, accepting children strictly fitter than the recipient."""
    counts = _load_pool_fitness(spark, data_dir)
    parents = [
        member
        for member in select(counts, size).survivors
        if counts.pool.can_graft(member.genome)
    ]
    grafts = [
        (parent, donor, side)
        for parent, donor in permutations(parents, 2)
        for side in SIDES
    ]
    fitness = counts.fitness(
        [parent.genome.grafted(side, donor.genome) for parent, donor, side in grafts]
    )
    rows = [
        (parent.tree_no, donor.tree_no, side, parent.fitness, child_fitness)
        for (parent, donor, side), child_fitness in zip(grafts, fitness)
    ]
    schema = "tree_no bigint, donor_no bigint, side string, parent_fitness bigint, child_fitness bigint"
    return create_local_df(spark, rows, schema).withColumn(
        "accepted", col("child_fitness") > col("parent_fitness")
    )


def select_survivors(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Run one generation over the whole pool and return the selection outcome of every parent and child."""
    counts = _load_pool_fitness(spark, data_dir)
    initial = select(counts)
    generation = breed(counts, initial, seed)
    ranked_members = [
        *enumerate(sort_by_fitness([*initial.survivors, *generation.accepted]), 1),
        *((None, child) for child in generation.refused),
    ]
    rows = [
        (member.tree_no, member.parent_no, member.fitness, rank)
        for rank, member in ranked_members
    ]
    rank = col("place")
    outcome = (
        when(rank.isNull(), "refused")
        .when(rank <= len(initial.survivors), "survives")
        .otherwise("dropped")
    )
    trees = create_local_df(
        spark, rows, "tree_no bigint, parent_no bigint, fitness bigint, place int"
    )
    return trees.select(
        "tree_no", "parent_no", "fitness", outcome.alias("fate"), "place"
    )


def evolve_population(
    spark: SparkSession,
    data_dir: str,
    size: int = POPULATION_SIZE,
    generations: int = GENERATIONS,
    seed: int = SEED,
) -> DataFrame:
    """Evolve the population and return each generation's survivors with their rank, fitness and parents."""
    counts = _load_pool_fitness(spark, data_dir)
    rows = [
        (
            generation.number,
            member.tree_no,
            rank,
            member.fitness,
            member.born,
            member.parent_no,
            member.donor_no,
        )
        for generation in evolve(counts, select(counts, size), generations, seed)
        for rank, member in enumerate(generation.survivors, 1)
    ]
    schema = "generation int, tree_no bigint, place int, fitness bigint, born int, parent_no bigint, donor_no bigint"
    return create_local_df(spark, rows, schema)


def describe_population(
    spark: SparkSession,
    data_dir: str,
    size: int = POPULATION_SIZE,
    generations: int = GENERATIONS,
    seed: int = SEED,
) -> DataFrame:
    """Return the accuracy and decision rules of every tree before and after evolution, one row per leaf."""
    counts = _load_pool_fitness(spark, data_dir)
    models = [
        build_weighted_model(counts.pool, generation).withColumn(
            "generation", lit(generation.number)
        )
        for generation in evolve(counts, select(counts, size), generations, seed)
        if generation.number in (0, generations)
    ]
    return extract_leaf_rules(
        reduce(DataFrame.unionByName, models), ["generation", "tree_no", "weight"]
    ).select(
        "generation",
        "tree_no",
        safe_divide("weight", lit(counts.examples.count())).alias("accuracy"),
        "node_pos",
        format_rule().alias("rule"),
    )


def evolve_each_forest(
    spark: SparkSession, data_dir: str, generations: int = GENERATIONS, seed: int = SEED
) -> DataFrame:
    """Evolve each stored forest separately, tracking fitness and correct ensemble predictions per generation."""
    counts = _load_pool_fitness(spark, data_dir)
    forests = counts.pool.trees.forests()
    counts.count_ahead(*forests.values())
    history = [
        (forest_no, generation)
        for forest_no, tree_nos in forests.items()
        for generation in evolve(
            counts, select(counts, among=tree_nos), generations, seed
        )
    ]
    rows = [
        (ballot_no, forest_no, generation.number, *_summarize_progress([generation]))
        for ballot_no, (forest_no, generation) in enumerate(history)
    ]
    correct_counts = _count_correct_predictions(
        counts, [generation for _, generation in history]
    )
    return (
        create_local_df(
            spark,
            rows,
            f"ballot_no int, forest_no int, generation int, {_PROGRESS_SCHEMA}",
        )
        .join(correct_counts, "ballot_no", "left")
        .withColumn("ensemble_right", coalesce("n", lit(0)))
        .drop(*correct_counts.columns)
    )


def evolve_many_seeds(
    spark: SparkSession,
    data_dir: str,
    num_seeds: int = 10,
    size: int = POPULATION_SIZE,
    generations: int = GENERATIONS,
) -> DataFrame:
    """Repeat the evolution with seeds 1 to ``num_seeds`` to distinguish real gains from donor sampling noise."""
    counts = _load_pool_fitness(spark, data_dir)
    initial = select(counts, size)
    histories = {
        seed: list(evolve(counts, initial, generations, seed))
        for seed in range(1, num_seeds + 1)
    }
    # ballot_no is 0 for the initial generation and equals the seed for each final generation.
    correct_counts = _count_correct_predictions(
        counts, [initial, *(history[-1] for history in histories.values())]
    )
    progress = create_local_df(
        spark,
        [(seed, *_summarize_progress(history)) for seed, history in histories.items()],
        f"seed int, {_PROGRESS_SCHEMA}",
    )
    is_initial = col("ballot_no") == 0
    return (
        progress.withColumn("ballot_no", explode(array(lit(0), "seed")))
        .join(correct_counts, "ballot_no", "left")
        .groupBy(*progress.columns)
        .agg(
            sum_if(is_initial).alias("right_before"),
            sum_if(~is_initial).alias("right_after"),
        )
    )


def evolve_with_validation(
    spark: SparkSession,
    data_dir: str,
    validation_percent: float = 50,
    size: int = POPULATION_SIZE,
    generations: int = GENERATIONS,
    seed: int = SEED,
) -> DataFrame:
    """Evolve on a validation split and report validation and test accuracy to measure selection bias."""
    flows = read_valid_flows(spark, data_dir)
    is_validation = (
        portable_hash(lit(seed), col("flow_id")) % 10_000 < validation_percent * 100
    )
    counts = FitnessCounts(
        GenePool(read_table(spark, data_dir, "pool_nodes")), flows.filter(is_validation)
    )
    stages = [
        Stage.of_generation(generation)
        for generation in evolve(counts, select(counts, size), generations, seed)
    ]

    def compute_accuracy(split_id: int) -> Column:
        return safe_divide(
            sum_if((col("part") == split_id) & is_right()),
            sum_if(col("part") == split_id),
        )

    accuracies = (
        compute_stage_confusion(counts.pool, stages, flows, part=is_validation)
        .groupBy(col("ballot_no").alias("generation"))
        .agg(
            compute_accuracy(1).alias("validation_accuracy"),
            compute_accuracy(0).alias("test_accuracy"),
        )
    )
    return create_index_df(spark, len(stages), "generation").join(
        accuracies, "generation", "left"
    )


def evolve_and_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
    size: int = POPULATION_SIZE,
    generations: int = GENERATIONS,
    seed: int = SEED,
) -> DataFrame:
    """Evaluate each stored forest, the initial selection and every generation; write ``report`` and ``model``."""
    output = Output.claim(spark, output_dir, overwrite)
    flows = read_valid_flows(spark, data_dir)
    experiments = evolve_trials(
        [Trial(read_table(spark, data_dir, "pool_nodes"), size, generations)],
        flows,
        seed,
    )
    return publish(experiments, flows, [output]).select("stage", *SUMMARY_METRICS)


def _load_pool_fitness(spark: SparkSession, data_dir: str) -> FitnessCounts:
    return FitnessCounts(
        GenePool(read_table(spark, data_dir, "pool_nodes")),
        read_valid_flows(spark, data_dir),
    )


def _summarize_progress(history: Sequence[Generation]) -> tuple[int, int, int]:
    fitness = [member.fitness for member in history[-1].survivors]
    return (
        sum(len(generation.accepted) for generation in history),
        max(fitness),
        sum(fitness),
    )


def _count_correct_predictions(
    counts: FitnessCounts, generations: Sequence[Generation]
) -> DataFrame:
    """Count correct weighted-vote predictions as ``n`` per ``ballot_no``, the index into ``generations``."""
    confusion = compute_stage_confusion(
        counts.pool, [Stage.of_generation(gen) for gen in generations], counts.examples
    )
    return confusion.groupBy("ballot_no").agg(sum_if(is_right()).alias("n"))
