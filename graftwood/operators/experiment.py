"""Run tree selection and evolution on forest pools and evaluate each stage. Experiments can share data passes."""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from graftwood.folders import checkpoint
from graftwood.functions.report_text import TIMES
from graftwood.functions.stages import forest_stage, generation_stage
from graftwood.functions.trees import MAX_TREES
from graftwood.operators.ensemble import Ensemble
from graftwood.operators.evolution import (
    Generation,
    Member,
    evolve,
    select,
    build_weighted_model,
)
from graftwood.operators.gene_pool import FitnessCounts, GenePool, Genome
from graftwood.operators.metrics import SUMMARY_METRICS, compute_summary_metrics
from graftwood.operators.report_writing import build_report_lines
from graftwood.operators.small_tables import create_local_df
from graftwood.operators.training import TrainingSet, union_pools, train_forests
from graftwood.operators.voting import Ballot, compute_ballot_confusion
from graftwood.settings import GENERATIONS, POPULATION_SIZE, SEED, ForestSettings

_STAGE_SCHEMA = "ballot_no int, trial_no int, stage string, n_trees int, best_fitness bigint, train_seconds double"


class Trial(NamedTuple):
    """Inputs to one experiment: the tree pool, population size, generation count and forest training time."""

    nodes: DataFrame
    size: int = POPULATION_SIZE
    generations: int = GENERATIONS
    forest_seconds: float = 0.0


class Stage(NamedTuple):
    """A voting ensemble and its training time. Votes are weighted by fitness if ``is_weighted`` is true."""

    name: str
    voters: Sequence[Member]
    is_weighted: bool
    train_seconds: float

    @classmethod
    def of_generation(cls, generation: Generation) -> Stage:
        return cls(
            generation_stage(generation.number),
            generation.survivors,
            True,
            generation.seconds,
        )


class Experiment(NamedTuple):
    """A completed run, with its forest, selection and generation stages and its initial and final populations."""

    pool: GenePool
    stages: Sequence[Stage]
    start: Generation
    final: Generation

    def model(self) -> DataFrame:
        return build_weighted_model(self.pool, self.final)


class StageEvaluation(NamedTuple):
    """Stage metadata and checkpointed confusion counts. ``trial_no`` is the experiment index."""

    stages: DataFrame
    counts: DataFrame
    pass_seconds: float

    def results(self) -> DataFrame:
        """Return one row per stage, in stage order, with its tree count, timings and metrics."""
        return (
            self.stages.join(
                compute_summary_metrics(self.counts, ["ballot_no", "test_seconds"]),
                "ballot_no",
                "left",
            )
            .withColumn("test_rows", coalesce("n", lit(0)))
            .repartition(1)
            .sortWithinPartitions("ballot_no")
            .select(
                "trial_no",
                "stage",
                "test_rows",
                "n_trees",
                "best_fitness",
                *TIMES,
                *SUMMARY_METRICS,
            )
        )

    def report(self) -> DataFrame:
        """Return the text report lines for all experiments."""
        return build_report_lines(
            self.counts.join(self.stages, "ballot_no"), ["trial_no", "stage", *TIMES]
        )


def train_trial(
    training: TrainingSet,
    forest: ForestSettings,
    num_forests: int,
    generations: int = GENERATIONS,
    seed: int = SEED,
) -> Trial:
    """Train a pool of forests in a single fit and return it as a trial."""
    start_time = time.perf_counter()
    nodes_df = train_forests(training, forest, num_forests, seed)
    return Trial(
        nodes_df,
        forest.population_size(num_forests),
        generations,
        time.perf_counter() - start_time,
    )


def evolve_trials(
    trials: Sequence[Trial], examples_df: DataFrame, seed: int = SEED
) -> list[Experiment]:
    """Select and evolve each trial's trees by fitness on ``examples_df``. Results match running each trial alone."""
    combined_pool = GenePool(
        union_pools([trial.nodes for trial in trials]), len(trials) * MAX_TREES
    )
    counts = FitnessCounts(combined_pool, examples_df)
    roots = counts.pool.trees.roots
    trial_tree_nos = [
        [tree_no for tree_no in roots if tree_no // MAX_TREES == index]
        for index in range(len(trials))
    ]
    start_time = time.perf_counter()
    counts.count_ahead(*trial_tree_nos)
    precompute_seconds = time.perf_counter() - start_time

    def run_trial(trial: Trial, tree_nos: list[int]) -> Experiment:
        if not tree_nos:
            raise ValueError("The pool has no trees")
        selected = select(counts, trial.size, tree_nos)
        initial_population = [
            member._replace(tree_no=member.tree_no % MAX_TREES)
            for member in selected.survivors
        ]
        initial_generation = Generation(
            0, initial_population, seconds=selected.seconds + precompute_seconds
        )
        history = list(evolve(counts, initial_generation, trial.generations, seed))
        forests = [
            Stage(
                forest_stage(forest_no),
                select(counts, among=members).survivors,
                False,
                trial.forest_seconds,
            )
            for forest_no, members in counts.pool.trees.forests(tree_nos).items()
        ]
        return Experiment(
            counts.pool,
            [*forests, *map(Stage.of_generation, history)],
            initial_generation,
            history[-1],
        )

    return list(map(run_trial, trials, trial_tree_nos))


def build_stage_ballots(
    pool: GenePool, stages: Sequence[Stage]
) -> tuple[Ensemble, list[Ballot]]:
    """Build a shared ensemble and per-stage vote weights, deduplicating trees so each is traversed only once."""
    tree_nos: dict[Genome, int] = {}
    ballots = [Counter() for _ in stages]
    for stage, ballot in zip(stages, ballots):
        for member in stage.voters:
            ballot[tree_nos.setdefault(member.genome, len(tree_nos))] += (
                member.fitness if stage.is_weighted else 1
            )
    return (
        Ensemble(
            pool.assemble({tree_no: genome for genome, tree_no in tree_nos.items()}),
            len(tree_nos),
        ),
        ballots,
    )


def compute_stage_confusion(
    pool: GenePool,
    stages: Sequence[Stage],
    examples_df: DataFrame,
    part: Column | None = None,
) -> DataFrame:
    """Compute confusion counts for all stages in a single pass. ``ballot_no`` is the stage index."""
    return compute_ballot_confusion(
        examples_df, *build_stage_ballots(pool, stages), part
    )


def evaluate_experiments(
    experiments: Sequence[Experiment], examples_df: DataFrame
) -> StageEvaluation:
    """Evaluate all stages of experiments that were evolved together in a single pass, timed as ``pass_seconds``.

    The data scan and tree traversal are shared across stages, so a stage's ``test_seconds`` covers only the task
    time spent aggregating its own votes.
    """
    stages = [
        (index, stage)
        for index, experiment in enumerate(experiments)
        for stage in experiment.stages
    ]
    start_time = time.perf_counter()
    counts_df = compute_stage_confusion(
        experiments[0].pool, [stage for _, stage in stages], examples_df
    )
    counts_df = checkpoint(
        counts_df.withColumn(
            "test_seconds", F.sum("seconds").over(Window.partitionBy("ballot_no"))
        )
    )
    pass_seconds = time.perf_counter() - start_time
    rows = [
        (ballot_no, trial_no, name, len(members), members[0].fitness, train_seconds)
        for ballot_no, (trial_no, (name, members, _, train_seconds)) in enumerate(
            stages
        )
    ]
    return StageEvaluation(
        create_local_df(examples_df.sparkSession, rows, _STAGE_SCHEMA),
        counts_df,
        pass_seconds,
    )
