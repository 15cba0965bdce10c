"""Evolution that checkpoints every generation so it can be interrupted and resumed at any point."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from graftwood.folders import new_temp_path
from graftwood.functions.trees import NODE_COLUMNS
from graftwood.operators.evolution import (
    Generation,
    evolve,
    select,
    build_weighted_model,
)
from graftwood.operators.gene_pool import FitnessCounts, GenePool
from graftwood.operators.tree_audit import fingerprint
from graftwood.settings import GENERATIONS, POPULATION_SIZE, SEED
from graftwood.sources.inputs import read_valid_flows
from graftwood.sources.models import MODEL_SCHEMA
from graftwood.sources.parts import PartitionedTable
from graftwood.sources.tables import read_table


class IncompatibleStateError(ValueError):
    """Raised when a checkpoint was created with a different pool, settings or examples."""


def compute_pool_digest(nodes: DataFrame) -> list[int]:
    """Compute a fingerprint that identifies the pool in checkpoints, independent of row order."""
    return nodes.agg(fingerprint("tree_no", *NODE_COLUMNS)).first()[0]


def continue_evolution(
    nodes: DataFrame,
    examples: DataFrame,
    folder: str,
    until: int,
    size: int = POPULATION_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Advance the evolution checkpointed in ``folder`` to generation ``until`` and return that generation's model.

    Resumes from the last complete generation, or starts from the pool if there is none. Partially written
    generations are ignored. The result does not depend on when or how often the job was interrupted.
    """
    checkpoints = PartitionedTable(
        nodes.sparkSession, folder, f"{MODEL_SCHEMA}, settings string"
    )
    settings = json.dumps(
        {"size": size, "seed": seed, "pool": compute_pool_digest(nodes)}
    )
    completed = checkpoints.numbers()
    if completed:
        counts, start = _restore_generation(
            checkpoints.read(completed[-1:]), completed[-1], examples, settings
        )
    else:
        counts = FitnessCounts(GenePool(nodes), examples)
        start = select(counts, size)
    for generation in evolve(counts, start, until, seed):
        if generation.number not in completed:
            model = build_weighted_model(counts.pool, generation)
            checkpoints.add(
                generation.number, model.withColumn("settings", lit(settings))
            )
    return checkpoints.read([until]).drop("settings")


def resume_evolution(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pause_after: int = 3,
    generations: int = GENERATIONS,
    size: int = POPULATION_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Evolve the stored pool in two runs that share only checkpointed state, and return the final trees."""
    folder = output_dir or new_temp_path(spark, "generations")
    nodes = read_table(spark, data_dir, "pool_nodes")
    flows = read_valid_flows(spark, data_dir)
    continue_evolution(nodes, flows, folder, min(pause_after, generations), size, seed)
    return continue_evolution(
        nodes, flows, folder, generations, size, seed
    ).withColumnRenamed("weight", "fitness")


def _restore_generation(
    model: DataFrame, generation_no: int, examples: DataFrame, settings: str
) -> tuple[FitnessCounts, Generation]:
    """Restore a checkpointed generation as the new pool, since all later trees derive from its roots and branches."""
    pool = GenePool(model)
    roots = pool.trees.roots
    if mismatches := {root["settings"] for root in roots.values()} - {settings}:
        raise IncompatibleStateError(
            f"Generation {generation_no} was made with {mismatches.pop()}, not with {settings}"
        )
    counts = FitnessCounts(pool, examples)
    start = select(counts)._replace(number=generation_no)
    if any(
        member.fitness != roots[member.tree_no]["weight"] for member in start.survivors
    ):
        raise IncompatibleStateError(
            f"Generation {generation_no} was graded on other examples"
        )
    return counts, start
