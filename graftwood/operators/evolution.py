"""Selection and evolution of a single population.

:class:`~graftwood.operators.gene_pool.FitnessCounts` handles all processing of the examples. Each generation
then only compares two fitness values per child, regardless of the dataset size.
"""

from __future__ import annotations

import time
from collections.abc import Collection, Iterable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from graftwood.functions.draws import portable_hash_values
from graftwood.functions.trees import MAX_TREES, SIDES
from graftwood.operators.gene_pool import FitnessCounts, GenePool, Genome
from graftwood.operators.grafting import make_child_tree_no, donor_position
from graftwood.settings import SEED


class Member(NamedTuple):
    """A tree in a population. Pool trees belong to generation 0 and have no parents."""

    tree_no: int
    genome: Genome
    fitness: int = 0
    born: int = 0
    parent_no: int | None = None
    donor_no: int | None = None


class Generation(NamedTuple):
    """A generation's survivors, sorted by descending fitness, and its accepted and rejected children."""

    number: int
    survivors: Sequence[Member]
    accepted: Sequence[Member] = ()
    refused: Sequence[Member] = ()
    seconds: float = 0.0


def sort_by_fitness(members: Iterable[Member]) -> list[Member]:
    return sorted(members, key=lambda member: (-member.fitness, member.tree_no))


def evaluate_members(counts: FitnessCounts, members: Sequence[Member]) -> list[Member]:
    """Return copies of the members with their fitness computed from ``counts``."""
    scores = counts.fitness([member.genome for member in members])
    return [member._replace(fitness=score) for member, score in zip(members, scores)]


def select(
    counts: FitnessCounts, size: int | None = None, among: Collection[int] | None = None
) -> Generation:
    """Build generation 0 from the ``size`` fittest pool trees, optionally restricted to those in ``among``."""
    start_time = time.perf_counter()
    among = counts.pool.trees.roots if among is None else among
    counts.count_ahead(among)
    candidates = [Member(tree_no, Genome.of_pool_tree(tree_no)) for tree_no in among]
    survivors = sort_by_fitness(evaluate_members(counts, candidates))[:size]
    counts.count_ahead([member.tree_no for member in survivors])
    return Generation(0, survivors, seconds=time.perf_counter() - start_time)


def breed(counts: FitnessCounts, previous: Generation, seed: int = SEED) -> Generation:
    """Produce the next generation.

    For each tree and side, a child is created by grafting a branch from a random donor. Children strictly fitter
    than their recipient are added, and the population is truncated to its original size. Parents are never modified.
    """
    start_time = time.perf_counter()
    generation_no = previous.number + 1
    parents = {member.tree_no: member for member in sorted(previous.survivors)}
    children = evaluate_members(
        counts,
        list(_children(counts.pool, list(parents.values()), generation_no, seed)),
    )
    accepted = [
        child for child in children if child.fitness > parents[child.parent_no].fitness
    ]
    rejected = [
        child for child in children if child.fitness <= parents[child.parent_no].fitness
    ]
    survivors = sort_by_fitness([*parents.values(), *accepted])[: len(parents)]
    return Generation(
        generation_no, survivors, accepted, rejected, time.perf_counter() - start_time
    )


def evolve(
    counts: FitnessCounts, initial: Generation, max_generation: int, seed: int = SEED
) -> Iterator[Generation]:
    """Yield ``initial``, then each subsequent generation up to and including ``max_generation``."""
    generation = initial
    yield generation
    while generation.number < max_generation:
        generation = breed(counts, generation, seed)
        yield generation


def build_weighted_model(pool: GenePool, generation: Generation) -> DataFrame:
    """Return the survivors as a node table, with each tree's fitness as its ``weight``."""
    return pool.assemble(
        {member.tree_no: member.genome for member in generation.survivors},
        weight={member.tree_no: member.fitness for member in generation.survivors},
    )


def _children(
    pool: GenePool, parents: Sequence[Member], generation_no: int, seed: int
) -> Iterator[Member]:
    if len(parents) * len(SIDES) > MAX_TREES:
        raise ValueError(
            f"A population holds at most {MAX_TREES // len(SIDES):,} trees"
        )
    if len(parents) == 1:
        return
    for position, parent in enumerate(parents):
        for side_no, side in enumerate(SIDES):
            random_value = portable_hash_values(
                seed, generation_no, parent.tree_no, side
            )
            donor = parents[donor_position(position, len(parents), random_value)]
            if pool.can_graft(parent.genome) and pool.can_graft(donor.genome):
                yield Member(
                    make_child_tree_no(generation_no, position, side_no),
                    parent.genome.grafted(side, donor.genome),
                    born=generation_no,
                    parent_no=parent.tree_no,
                    donor_no=donor.tree_no,
                )
