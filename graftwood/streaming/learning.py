"""Classify the flow feed while incrementally evolving the ensemble on its labeled flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from graftwood.concurrency import run_concurrently
from graftwood.functions.trees import SIDES
from graftwood.operators.ensemble import Ensemble
from graftwood.operators.evolution import (
    Generation,
    Member,
    evolve,
    sort_by_fitness,
    evaluate_members,
    build_weighted_model,
)
from graftwood.operators.examples import filter_valid_examples
from graftwood.operators.gene_pool import FitnessCounts, GenePool, Genome, Half
from graftwood.operators.labels import with_label
from graftwood.operators.small_tables import create_local_df
from graftwood.operators.voting import classify
from graftwood.plans.resuming import IncompatibleStateError, compute_pool_digest
from graftwood.settings import POPULATION_SIZE, SEED
from graftwood.sources.models import MODEL_SCHEMA
from graftwood.sources.parts import PartitionedTable
from graftwood.sources.tables import read_table, stream_table
from graftwood.streaming.deliveries import deduplicate_flows
from graftwood.streaming.job import StreamJob, computed_once

_CLASSIFIED_SCHEMA = "flow_id bigint, host string, started_at timestamp, label int, generation int, prediction int"
_POPULATION_SCHEMA = "generation int, tree_no bigint, root bigint, left bigint, right bigint, pool array<bigint>"
_COUNTS_SCHEMA = "root bigint, side string, branch bigint, n_right bigint"


class EvolvingClassifier(StreamJob):
    """Classifies each micro-batch with the latest generation saved before it, then trains on its labeled flows.

    A flow's label therefore never leaks into its own prediction. Until a generation is saved, the whole pool votes.
    Fitness always covers all labeled flows seen so far, and all pool trees compete with the population again in
    every batch, so later labels can correct a poor early selection. Counts for the pool's root-branch pairs
    accumulate across batches, so no flow is read twice. If there are more pairs than ``GRAFT_COUNTS``, a fallback
    produces the same generations: labeled flows are stored in ``tagged``, and new grafts are evaluated on them.

    Batch n reads only state saved by earlier batches, so replaying it after a failure is idempotent.
    """

    def __init__(
        self,
        nodes: DataFrame,
        classes: DataFrame,
        folder: str | None = None,
        size: int = POPULATION_SIZE,
        generations_per_batch: int = 5,
        seed: int = SEED,
    ):
        super().__init__(nodes.sparkSession, folder)
        self._pool = GenePool(nodes)
        self._classes = classes
        self._size = size
        self._generations_per_batch = generations_per_batch
        self._seed = seed
        self.classified = PartitionedTable(
            self.spark, f"{self.folder}/classified", _CLASSIFIED_SCHEMA
        )
        self.models = PartitionedTable(
            self.spark, f"{self.folder}/models", f"{MODEL_SCHEMA}, generation int"
        )
        self._populations = PartitionedTable(
            self.spark, f"{self.folder}/populations", _POPULATION_SCHEMA
        )
        self._counts = PartitionedTable(
            self.spark, f"{self.folder}/counts", _COUNTS_SCHEMA
        )
        self._tagged = PartitionedTable(
            self.spark, f"{self.folder}/tagged", "features array<double>, label int"
        )
        # Maps a batch ID to the latest earlier batch that saved a model, so partitions are listed only on restart.
        self._saved_before: dict[int, int | None] = {}
        self._digest = compute_pool_digest(nodes)
        saved_member = self._populations.read(self._populations.numbers()[-1:]).first()
        if saved_member and saved_member.pool != self._digest:
            raise IncompatibleStateError(
                f"The generations in {self.folder} were bred from another pool"
            )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_label(deduplicate_flows(stream_df), self._classes)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id in self._saved_before:
            model_batch_id = self._saved_before[batch_id]
        else:
            model_batch_id = max(
                (saved_id for saved_id in self.models.numbers() if saved_id < batch_id),
                default=None,
            )
        with computed_once(batch):
            self._classify(batch, batch_id, model_batch_id)
            if not filter_valid_examples(batch).isEmpty():
                self._learn(filter_valid_examples(batch), batch_id, model_batch_id)
                model_batch_id = batch_id
        self._saved_before = {batch_id + 1: model_batch_id}

    def read(self) -> DataFrame:
        return self.classified.read()

    def newest_model(self) -> DataFrame:
        return self.models.read(self.models.numbers()[-1:])

    def _classify(
        self, batch: DataFrame, batch_id: int, model_batch_id: int | None
    ) -> None:
        model = (
            self._pool.trees
            if model_batch_id is None
            else Ensemble(self.models.read([model_batch_id]))
        )
        classified_df = classify(
            batch, model, ["flow_id", "host", "started_at", "label"]
        )
        generation = next(iter(model.roots.values())).get("generation")
        self.classified.add(
            batch_id,
            classified_df.withColumn("generation", lit(generation).cast("int")),
        )

    def _learn(
        self, examples_df: DataFrame, batch_id: int, model_batch_id: int | None
    ) -> None:
        counts = self._counts_so_far(examples_df, batch_id, model_batch_id)
        initial = self._fittest_so_far(counts, model_batch_id)
        *_, final = evolve(
            counts, initial, initial.number + self._generations_per_batch, self._seed
        )

        member_rows = [
            (final.number, member.tree_no, *member.genome, self._digest)
            for member in final.survivors
        ]
        active_genomes = [
            *map(Genome.of_pool_tree, self._pool.trees.roots),
            *(member.genome for member in final.survivors),
        ]
        retained_halves = (
            counts.counts
            if self._is_complete(counts)
            else {half for genome in active_genomes for half in genome.halves()}
        )
        count_rows = [(*half, counts.counts[half]) for half in retained_halves]
        model_df = build_weighted_model(self._pool, final).withColumn(
            "generation", lit(final.number)
        )
        run_concurrently(
            self.spark,
            lambda: self._populations.add(
                batch_id,
                create_local_df(self.spark, member_rows, _POPULATION_SCHEMA).coalesce(
                    1
                ),
            ),
            lambda: self._counts.add(
                batch_id,
                create_local_df(self.spark, count_rows, _COUNTS_SCHEMA).coalesce(1),
            ),
            lambda: self.models.add(batch_id, model_df),
        )

    def _counts_so_far(
        self, examples_df: DataFrame, batch_id: int, model_batch_id: int | None
    ) -> FitnessCounts:
        if model_batch_id is None:
            counts = FitnessCounts(self._pool, examples_df)
            counts.count_ahead(self._pool.trees.roots)
        else:
            prev_counts = {
                Half(*half): n
                for *half, n in self._counts.read([model_batch_id]).collect()
            }
            batch_counts = self._pool.count_right(examples_df, list(prev_counts))
            counts = FitnessCounts(
                self._pool,
                examples_df,
                {half: prev_counts[half] + n for half, n in batch_counts.items()},
            )
        if self._is_complete(counts):
            return counts
        self._tagged.add(batch_id, examples_df)
        return FitnessCounts(self._pool, self._tagged.read(), counts.counts)

    def _is_complete(self, counts: FitnessCounts) -> bool:
        return len(counts.counts) == len(SIDES) * len(self._pool.trees.roots) ** 2

    def _fittest_so_far(
        self, counts: FitnessCounts, model_batch_id: int | None
    ) -> Generation:
        """Select the fittest members from the union of the saved population and the pool."""
        rows = (
            []
            if model_batch_id is None
            else self._populations.read([model_batch_id]).collect()
        )
        members = {
            Member(row.tree_no, Genome(row.root, row.left, row.right)) for row in rows
        }
        members |= {
            Member(tree_no, Genome.of_pool_tree(tree_no))
            for tree_no in self._pool.trees.roots
        }
        return Generation(
            rows[0].generation if rows else 0,
            sort_by_fitness(evaluate_members(counts, list(members)))[: self._size],
        )


def stream_evolve_and_classify(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify the feed with an ensemble that keeps evolving on the labeled flows. Return one row per flow."""
    nodes = read_table(spark, data_dir, "pool_nodes")
    classes = read_table(spark, data_dir, "traffic_classes")
    return EvolvingClassifier(nodes, classes, output_dir).drain(
        stream_table(spark, data_dir, "flow_feed")
    )
