"""Classify flows by weighted tree voting. The class with the most weight wins; ties go to the lowest class index."""

from __future__ import annotations

import time
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit

from graftwood.functions.numbers import is_finite_vector
from graftwood.functions.vectorized import (
    TraversalResult,
    distinct_columns,
    cumulative_predictions,
    sum_weighted_votes,
)
from graftwood.operators.ensemble import Ensemble
from graftwood.operators.small_tables import create_local_df
from graftwood.settings import FLOWS_SHAPE

# Maps the ``tree_no`` of each voting tree to its weight. Weights are integers so that ties are exact.
Ballot = Mapping[int, int]


def uniform_weights(tree_nos: Iterable[int]) -> Ballot:
    return dict.fromkeys(tree_nos, 1)


def get_stored_weights(ensemble: Ensemble) -> Ballot:
    """Return the ``weight`` on each tree's root row, defaulting to 1 if the table has no weights."""
    return {tree_no: root.get("weight", 1) for tree_no, root in ensemble.roots.items()}


def _resolve_ballot(
    ensemble: Ensemble, ballot: Ballot
) -> tuple[np.ndarray, np.ndarray]:
    if not ballot:
        raise ValueError("A vote needs at least one tree")
    if unknown := ballot.keys() - ensemble.roots.keys():
        raise ValueError(f"The ensemble has no tree {min(unknown)}")
    return ensemble.rows_of(ballot), np.array(list(ballot.values()), dtype=np.int64)


def vote(
    flows: DataFrame,
    ensemble: Ensemble,
    ballots: Mapping[int, Ballot],
    keep_cols: Sequence[str],
) -> DataFrame:
    """Return one prediction per flow and ``ballot_no``, without a shuffle.

    ``prediction`` is the winning class, ``votes`` the number of trees that voted for it, ``weight`` their total
    weight, and ``margin`` its lead over the runner-up.
    """
    resolved_ballots = {
        ballot_no: _resolve_ballot(ensemble, ballot)
        for ballot_no, ballot in ballots.items()
    }

    def process_batch(
        batch: pa.RecordBatch, traversal: TraversalResult
    ) -> Iterator[dict]:
        row_idx = np.arange(len(batch))
        for ballot_no, (trees, weights) in resolved_ballots.items():
            classes = traversal.classes[trees]
            totals = sum_weighted_votes(classes, weights)
            predictions = totals.argmax(axis=1)
            weight = totals[row_idx, predictions]
            totals[row_idx, predictions] = 0
            yield {
                **{name: batch[name] for name in keep_cols},
                "ballot_no": np.full(len(batch), ballot_no),
                "prediction": predictions,
                "votes": (classes == predictions).sum(axis=0),
                "weight": weight,
                "margin": weight - totals.max(axis=1),
            }

    added_schema = (
        "ballot_no int, prediction int, votes int, weight bigint, margin bigint"
    )
    return ensemble.scan(flows, process_batch, added_schema, keep_cols)


def vote_wide(
    flows: DataFrame,
    ensemble: Ensemble,
    ballots: Mapping[str, Ballot],
    keep_cols: Sequence[str],
) -> DataFrame:
    """Return ``keep_cols`` plus one prediction column per ballot, named after the ballot."""
    resolved_ballots = {
        name: _resolve_ballot(ensemble, ballot) for name, ballot in ballots.items()
    }

    def process_batch(
        batch: pa.RecordBatch, traversal: TraversalResult
    ) -> Iterator[dict]:
        yield {name: batch[name] for name in keep_cols} | {
            name: sum_weighted_votes(traversal.classes[trees], weights).argmax(axis=1)
            for name, (trees, weights) in resolved_ballots.items()
        }

    return ensemble.scan(
        flows, process_batch, ", ".join(f"{name} int" for name in ballots), keep_cols
    )


def classify(
    flows: DataFrame,
    ensemble: Ensemble,
    keep_cols: Sequence[str],
    num_features: int = FLOWS_SHAPE.width,
) -> DataFrame:
    """Return ``keep_cols`` plus the full ensemble's ``prediction`` and its number of ``votes``.

    Both are null for a flow that does not have exactly ``num_features`` finite features.
    """
    trees, weights = _resolve_ballot(ensemble, get_stored_weights(ensemble))

    def process_batch(
        batch: pa.RecordBatch, traversal: TraversalResult
    ) -> Iterator[dict]:
        predictions = sum_weighted_votes(traversal.classes[trees], weights).argmax(
            axis=1
        )
        votes = (traversal.classes == predictions).sum(axis=0)
        yield {name: batch[name] for name in keep_cols} | {
            "prediction": predictions,
            "votes": votes,
        }

    is_valid = is_finite_vector(col("features"), num_features)
    return ensemble.scan(
        flows, process_batch, "prediction int, votes int", keep_cols, usable=is_valid
    )


def compute_ballot_confusion(
    examples: DataFrame,
    ensemble: Ensemble,
    ballots: Sequence[Ballot],
    part: Column | None = None,
) -> DataFrame:
    """Compute confusion counts for all ballots in one pass: ``ballot_no``, ``part``, ``label``, ``prediction``, ``n``.

    ``ballot_no`` is a ballot's index, and ``part`` is an int expression for evaluating subsets of the examples
    separately. Identical ballots are evaluated once, as are flows with identical per-tree predictions, and each
    task shuffles only its counts. A ballot's ``seconds`` sum to the task time spent counting its votes.
    """
    ballot_groups: dict[frozenset, list[int]] = {}
    for ballot_no, ballot in enumerate(ballots):
        ballot_groups.setdefault(frozenset(ballot.items()), []).append(ballot_no)
    resolved_ballots = [
        (ballot_nos, *_resolve_ballot(ensemble, ballots[ballot_nos[0]]))
        for ballot_nos in ballot_groups.values()
    ]

    def process_batch(
        batch: pa.RecordBatch, traversal: TraversalResult
    ) -> Iterator[dict]:
        patterns, pattern_counts = distinct_columns(
            np.vstack([batch["part"], batch["label"], traversal.classes])
        )
        group_keys, classes = patterns[:2], patterns[2:]
        (parts, labels), pattern_to_group = np.unique(
            group_keys, axis=1, return_inverse=True
        )
        for ballot_nos, trees, weights in resolved_ballots:
            start_time = time.perf_counter()
            totals = sum_weighted_votes(classes[trees], weights)
            counts = np.zeros((len(labels), totals.shape[1]), dtype=np.int64)
            np.add.at(
                counts,
                (pattern_to_group.ravel(), totals.argmax(axis=1)),
                pattern_counts,
            )
            group_idx, prediction = np.tile(counts.nonzero(), len(ballot_nos))
            seconds = np.zeros((len(ballot_nos), np.count_nonzero(counts)))
            seconds[:, 0] = time.perf_counter() - start_time
            yield {
                "ballot_no": np.repeat(ballot_nos, np.count_nonzero(counts)),
                "part": parts[group_idx],
                "label": labels[group_idx],
                "prediction": prediction,
                "n": counts[group_idx, prediction],
                "seconds": seconds.ravel(),
            }

    tagged_examples = examples.withColumn(
        "part", lit(0) if part is None else part.cast("int")
    )
    added_schema = (
        "ballot_no int, part int, label int, prediction int, n bigint, seconds double"
    )
    return (
        ensemble.scan(
            tagged_examples, process_batch, added_schema, reads=["part", "label"]
        )
        .groupBy("ballot_no", "part", "label", "prediction")
        .agg(F.sum("n").alias("n"), F.sum("seconds").alias("seconds"))
    )


def compute_precision_by_agreement(
    examples: DataFrame, ensemble: Ensemble
) -> DataFrame:
    """Count total and correct predictions per class and vote count, with the precision at or above that vote count."""
    cumulative_window = Window.partitionBy("prediction").orderBy(desc("agreeing"))
    return (
        vote(examples, ensemble, {0: get_stored_weights(ensemble)}, ["label"])
        .groupBy("prediction", col("votes").alias("agreeing"))
        .agg(
            count("*").alias("n_flows"),
            count_if(col("label") == col("prediction")).alias("n_right"),
        )
        .withColumn(
            "precision_at_least",
            F.sum("n_right").over(cumulative_window)
            / F.sum("n_flows").over(cumulative_window),
        )
    )


def compute_size_curve(examples: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Count correct predictions of the top ``k`` trees by weight, for every k, under majority and weighted voting.

    Votes accumulate one tree at a time, so evaluating every size costs about as much as the largest alone.
    """
    ballot = dict(
        sorted(
            get_stored_weights(ensemble).items(), key=lambda item: (-item[1], item[0])
        )
    )
    trees = ensemble.rows_of(ballot)
    weights = np.array(list(ballot.values()), dtype=np.int64)
    schemes = {"majority_right": np.ones_like(weights), "weighted_right": weights}

    def process_batch(
        batch: pa.RecordBatch, traversal: TraversalResult
    ) -> Iterator[dict]:
        labels = batch["label"].to_numpy()
        classes = traversal.classes[trees]
        yield {"k": np.arange(len(trees)) + 1} | {
            name: [
                np.count_nonzero(predictions == labels)
                for predictions in cumulative_predictions(classes, scheme)
            ]
            for name, scheme in schemes.items()
        }

    scan_options = {"reads": ["label"], "sums": list(schemes)}
    counts = (
        ensemble.scan(
            examples,
            process_batch,
            "k int, majority_right bigint, weighted_right bigint",
            **scan_options,
        )
        .groupBy("k")
        .agg(*[F.sum(name).alias(name) for name in schemes])
    )
    sizes = create_local_df(
        examples.sparkSession, enumerate(ballot, 1), "k int, tree_no bigint"
    )
    return sizes.join(counts, "k", "left").fillna(0)
