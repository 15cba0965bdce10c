"""Cross-validate selection and evolution on flows held out from both training and tree selection."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, stddev

from graftwood.concurrency import run_concurrently
from graftwood.folders import Output, scratch_table
from graftwood.functions.draws import portable_hash
from graftwood.operators.experiment import (
    evolve_trials,
    build_stage_ballots,
    train_trial,
)
from graftwood.operators.metrics import (
    SUMMARY_METRICS,
    confusion_counts,
    compute_summary_metrics,
)
from graftwood.operators.small_tables import create_local_df
from graftwood.operators.training import training_set
from graftwood.operators.voting import vote_wide
from graftwood.settings import GENERATIONS, SEED, ForestSettings
from graftwood.sources.inputs import FLOW_KEY, read_valid_flows

ENSEMBLES = ("forest", "selected", "evolved")

# Limit concurrency because each fold caches its training set during fitting.
_MAX_CONCURRENT_FOLDS = 2

_PREDICTION_COLUMNS = [f"{name}_prediction" for name in ENSEMBLES]
_SCHEMA = ", ".join(
    [
        "flow_id bigint",
        *(f"{name} int" for name in ["fold", "label", *_PREDICTION_COLUMNS]),
    ]
)


def cross_validate_evolution(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
    folds: int = 5,
    num_forests: int = 3,
    generations: int = GENERATIONS,
    seed: int = SEED,
) -> DataFrame:
    """Return out-of-fold predictions for every flow from a baseline forest, the selected trees and the evolved trees.

    For each test fold, the next fold is the validation set for fitness and the rest are used for training. Writes
    ``predictions``, ``fold_metrics`` and a ``summary`` of each ensemble's accuracy across folds.
    """
    if folds < 3:
        raise ValueError("Testing, fitness and training need three folds at least")
    output = Output.claim(spark, output_dir, overwrite)
    fold = col("fold")
    assigned_fold = (
        (portable_hash(lit(seed), col("flow_id")) % folds).cast("int").alias("fold")
    )
    examples = read_valid_flows(spark, data_dir).select(
        *FLOW_KEY, "features", "label", assigned_fold
    )
    # Partition by fold so that the repeated scans can prune the folds they do not need.
    with scratch_table(examples, "folds", partition_by=["fold"]) as flows:
        fold_sizes = dict(flows.groupBy(fold).count().collect())

        def predict_fold(test_fold: int) -> DataFrame:
            validation_fold = (test_fold + 1) % folds
            train_size = sum(
                n
                for fold_no, n in fold_sizes.items()
                if fold_no not in (test_fold, validation_fold)
            )
            with training_set(
                flows.filter(~fold.isin(test_fold, validation_fold)),
                FLOW_KEY,
                size=train_size,
            ) as training:
                trial = train_trial(
                    training, ForestSettings(), num_forests, generations, seed
                )
            (experiment,) = evolve_trials(
                [trial], flows.filter(fold == validation_fold), seed
            )
            ensemble, ballots = build_stage_ballots(
                experiment.pool, [experiment.stages[i] for i in (0, num_forests, -1)]
            )
            named_ballots = dict(zip(_PREDICTION_COLUMNS, ballots))
            return vote_wide(
                flows.filter(fold == test_fold),
                ensemble,
                named_ballots,
                ["flow_id", "fold", "label"],
            )

        fold_dfs = run_concurrently(
            spark,
            *(partial(predict_fold, fold_no) for fold_no in sorted(fold_sizes)),
            parallelism=_MAX_CONCURRENT_FOLDS,
        )
        predictions = output.write_table(
            "predictions",
            reduce(DataFrame.union, fold_dfs, create_local_df(spark, [], _SCHEMA)),
        )
    _write_metrics(predictions, output)
    return predictions


def _write_metrics(predictions: DataFrame, output: Output) -> None:
    group_cols = ["ensemble", "fold"]
    wide_df = predictions.withColumnsRenamed(dict(zip(_PREDICTION_COLUMNS, ENSEMBLES)))
    counts = confusion_counts(
        wide_df.unpivot(["fold", "label"], list(ENSEMBLES), "ensemble", "prediction"),
        group_cols,
    )
    metrics = output.write_table(
        "fold_metrics",
        compute_summary_metrics(counts, group_cols).select(
            *group_cols, "n", *SUMMARY_METRICS
        ),
    )
    agg_funcs = {"mean": avg, "stddev": stddev, "min": F.min, "max": F.max}
    summary_aggs = [
        agg_func("accuracy").alias(f"{name}_accuracy")
        for name, agg_func in agg_funcs.items()
    ]
    output.write_table("summary", metrics.groupBy("ensemble").agg(*summary_aggs))
