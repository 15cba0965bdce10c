"""End-to-end experiments that produce a report and a model from labeled CSV files or flows."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from graftwood.concurrency import run_concurrently
from graftwood.folders import Output, new_temp_path
from graftwood.functions.report_text import TIMES
from graftwood.functions.stages import forest_stage
from graftwood.functions.trees import NODE_COLUMNS
from graftwood.operators.ensemble import Ensemble
from graftwood.operators.examples import (
    TEST,
    TRAIN,
    VALIDATION,
    random_percent,
    side,
    assign_split,
    with_split,
)
from graftwood.operators.experiment import evolve_trials, train_trial
from graftwood.operators.metrics import confusion_counts
from graftwood.operators.report_writing import build_report_lines
from graftwood.operators.training import train_forests, training_set
from graftwood.operators.voting import classify
from graftwood.plans.publishing import list_tree_nodes, publish
from graftwood.settings import (
    FLOWS_SHAPE,
    GENERATIONS,
    SEED,
    TRAIN_PERCENT,
    ForestSettings,
    Run,
    RunArguments,
)
from graftwood.sources.inputs import FLOW_KEY, read_valid_flows
from graftwood.sources.labeled_csv import LINE_KEY, parsed_csv
from graftwood.sources.models import load_model, save_model
from graftwood.sources.report_files import write_report_files
from graftwood.sources.tables import read_table, table_path


def run(
    spark: SparkSession,
    arguments: RunArguments,
    *,
    run_id: int | None = None,
    algo: str | None = None,
    width: int | None = None,
    validation_percent: float = 0,
    labeled_percent: float = 100,
    list_trees: bool = False,
    portable_split: bool = False,
    seed: int = SEED,
    strict: bool = False,
    overwrite: bool = False,
) -> DataFrame:
    """Train forests on labeled CSV, select and evolve their trees, and return one row of metrics per stage.

    ``in_file`` is a CSV file, a directory of CSV files, or a Parquet table of their lines. By default, ``width`` is
    inferred from the headers. The final ``model``, the ``rejected`` lines and the text ``report`` are written under
    ``out_name``. The report records the ``run_id``, the series name ``algo`` and the arguments. Nothing is written until
    evolution completes, so a run that fails earlier can be retried. With ``strict``, a rejected line raises an error.

    Only ``labeled_percent`` of the training lines are used; the rest are excluded entirely. Fitness is measured on the
    test set, which biases the result upward, unless ``validation_percent`` reserves a validation set. With
    ``list_trees``, the trees before and after evolution are written to ``trees``, and their rules to the report.
    """
    arguments.check()
    if not 0 <= validation_percent < 100 - arguments.training_split:
        raise ValueError(
            f"validation_percent={validation_percent} leaves no lines to test on"
        )
    if not 0 < labeled_percent <= 100:
        raise ValueError(
            f"labeled_percent={labeled_percent} must be above 0 and at most 100"
        )
    output = Output.claim(spark, arguments.out_name, overwrite)
    run_metadata = Run.of(arguments, seed, run_id, algo)
    random_value = random_percent(LINE_KEY, seed, portable_split)
    split = assign_split(
        random_value, arguments.training_split, validation_percent, labeled_percent
    )
    fitness_split = VALIDATION if validation_percent else TEST
    with parsed_csv(
        spark, arguments.in_file, arguments.num_classes, width, split, strict
    ) as parsed:
        parsed.require_examples()
        examples, counts = parsed.examples, parsed.counts
        with training_set(
            side(examples, TRAIN), LINE_KEY, parsed.shape, counts[TRAIN]
        ) as training:
            trial = train_trial(
                training,
                arguments.forest,
                arguments.num_forests,
                arguments.generations,
                seed,
            )
        experiments, trees = (
            evolve_trials([trial], side(examples, fitness_split), seed),
            None,
        )
        if list_trees:
            sizes = {
                f"{name}_rows": lit(counts[name]).cast("bigint")
                for name in (TRAIN, TEST)
            }
            trees = output.write_table(
                "trees",
                list_tree_nodes(experiments[0], counts[fitness_split]).withColumns(
                    sizes
                ),
            )
        results, _ = run_concurrently(
            spark,
            lambda: publish(
                experiments, side(examples, TEST), [output], [run_metadata], trees
            ),
            lambda: output.write_table("rejected", parsed.rejected),
        )
    valid_rows = lit(parsed.valid_rows).cast("bigint").alias("valid_rows")
    return results.select(
        "stage", valid_rows, *results.drop("trial_no", "stage").columns
    )


def run_baseline(
    spark: SparkSession,
    input_path: str,
    output_dir: str | None = None,
    *,
    settings: ForestSettings = ForestSettings(),
    classes: int = FLOWS_SHAPE.classes,
    width: int | None = None,
    train_percent: float = TRAIN_PERCENT,
    seed: int = SEED,
    strict: bool = False,
    overwrite: bool = False,
) -> DataFrame:
    """Train a baseline random forest on labeled CSV, parsed as in :func:`run`, and classify every valid line.

    Writes ``model``, the reloaded model's ``predictions``, the test set ``report``, and the ``rejected`` lines.
    """
    output = Output.claim(spark, output_dir, overwrite)
    split = assign_split(random_percent(LINE_KEY, seed), train_percent)
    with parsed_csv(spark, input_path, classes, width, split, strict) as parsed:
        parsed.require_examples()
        train_start = time.perf_counter()
        with training_set(
            side(parsed.examples, TRAIN), LINE_KEY, parsed.shape, parsed.counts[TRAIN]
        ) as training:
            nodes = train_forests(training, settings, seed=seed)
        save_model(
            nodes.withColumn("weight", lit(1).cast("bigint")),
            output.path("model"),
            output.mode,
        )

        train_end = time.perf_counter()
        forest = Ensemble(load_model(spark, output.path("model")))
        classified = classify(
            parsed.examples, forest, [*LINE_KEY, "label", "split"], parsed.shape.width
        )
        predictions = output.write_table("predictions", classified.drop("votes"))
        stage_columns = {
            "stage": lit(forest_stage(1)),
            "train_seconds": lit(train_end - train_start),
            "test_seconds": lit(time.perf_counter() - train_end),
        }
        output.write_table("rejected", parsed.rejected)
    counts = confusion_counts(side(predictions, TEST), []).withColumns(stage_columns)
    write_report_files(
        build_report_lines(counts, list(stage_columns)),
        output.path("report"),
        output.mode,
    )
    return predictions


def run_experiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
    seed: int = SEED,
) -> DataFrame:
    """Run the full experiment on the ``flow_lines`` table with the suggested arguments."""
    output_path = output_dir or new_temp_path(spark, "experiment")
    arguments = RunArguments.suggested(table_path(data_dir, "flow_lines"), output_path)
    return run(
        spark, arguments, width=FLOWS_SHAPE.width, seed=seed, overwrite=overwrite
    ).drop(*TIMES)


def run_and_list_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
    input_path: str | None = None,
    labeled_percent: float = 50,
    seed: int = SEED,
) -> DataFrame:
    """Run the experiment with limited labeled data and return every tree node before and after evolution.

    ``input_path`` defaults to the ``flow_lines`` table. The split is portable, so other tools can evaluate the trees.
    """
    output_path = output_dir or new_temp_path(spark, "experiment")
    arguments = RunArguments.suggested(
        input_path or table_path(data_dir, "flow_lines"), output_path
    )
    options = {"labeled_percent": labeled_percent, "seed": seed, "overwrite": overwrite}
    run(spark, arguments, list_trees=True, portable_split=True, **options)
    trees = spark.read.parquet(f"{output_path}/trees")
    return trees.select(
        "generation",
        "place",
        *NODE_COLUMNS,
        "train_rows",
        "test_rows",
        "fitness",
        "accuracy",
    )


def forest_baseline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
    seed: int = SEED,
) -> DataFrame:
    """Run the random forest baseline on the ``flow_lines`` table, for comparison with evolved models."""
    input_path = table_path(data_dir, "flow_lines")
    return run_baseline(
        spark,
        input_path,
        output_dir,
        width=FLOWS_SHAPE.width,
        seed=seed,
        overwrite=overwrite,
    )


def train_evolve_classify(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
    num_forests: int = 3,
    generations: int = GENERATIONS,
    seed: int = SEED,
) -> DataFrame:
    """Train and evolve on the labeled flows, save ``model``, and classify the feed with the reloaded model."""
    output = Output.claim(spark, output_dir, overwrite)
    flows = with_split(read_valid_flows(spark, data_dir), FLOW_KEY, seed=seed)
    with training_set(side(flows, TRAIN), FLOW_KEY) as training:
        trial = train_trial(training, ForestSettings(), num_forests, generations, seed)
    (experiment,) = evolve_trials([trial], side(flows, TEST), seed)
    save_model(experiment.model(), output.path("model"), output.mode)
    model = Ensemble(load_model(spark, output.path("model")))
    # Deduplicate redelivered flows after classification to avoid shuffling the features.
    classified = classify(read_table(spark, data_dir, "flow_feed"), model, ["flow_id"])
    return classified.select(
        "flow_id", col("prediction").isNotNull().alias("classified"), "prediction"
    ).distinct()
