"""Write each experiment's artifacts to its output directory."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, format_string, lit

from graftwood.concurrency import run_concurrently
from graftwood.folders import Output
from graftwood.functions.numbers import safe_divide
from graftwood.functions.report_text import SHARED
from graftwood.operators.evolution import Generation
from graftwood.operators.experiment import Experiment, evaluate_experiments
from graftwood.operators.tree_audit import extract_leaf_rules, format_rule
from graftwood.settings import Run
from graftwood.sources.models import save_model
from graftwood.sources.report_files import format_run_header, write_report_files


def publish(
    experiments: Sequence[Experiment],
    examples: DataFrame,
    outputs: Sequence[Output],
    runs: Sequence[Run] | None = None,
    trees: DataFrame | None = None,
) -> DataFrame:
    """Evaluate experiments on ``examples``, write each one's text ``report`` and ``model``, and return the results.

    ``runs`` adds a run header to each report. ``trees``, from :func:`list_tree_nodes`, appends their decision rules.
    """
    evaluation = evaluate_experiments(experiments, examples)
    lines = evaluation.report()
    appendix = None if trees is None else _format_rules(trees)
    timing_notes = [
        f"{SHARED}=Forests are grown in one fit, and each states its whole time.",
        f"{SHARED}=The selection states the whole time of a pass that counted fitness for {len(experiments)} run(s).",
        f"{SHARED}=One pass of {evaluation.pass_seconds} seconds tested all stages. Each states the task time of its vote.",
    ]

    def write_report(trial_no: int, output: Output) -> None:
        trial_lines = lines.filter(col("trial_no") == trial_no)
        header = [format_run_header(runs[trial_no])] if runs else []
        write_report_files(
            trial_lines,
            output.path("report"),
            output.mode,
            header + timing_notes,
            appendix,
        )

    def write_model(trial_no: int, output: Output) -> None:
        save_model(experiments[trial_no].model(), output.path("model"), output.mode)

    writes = [
        partial(write, *args)
        for args in enumerate(outputs)
        for write in (write_report, write_model)
    ]
    return run_concurrently(examples.sparkSession, evaluation.results, *writes)[0]


def list_tree_nodes(experiment: Experiment, num_eval_rows: int) -> DataFrame:
    """Return the nodes of the initial and final trees by ``generation`` and ``place``, where 1 is the fittest."""

    def get_generation_nodes(generation: Generation) -> DataFrame:
        members_by_rank = dict(enumerate(generation.survivors, 1))
        nodes = experiment.pool.assemble(
            {rank: member.genome for rank, member in members_by_rank.items()},
            fitness={rank: member.fitness for rank, member in members_by_rank.items()},
        )
        rank = col("tree_no").cast("int").alias("place")
        return nodes.select(lit(generation.number).alias("generation"), rank, "*").drop(
            "tree_no"
        )

    generations = {
        generation.number: generation
        for generation in (experiment.start, experiment.final)
    }
    all_nodes = reduce(DataFrame.union, map(get_generation_nodes, generations.values()))
    return all_nodes.withColumn("accuracy", safe_divide("fitness", lit(num_eval_rows)))


def _format_rules(trees: DataFrame) -> DataFrame:
    rules = extract_leaf_rules(
        trees.fillna({"accuracy": float("nan")}), ["generation", "place", "accuracy"]
    )
    text = format_string(
        "Generation %d, tree %d, accuracy %s: %s",
        "generation",
        "place",
        "accuracy",
        format_rule(),
    )
    return rules.select(
        array("generation", "place", "node_pos").alias("sort_key"), text.alias("text")
    )
