"""Parameter sweeps: run a grid of experiments, collect the results in one table and chart the reports."""

from __future__ import annotations

import hashlib
import uuid
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import groupby, product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, mode, size

from graftwood.concurrency import run_concurrently
from graftwood.folders import Output, checkpoint, new_temp_path
from graftwood.functions.report_text import TIMES
from graftwood.operators.examples import (
    TEST,
    TRAIN,
    side,
    filter_valid_examples,
    with_split,
)
from graftwood.operators.experiment import evolve_trials, train_trial
from graftwood.operators.metrics import SUMMARY_METRICS
from graftwood.operators.training import training_set
from graftwood.plans.analysis import write_chart_tables
from graftwood.plans.bookkeeping import write_results_sheet
from graftwood.plans.publishing import publish
from graftwood.settings import FLOWS_SHAPE, SEED, Run, RunArguments, DatasetShape
from graftwood.sources.inputs import FLOW_KEY
from graftwood.sources.labeled_csv import LINE_KEY, parsed_csv
from graftwood.sources.parts import PartitionedTable
from graftwood.sources.report_files import read_reports
from graftwood.sources.tables import (
    LINES_SCHEMA,
    conform_to_schema,
    try_read_parquet,
    table_path,
)

PARAM_GRID = {"training_split": (10, 70), "num_forests": (1, 2), "num_trees": (5, 10)}

_SETTING_TYPES = {
    "run_id": "bigint",
    "algo": "string",
    "out_name": "string",
    "training_split": "double",
    "num_forests": "int",
    "num_trees": "int",
}
_RESULTS_SCHEMA = ", ".join(
    [
        *(f"{name} {dtype}" for name, dtype in _SETTING_TYPES.items()),
        "output_dir string, stage string, n_trees int, train_rows bigint, test_rows bigint, best_fitness bigint",
        *(f"{name} double" for name in [*TIMES, *SUMMARY_METRICS]),
    ]
)


class _Examples(NamedTuple):
    rows: DataFrame
    identity: Sequence[str]
    shape: DatasetShape


def sweep(
    spark: SparkSession,
    runs: Sequence[Run | RunArguments],
    folder: str,
    width: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Execute the runs not yet completed in ``folder`` and return the results of all requested runs.

    Each ``in_file`` is labeled CSV, as for a single run, or a Parquet table of labeled flows. CSV is parsed once for
    all runs, and invalid lines are written to ``rejected``. A run writes its report and model to its ``output_dir``, a
    new directory under ``runs``, then appends its rows to ``results``, which marks it as complete. Runs with the same
    train/test split share a cached training set and scans of the test set, but each produces the same rows as it would
    in isolation. ``seed`` applies only to runs passed as ``RunArguments``.
    """
    for run in runs:
        (run.arguments if isinstance(run, Run) else run).check()
    runs = [run if isinstance(run, Run) else Run.of(run, seed) for run in runs]
    for name in ("out_name", "run_id"):
        if duplicates := [
            value
            for value, n in Counter(run.record()[name] for run in runs).items()
            if n > 1
        ]:
            raise ValueError(
                f"Several runs have the same {name}: {', '.join(map(str, duplicates))}"
            )
    results = PartitionedTable(spark, f"{folder}/results", _RESULTS_SCHEMA)

    def get_partition_name(run: Run) -> str:
        return _digest(
            Run.of(run.arguments, run.seed).run_id, run.run_id, run.algo, width
        )

    def execute_runs(examples: _Examples, split_runs: Sequence[Run]) -> None:
        outputs = [
            Output.claim(
                spark, f"{folder}/runs/{run.arguments.out_name}.{uuid.uuid4().hex}"
            )
            for run in split_runs
        ]
        metrics_df = checkpoint(_run_on_one_split(examples, split_runs, outputs))
        for trial_no, (run, output) in enumerate(zip(split_runs, outputs)):
            settings = {
                name: lit(run.record()[name]).cast(dtype)
                for name, dtype in _SETTING_TYPES.items()
            }
            trial_df = metrics_df.filter(col("trial_no") == trial_no).withColumn(
                "output_dir", lit(output.folder)
            )
            results.add(get_partition_name(run), trial_df.withColumns(settings))

    completed = set(results.names())
    pending = sorted(
        (run for run in runs if get_partition_name(run) not in completed),
        key=_split_key,
    )
    for (in_file, classes), input_runs in groupby(pending, _input_key):
        with _load_examples(spark, in_file, classes, width, folder) as examples:
            tasks = [
                partial(execute_runs, examples, list(split_runs))
                for _, split_runs in groupby(input_runs, _split_key)
            ]
            run_concurrently(spark, *tasks, parallelism=3)
    return results.read(map(get_partition_name, runs))


def experiment_sweep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Run the experiment for every combination of training split, forest count and tree count in ``PARAM_GRID``."""
    flows_path = table_path(data_dir, "labeled_flows")
    param_sets = [
        dict(zip(PARAM_GRID, values)) for values in product(*PARAM_GRID.values())
    ]
    name_template = "split{training_split}-forests{num_forests}-trees{num_trees}"
    runs = [
        RunArguments.suggested(flows_path, name_template.format(**params), **params)
        for params in param_sets
    ]
    return sweep(
        spark,
        runs,
        output_dir or new_temp_path(spark, "sweep"),
        FLOWS_SHAPE.width,
        seed,
    ).select(
        col("training_split").cast("int"),
        "num_forests",
        "num_trees",
        "stage",
        col("n_trees").alias("n_voters"),
        "test_rows",
        "best_fitness",
        "accuracy",
    )


def sweep_to_charts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    in_file: str | None = None,
    forest_counts: Sequence[int] = (1, 3),
    repeats: int = 3,
) -> DataFrame:
    """Repeat the experiment for each forest count and build the chart tables from the runs' reports alone.

    Run IDs start at 1 and also serve as seeds. Runs read ``in_file``, which defaults to the ``flow_lines`` table. In
    addition to the :func:`sweep` outputs, this writes the CSV ``sheet``, the skipped reports in ``set_aside`` and the
    ``charts``. Returns each point of the trend chart with its box plot quartiles.
    """
    output = Output.claim(spark, output_dir, overwrite=True)
    in_file = in_file or table_path(data_dir, "flow_lines")
    runs = [
        Run(
            RunArguments.suggested(in_file, f"run{run_id}", num_forests=num_forests),
            run_id,
            f"forests={num_forests}",
            run_id,
        )
        for run_id, (num_forests, _) in enumerate(
            product(forest_counts, range(repeats)), 1
        )
    ]
    run_sizes = sweep(spark, runs, output.folder).selectExpr(
        "run_id", "num_forests", "train_rows + test_rows AS valid_rows", "test_rows"
    )
    write_results_sheet(
        read_reports(spark, output.path("runs"), keep_unnamed=False), output
    )
    write_chart_tables(
        spark, output.path("sheet"), output.path("charts"), overwrite=True
    )
    trend, box_stats = (
        spark.read.parquet(output.path(f"charts/{name}"))
        for name in ("trend", "forests_by_stage")
    )
    return (
        trend.join(run_sizes.distinct(), "run_id")
        .join(box_stats, ["num_forests", "stage_label"])
        .select(
            "run_id",
            "stage_label",
            "algo",
            *run_sizes.columns[1:],
            "accuracy",
            "q1",
            "median",
            "q3",
        )
    )


@contextmanager
def _load_examples(
    spark: SparkSession, in_file: str, classes: int, width: int | None, folder: str
) -> Iterator[_Examples]:
    table = try_read_parquet(spark, in_file)
    if table is not None and "features" in table.columns:
        flows = conform_to_schema(
            table, "labeled_flows", optional=("host", "started_at")
        )
        shape = DatasetShape(
            width
            or flows.agg(mode(size("features"), True)).first()[0]
            or FLOWS_SHAPE.width,
            classes,
        )
        yield _Examples(filter_valid_examples(flows, shape), FLOW_KEY, shape)
        return
    with parsed_csv(spark, in_file, classes, width) as parsed:
        parsed.require_examples()
        rejected = PartitionedTable(
            spark, f"{folder}/rejected", f"{LINES_SCHEMA}, verdict string"
        )
        if (partition_name := _digest(in_file, parsed.shape)) not in rejected.names():
            rejected.add(partition_name, parsed.rejected)
        yield _Examples(parsed.examples, LINE_KEY, parsed.shape)


def _run_on_one_split(
    examples: _Examples, runs: Sequence[Run], outputs: Sequence[Output]
) -> DataFrame:
    *_, train_percent, seed = _split_key(runs[0])
    split_df = with_split(examples.rows, examples.identity, train_percent, seed=seed)
    with training_set(
        side(split_df, TRAIN), examples.identity, examples.shape
    ) as training:
        run_args = [run.arguments for run in runs]
        tasks = [
            partial(
                train_trial,
                training,
                args.forest,
                args.num_forests,
                args.generations,
                seed,
            )
            for args in run_args
        ]
        trials = run_concurrently(split_df.sparkSession, *tasks)
    results = publish(
        evolve_trials(trials, side(split_df, TEST), seed),
        side(split_df, TEST),
        outputs,
        runs,
    )
    return results.withColumn("train_rows", lit(training.size).cast("bigint"))


def _input_key(run: Run) -> tuple[str, int]:
    return run.arguments.in_file, run.arguments.num_classes


def _split_key(run: Run) -> tuple[str, int, float, int]:
    return *_input_key(run), run.arguments.training_split, run.seed


def _digest(*parts: object) -> str:
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:16]
