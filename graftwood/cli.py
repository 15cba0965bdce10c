"""Command-line interface: ``run`` starts an experiment, ``job`` runs a job on a data folder, ``jobs`` lists jobs."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from typing import Any, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from graftwood import plans, streaming
from graftwood.plans.experiments import run
from graftwood.settings import SEED, RunArguments

_ARGUMENT_TYPES = get_type_hints(RunArguments)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover all jobs, keyed by name. A job is a public function that takes a session and a data folder."""
    modules = [
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.action(options)
    except (ValueError, FileExistsError) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="graftwood", description="Train, evolve and grade tree ensembles."
    )
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser(
        "run", help="train, select, evolve and report on labeled CSV files"
    )
    for name, arg_type in _ARGUMENT_TYPES.items():
        run_parser.add_argument(name, type=arg_type)
    run_parser.add_argument(
        "--run-id", type=int, help="the run's number in results; by default a hash"
    )
    run_parser.add_argument("--algo", help="the name of the run's series in the charts")
    run_parser.add_argument(
        "--width", type=int, help="features per line; by default as the headers say"
    )
    run_parser.add_argument(
        "--labeled-percent",
        type=float,
        default=100,
        help="training lines that are used",
    )
    run_parser.add_argument(
        "--list-trees",
        action="store_true",
        help="list the trees before and after evolution",
    )
    run_parser.add_argument(
        "--validation-percent",
        type=float,
        default=0,
        help="lines set aside for fitness",
    )
    run_parser.add_argument("--seed", type=int, default=SEED)
    run_parser.add_argument(
        "--strict", action="store_true", help="fail on an invalid line"
    )
    run_parser.add_argument(
        "--overwrite", action="store_true", help="accept an existing output folder"
    )
    run_parser.set_defaults(action=_run_experiment)

    job_parser = subparsers.add_parser("job", help="run a job over a folder of tables")
    job_parser.add_argument("name", choices=jobs(), metavar="name")
    job_parser.add_argument("data_dir")
    job_parser.add_argument(
        "parameters", nargs="*", type=_parameter, metavar="parameter=value"
    )
    job_parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result as Parquet instead of showing it",
    )
    job_parser.set_defaults(action=_run_job)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(action=_list_jobs)
    return parser


def _parameter(text: str) -> tuple[str, Any]:
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _get_spark_session() -> SparkSession:
    # Recording the call site of every column operation doubles the time it takes to build a plan.
    builder = SparkSession.builder.config(
        "spark.python.sql.dataFrameDebugging.enabled", "false"
    )
    return builder.appName("graftwood").getOrCreate()


def _run_experiment(options: argparse.Namespace) -> None:
    arguments = RunArguments(
        **{name: getattr(options, name) for name in _ARGUMENT_TYPES}
    )
    arguments.check()
    results = run(
        _get_spark_session(),
        arguments,
        run_id=options.run_id,
        algo=options.algo,
        width=options.width,
        labeled_percent=options.labeled_percent,
        list_trees=options.list_trees,
        validation_percent=options.validation_percent,
        seed=options.seed,
        strict=options.strict,
        overwrite=options.overwrite,
    )
    results.show(arguments.num_forests + 1 + arguments.generations, truncate=False)


def _run_job(options: argparse.Namespace) -> None:
    job = jobs()[options.name]
    parameters = dict(options.parameters)
    accepted = list(inspect.signature(job).parameters)[2:]
    if unknown := sorted(parameters.keys() - accepted):
        raise ValueError(
            f"{options.name} takes {', '.join(accepted) or 'no parameters'}, not {unknown[0]}"
        )
    result = job(_get_spark_session(), options.data_dir, **parameters)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=False)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in jobs().items():
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
