"""Dataset, forest and run configuration, and validation rules for run arguments."""

from __future__ import annotations

import hashlib
import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import Any

SEED = 42
TRAIN_PERCENT = 70
GENERATIONS = 15
POPULATION_SIZE = 11
BENIGN = 0


@dataclass(frozen=True)
class DatasetShape:
    """The number of features per example and the number of classes. Class labels start at 0."""

    width: int
    classes: int


FLOWS_SHAPE = DatasetShape(width=80, classes=14)


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for training one random forest."""

    num_trees: int = 10
    impurity: str = "gini"
    max_depth: int = 4
    max_bins: int = 100
    feature_subset: str = "auto"

    def population_size(self, num_forests: int) -> int:
        """Return the number of trees to select: ``num_trees`` for a single forest, otherwise ``num_trees + 1``."""
        return self.num_trees if num_forests == 1 else self.num_trees + 1


def _one_of(*choices: str) -> Callable[[Any], Any]:
    return lambda value: reduce(operator.or_, (value == choice for choice in choices))


# Each rule accepts a scalar or a Column, so the same rules validate a single run and a table of runs.
ARGUMENT_RULES: dict[str, Callable[[Any], Any]] = {
    "num_classes": lambda value: value >= 2,
    "num_trees": lambda value: value >= 1,
    "num_forests": lambda value: value >= 1,
    "impurity": _one_of("gini", "entropy"),
    "max_depth": lambda value: (value >= 0) & (value <= 30),
    "max_bins": lambda value: value >= 2,
    "in_file": lambda value: value != "",
    "out_name": lambda value: value != "",
    "generations": lambda value: value >= 0,
    "feature_subset": _one_of("auto", "all", "sqrt", "log2", "onethird"),
    "training_split": lambda value: (value > 0) & (value < 100),
}


@dataclass(frozen=True)
class RunArguments:
    """The eleven arguments of a run, in command-line order. ``training_split`` is a percentage."""

    num_classes: int
    num_trees: int
    num_forests: int
    impurity: str
    max_depth: int
    max_bins: int
    in_file: str
    out_name: str
    generations: int
    feature_subset: str
    training_split: float

    @classmethod
    def suggested(cls, in_file: str, out_name: str, **overrides: Any) -> RunArguments:
        """Build the default arguments for a three-forest run, with ``overrides`` applied."""
        defaults = {
            **vars(ForestSettings()),
            "num_classes": FLOWS_SHAPE.classes,
            "num_forests": 3,
            "generations": GENERATIONS,
            "training_split": TRAIN_PERCENT,
        }
        return cls(in_file=in_file, out_name=out_name, **(defaults | overrides))

    @property
    def forest(self) -> ForestSettings:
        return ForestSettings(
            self.num_trees,
            self.impurity,
            self.max_depth,
            self.max_bins,
            self.feature_subset,
        )

    def check(self) -> None:
        """Validate the arguments, raising a ValueError that lists all missing or invalid ones."""
        invalid_args = [
            f"{name}={value!r}"
            for name, value in vars(self).items()
            if value is None or not ARGUMENT_RULES[name](value)
        ]
        if invalid_args:
            raise ValueError(f"Invalid run arguments: {', '.join(invalid_args)}")


@dataclass(frozen=True)
class Run:
    """A run's arguments and its metadata for reports and charts: ID, series name (``algo``) and seed."""

    arguments: RunArguments
    run_id: int
    algo: str
    seed: int = SEED

    @classmethod
    def of(
        cls,
        arguments: RunArguments,
        seed: int = SEED,
        run_id: int | None = None,
        algo: str | None = None,
    ) -> Run:
        """Create a run. ``run_id`` defaults to a hash of the arguments and seed, ``algo`` to the forest and tree counts."""
        if run_id is None:
            serialized = repr(
                [
                    vars(arguments)
                    | {"training_split": float(arguments.training_split)},
                    seed,
                ]
            )
            run_id = int(hashlib.sha256(serialized.encode()).hexdigest()[:13], 16)
        return cls(
            arguments,
            run_id,
            algo or f"forests={arguments.num_forests} trees={arguments.num_trees}",
            seed,
        )

    def record(self) -> dict[str, Any]:
        return {
            "run_id": self.run_id,
            "algo": self.algo,
            **vars(self.arguments),
            "seed": self.seed,
        }
