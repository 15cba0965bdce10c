"""A ``pyspark.ml`` estimator that wraps the experiment for use with pipelines, tuning and arbitrary input schemas."""

from __future__ import annotations

from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    HasSeed,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when, xxhash64

from graftwood.folders import checkpoint
from graftwood.functions.numbers import is_integer_in_range
from graftwood.operators.ensemble import Ensemble
from graftwood.operators.examples import (
    TEST,
    TRAIN,
    side,
    filter_valid_examples,
    with_split,
)
from graftwood.operators.experiment import evolve_trials, train_trial
from graftwood.operators.ranking import number_rows
from graftwood.operators.training import training_set
from graftwood.operators.voting import classify
from graftwood.settings import FLOWS_SHAPE, SEED, RunArguments, DatasetShape
from graftwood.sources.models import load_model, save_model

# Maps estimator params to the corresponding RunArguments fields.
_PARAM_TO_ARGUMENT = {
    "numClasses": "num_classes",
    "numTrees": "num_trees",
    "numForests": "num_forests",
    "impurity": "impurity",
    "maxDepth": "max_depth",
    "maxBins": "max_bins",
    "generations": "generations",
    "featureSubsetStrategy": "feature_subset",
    "trainPercent": "training_split",
}


def _param(name: str, doc: str, type_converter=TypeConverters.toInt) -> Param:
    return Param(Params._dummy(), name, doc, type_converter)


class _VectorParams(
    HasFeaturesCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable
):
    numFeatures = _param("numFeatures", "entries of a feature vector")

    def _features(self, dataset: DataFrame) -> Column:
        vector = col(self.getFeaturesCol())
        is_ml_vector = isinstance(dataset.select(vector).schema[0].dataType, VectorUDT)
        array = (
            when(vector.isNotNull(), vector_to_array(vector))
            if is_ml_vector
            else vector
        )
        return array.cast("array<double>").alias("features")


class EvolvedForestClassifier(Estimator, _VectorParams, HasLabelCol, HasSeed):
    """Trains forests on ``trainPercent`` of the rows, then selects and evolves their trees on the held-out rows.

    Features can be an ML vector or a numeric array. Rows with invalid features or labels are dropped.
    """

    numClasses = _param("numClasses", "number of classes, which count from 0")
    numTrees = _param("numTrees", "trees per forest")
    numForests = _param("numForests", "forests in the pool")
    impurity = _param("impurity", "gini or entropy", TypeConverters.toString)
    maxDepth = _param("maxDepth", "depth of a tree at most; 0 is a lone leaf")
    maxBins = _param("maxBins", "bins per feature")
    generations = _param("generations", "generations of grafting; 0 only selects")
    featureSubsetStrategy = _param(
        "featureSubsetStrategy",
        "auto, all, sqrt, log2 or onethird",
        TypeConverters.toString,
    )
    trainPercent = _param(
        "trainPercent",
        "percentage of the rows that grows the forests",
        TypeConverters.toFloat,
    )
    idCol = _param(
        "idCol",
        "column that tells rows apart; without it, equal rows share a side",
        TypeConverters.toString,
    )

    def __init__(self, **params: Any):
        super().__init__()
        defaults = RunArguments.suggested("dataset", "model")
        self._setDefault(seed=SEED, numFeatures=FLOWS_SHAPE.width)
        self._setDefault(
            **{
                param: getattr(defaults, argument)
                for param, argument in _PARAM_TO_ARGUMENT.items()
            }
        )
        self.setParams(**params)

    def setParams(self, **params: Any) -> EvolvedForestClassifier:
        return self._set(**params)

    def _fit(self, dataset: DataFrame) -> EvolvedForestModel:
        overrides = {
            argument: self.getOrDefault(param)
            for param, argument in _PARAM_TO_ARGUMENT.items()
        }
        run_args = RunArguments.suggested("dataset", "model", **overrides)
        run_args.check()
        shape = DatasetShape(self.getOrDefault(self.numFeatures), run_args.num_classes)
        seed = self.getSeed()

        features = self._features(dataset)
        raw_label = col(self.getLabelCol()).cast("double")
        label = when(
            is_integer_in_range(raw_label, 0, shape.classes - 1), raw_label.cast("int")
        )
        row_id = (
            col(self.getOrDefault(self.idCol))
            if self.isSet(self.idCol)
            else xxhash64(features, label)
        )
        valid_df = filter_valid_examples(
            dataset.select(row_id.alias("id"), features, label.alias("label")), shape
        )
        examples = with_split(valid_df, ["id"], run_args.training_split, seed=seed)

        train_df, key_cols = side(examples, TRAIN), ["id"]
        if not self.isSet(self.idCol):
            train_df = number_rows(train_df, ["id"], ["label"])
            key_cols = ["id", "row_no"]
        with training_set(train_df, key_cols, shape) as training:
            trial = train_trial(
                training,
                run_args.forest,
                run_args.num_forests,
                run_args.generations,
                seed,
            )
        (experiment,) = evolve_trials([trial], side(examples, TEST), seed)
        return self._copyValues(EvolvedForestModel(checkpoint(experiment.model())))


class EvolvedForestModel(Model, _VectorParams):
    """Predicts by weighted vote of the trees in ``nodes``. Rows with invalid features get a null prediction."""

    def __init__(self, nodes: DataFrame | None = None):
        super().__init__()
        self._setDefault(numFeatures=FLOWS_SHAPE.width)
        self.nodes = nodes

    def _transform(self, dataset: DataFrame) -> DataFrame:
        input_df = dataset.select(struct("*").alias("row"), self._features(dataset))
        predictions = classify(
            input_df, Ensemble(self.nodes), ["row"], self.getOrDefault(self.numFeatures)
        )
        return predictions.select(
            "row.*", col("prediction").cast("double").alias(self.getPredictionCol())
        )

    def write(self) -> DefaultParamsWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ModelReader(cls)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        save_model(self.instance.nodes, f"{path}/trees")


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> EvolvedForestModel:
        model = super().load(path)
        model.nodes = load_model(self.sparkSession, f"{path}/trees")
        return model
