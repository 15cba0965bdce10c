"""The estimator works in Spark ML pipelines, with vector or array features of any dimension."""

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import col, lit, when

from graftwood.ml import EvolvedForestClassifier
from graftwood.operators.metrics import (
    SUMMARY_METRICS,
    confusion_counts,
    compute_summary_metrics,
)
from graftwood.sources.tables import read_table
from tests import brute_force
from tests.support import assert_same_rows, load, rows_of


def make_measurements_df(spark, start, end):
    size = col("id") % 17
    rate = col("id") * 7 % 13
    label = (
        when(col("id") % 50 == 0, 2).when(size > 11, 1).when(rate > 8, 2).otherwise(0)
    )
    return spark.range(start, end).withColumns(
        {"size": size, "rate": rate, "kind": label.cast("double")}
    )


def test_pipeline_fits_and_predictions_match_after_save_and_load(spark, tmp_path):
    classifier = EvolvedForestClassifier(
        featuresCol="vector",
        labelCol="kind",
        idCol="id",
        numFeatures=2,
        numClasses=3,
        numTrees=3,
        generations=2,
    )
    assembler = VectorAssembler(inputCols=["size", "rate"], outputCol="vector")
    model = Pipeline(stages=[assembler, classifier]).fit(
        make_measurements_df(spark, 0, 1000)
    )
    test_df = make_measurements_df(spark, 1000, 1500)
    predictions_df = model.transform(test_df)
    assert predictions_df.columns == [*test_df.columns, "vector", "prediction"]
    assert (
        predictions_df.drop("prediction").collect()
        == assembler.transform(test_df).collect()
    )

    counts_df = confusion_counts(
        predictions_df.withColumns({"label": col("kind"), "stage": lit("all")}),
        ["stage"],
    )
    actual = (
        compute_summary_metrics(counts_df, ["stage"]).select(*SUMMARY_METRICS).first()
    )
    metric_names = [
        "accuracy",
        "weightedPrecision",
        "weightedRecall",
        "f1",
        "weightedFalsePositiveRate",
    ]
    expected = [
        MulticlassClassificationEvaluator(labelCol="kind", metricName=name).evaluate(
            predictions_df
        )
        for name in metric_names
    ]
    assert list(actual) == pytest.approx(expected) and 0.95 < actual.accuracy < 1

    model.save(str(tmp_path / "model"))
    assert (
        PipelineModel.load(str(tmp_path / "model")).transform(test_df).collect()
        == predictions_df.collect()
    )


def test_rows_with_invalid_features_are_skipped_in_fit_and_get_null_predictions(
    spark, awkward
):
    flows_df = read_table(spark, awkward, "labeled_flows")
    model = EvolvedForestClassifier(
        numTrees=3, featureSubsetStrategy="all", predictionCol="answer"
    ).fit(flows_df)
    trees = brute_force.build_model(model.nodes.toArrow().to_pylist())
    expected = [
        (
            flow_id,
            (
                float(brute_force.predict_ensemble(trees, features))
                if brute_force.is_valid_vector(features)
                else None
            ),
        )
        for flow_id, _, _, features, _ in rows_of(load(awkward, "labeled_flows"))
    ]
    assert_same_rows(model.transform(flows_df).select("flow_id", "answer"), expected)


def test_parameters_are_validated_before_fitting(spark):
    with pytest.raises(ValueError, match="max_bins=1"):
        EvolvedForestClassifier(maxBins=1).fit(spark.range(1))
