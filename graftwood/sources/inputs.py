"""Readers for the inputs shared by most jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graftwood.operators.ensemble import Ensemble
from graftwood.operators.examples import filter_valid_examples
from graftwood.sources.tables import read_table

FLOW_KEY = ("flow_id",)


def read_valid_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_examples(read_table(spark, data_dir, "labeled_flows"))


def load_pool(spark: SparkSession, data_dir: str) -> Ensemble:
    return Ensemble(read_table(spark, data_dir, "pool_nodes"))
