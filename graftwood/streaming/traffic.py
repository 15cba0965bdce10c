"""Classify the sensor feed as it arrives."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    min_by,
    struct,
    unix_micros,
    when,
)

from graftwood.functions.flows import utc_day, utc_hour
from graftwood.functions.numbers import is_finite_vector, sum_if
from graftwood.operators.ensemble import Ensemble
from graftwood.operators.labels import with_label
from graftwood.operators.metrics import is_right
from graftwood.operators.voting import classify
from graftwood.settings import BENIGN, FLOWS_SHAPE
from graftwood.sources.inputs import load_pool
from graftwood.sources.parts import PartitionedTable, SumTable
from graftwood.sources.tables import SCHEMAS, read_table, stream_table
from graftwood.streaming.deliveries import deduplicate_flows
from graftwood.streaming.job import StreamJob, computed_once

LATENESS_THRESHOLD_MICROS = 10 * 60 * 10**6

_ALERT_SCHEMA = "flow_id bigint, host string, started_at timestamp, prediction int, votes int, family string"


class FeedScoringJob(StreamJob):
    """Base class for jobs that write deduplicated flows with the model's ``prediction`` and ``votes``.

    A broadcast model scores flows before deduplication, so their features are never shuffled. A model too large
    to broadcast scores each micro-batch after deduplication, where a shuffle can co-locate its shards and the flows.
    """

    def __init__(self, model: Ensemble, folder: str | None = None):
        super().__init__(model.nodes.sparkSession, folder)
        self._model = model

    @abstractmethod
    def choose(self, feed_df: DataFrame) -> DataFrame:
        """Select the rows and columns that the job needs, including ``flow_id`` and ``features``."""

    @abstractmethod
    def record(self, scored_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of scored, deduplicated flows."""

    def score(self, flows_df: DataFrame) -> DataFrame:
        return classify(flows_df, self._model, flows_df.drop("features").columns)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        flows_df = self.choose(stream_df)
        return deduplicate_flows(
            self.score(flows_df) if self._model.is_broadcast else flows_df
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.record(batch if self._model.is_broadcast else self.score(batch), batch_id)


class AttackAlerts(FeedScoringJob):
    """Appends flows classified as attacks to ``alerts`` and quarantines those with invalid features in ``set_aside``."""

    def __init__(self, model: Ensemble, classes: DataFrame, folder: str | None = None):
        super().__init__(model, folder)
        self._families = classes.select(col("label").alias("prediction"), "family")
        self.alerts = PartitionedTable(
            self.spark, f"{self.folder}/alerts", _ALERT_SCHEMA
        )
        self.set_aside = PartitionedTable(
            self.spark, f"{self.folder}/set_aside", SCHEMAS["flow_feed"]
        )

    def choose(self, feed_df: DataFrame) -> DataFrame:
        features = col("features")
        return feed_df.withColumn(
            "broken_features",
            when(~is_finite_vector(features, FLOWS_SHAPE.width), features),
        )

    def score(self, flows_df: DataFrame) -> DataFrame:
        """Score flows and drop benign ones. Their duplicates are also benign, so they need no deduplication state."""
        return super().score(flows_df).filter(~col("prediction").eqNullSafe(BENIGN))

    def record(self, scored_df: DataFrame, batch_id: int) -> None:
        is_classified = col("prediction").isNotNull()
        with computed_once(scored_df):
            self.alerts.add(
                batch_id,
                scored_df.filter(is_classified).join(
                    self._families, "prediction", "left"
                ),
            )
            self.set_aside.add(
                batch_id,
                scored_df.filter(~is_classified).withColumnRenamed(
                    "broken_features", "features"
                ),
            )

    def read(self) -> DataFrame:
        return self.alerts.read()


class AttackWindows(FeedScoringJob):
    """Maintains hourly ``counts`` per host and class, and reports the top attack. Late flows update their event-time hour."""

    _KEYS = ["hour_start", "host", "prediction"]

    def __init__(self, model: Ensemble, folder: str | None = None):
        super().__init__(model, folder)
        schema = (
            "hour_start timestamp, host string, prediction int, n bigint, n_late bigint"
        )
        self.counts = SumTable(self.spark, f"{self.folder}/counts", schema, self._KEYS)

    def choose(self, feed_df: DataFrame) -> DataFrame:
        is_late = (
            unix_micros("exported_at") - unix_micros("started_at")
            > LATENESS_THRESHOLD_MICROS
        )
        return feed_df.filter(col("started_at").isNotNull()).select(
            "flow_id",
            "features",
            "host",
            utc_hour(col("started_at")).alias("hour_start"),
            is_late.alias("is_late"),
        )

    def record(self, scored_df: DataFrame, batch_id: int) -> None:
        grouped = scored_df.dropna(subset="prediction").groupBy(*self._KEYS)
        self.counts.apply(
            grouped.agg(count("*").alias("n"), count_if("is_late").alias("n_late")),
            batch_id,
        )

    def read(self) -> DataFrame:
        is_attack = col("prediction") != BENIGN
        return (
            self.counts.read()
            .groupBy("hour_start", "host")
            .agg(
                F.sum("n").alias("n_flows"),
                sum_if(is_attack).alias("n_attacks"),
                F.sum("n_late").alias("n_late"),
                min_by(
                    "prediction", when(is_attack, struct(-col("n"), "prediction"))
                ).alias("top_attack"),
            )
        )


class DailyAccuracy(FeedScoringJob):
    """Tracks the model's per-class recall and overall accuracy for each UTC day, against analyst labels."""

    _KEYS = ["day", "label"]

    def __init__(self, model: Ensemble, classes: DataFrame, folder: str | None = None):
        super().__init__(model, folder)
        self._classes = classes
        schema = "day date, label int, n_flows bigint, n_right bigint"
        self.counts = SumTable(self.spark, f"{self.folder}/counts", schema, self._KEYS)

    def choose(self, feed_df: DataFrame) -> DataFrame:
        labeled_df = with_label(feed_df, self._classes).withColumn(
            "day", utc_day(col("started_at"))
        )
        return labeled_df.dropna(subset=self._KEYS).select(
            "flow_id", "features", *self._KEYS
        )

    def record(self, scored_df: DataFrame, batch_id: int) -> None:
        grouped = scored_df.dropna(subset="prediction").groupBy(*self._KEYS)
        self.counts.apply(
            grouped.agg(
                count("*").alias("n_flows"), count_if(is_right()).alias("n_right")
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        day_window = Window.partitionBy("day")
        return self.counts.read().withColumns(
            {
                "recall": col("n_right") / col("n_flows"),
                "day_accuracy": F.sum("n_right").over(day_window)
                / F.sum("n_flows").over(day_window),
            }
        )


def stream_attack_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one alert for each flow that the pool's majority vote classifies as an attack."""
    job = AttackAlerts(
        load_pool(spark, data_dir),
        read_table(spark, data_dir, "traffic_classes"),
        output_dir,
    )
    return job.drain(stream_table(spark, data_dir, "flow_feed"))


def stream_attack_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify the feed with the pool and count flows, attacks and late exports per hour and host."""
    return AttackWindows(load_pool(spark, data_dir), output_dir).drain(
        stream_table(spark, data_dir, "flow_feed")
    )


def stream_daily_accuracy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the pool's accuracy on labeled flows by day and class, to show when it needs retraining."""
    job = DailyAccuracy(
        load_pool(spark, data_dir),
        read_table(spark, data_dir, "traffic_classes"),
        output_dir,
    )
    return job.drain(stream_table(spark, data_dir, "flow_feed"))
