"""Test helpers for measuring Spark shuffle writes and running DuckDB queries."""

import uuid
from typing import NamedTuple

import duckdb

from tests.support import load


class ShuffleMetrics(NamedTuple):
    n_rows: int
    n_bytes: int


def measure_shuffle(spark, action):
    """Run ``action()`` and return its result with the shuffle write metrics summed over its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    return result, ShuffleMetrics(
        sum(s.shuffleWriteRecords() for s in stages),
        sum(s.shuffleWriteBytes() for s in stages),
    )


def run_duckdb_query(query, data_dir, table):
    with duckdb.connect() as connection:
        connection.register(table, load(data_dir, table))
        return connection.sql(query).to_arrow_table()
