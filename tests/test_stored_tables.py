"""Writes to stored tables are idempotent and atomic."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from graftwood.folders import get_shared_folder
from graftwood.operators.small_tables import create_local_df
from graftwood.plans.results_table import ResultsTable
from graftwood.sources.parts import PartitionedTable, SumTable, UpsertTable
from graftwood.sources.tables import read_table
from tests.support import assert_matches_sql, assert_same_rows, rows_of

SCHEMA = "key string, n bigint"


def test_partition_writes_are_idempotent_and_atomic(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path / "with space"), SCHEMA)
    assert table.names() == [] and table.read().collect() == []
    for partition_no in (2, 10, 10):
        table.add(partition_no, create_local_df(spark, [("a", partition_no)], SCHEMA))
    with pytest.raises(Exception, match="interrupted"):
        table.add(
            11,
            spark.range(1).selectExpr(
                "string(raise_error('interrupted')) AS key", "id AS n"
            ),
        )
    assert table.numbers() == [2, 10]
    assert_same_rows(table.read(), [("a", 2), ("a", 10)])


def test_snapshots_preserve_merged_table_contents(spark, tmp_path):
    table = SumTable(spark, str(tmp_path), SCHEMA, ["key"], snapshot_every=2)
    for batch_no in (0, 1, 1, 2, 3, 4):
        table.apply(create_local_df(spark, [(None, 1)], SCHEMA), batch_no)
        assert rows_of(table.read()) == [(None, batch_no + 1)]


def test_upsert_keeps_latest_row_per_key_including_nulls(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"], snapshot_every=2)
    for batch_no, rows in enumerate(
        [[("a", 9), ("b", 9), (None, 9)], [("a", 1)], [(None, None), ("c", 3)]]
    ):
        table.apply(create_local_df(spark, rows, SCHEMA), batch_no)
    assert_same_rows(table.read(), [("a", 1), ("b", 9), ("c", 3), (None, None)])


def test_merge_reports_is_order_independent_and_idempotent(spark, awkward, tmp_path):
    table = ResultsTable(spark, str(tmp_path))
    table.load(read_table(spark, awkward, "run_results"))
    reports_df = read_table(spark, awkward, "run_reports")
    for batch_filter in (
        "report_id BETWEEN 1 AND 5",
        "report_id > 5",
        "report_id = 0",
        "report_id > 5",
    ):
        table.merge_reports(reports_df.filter(batch_filter))
    assert_matches_sql(table.read(), "upsert_results", awkward)

    with pytest.raises(Exception, match="interrupted"):
        table.merge_reports(
            reports_df.withColumn("body", raise_error("interrupted").cast("string"))
        )
    assert_matches_sql(
        ResultsTable(spark, str(tmp_path)).read(), "upsert_results", awkward
    )


def test_cluster_requires_configured_checkpoint_dir():
    def make_fake_yarn_session(conf, checkpoint_dirs):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    checkpoint_dirs = []
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_yarn_session({}, checkpoint_dirs))
    assert (
        get_shared_folder(
            make_fake_yarn_session(
                {"spark.checkpoint.dir": "hdfs:///shared"}, checkpoint_dirs
            )
        )
        == "hdfs:///shared"
    )
    assert checkpoint_dirs == ["hdfs:///shared"]
