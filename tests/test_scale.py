"""Scalability tests covering scan pruning, shuffle avoidance and skew handling."""

import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, spark_partition_id, when

from graftwood import limits
from graftwood.cli import jobs
from graftwood.folders import checkpoint, get_shared_folder
from graftwood.operators.boxes import compute_box_stats
from graftwood.operators.examples import TEST, random_percent, side, assign_split
from graftwood.operators.gene_pool import GenePool
from graftwood.operators.lookups import join_lookup
from graftwood.operators.ranking import number_rows
from graftwood.operators.small_tables import create_local_df
from graftwood.operators.voting import classify
from graftwood.plans import saved_ensembles, scoring
from graftwood.sources.inputs import load_pool
from graftwood.sources.labeled_csv import LINE_KEY, parsed_csv
from graftwood.sources.tables import read_table, stream_table
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    assert_same_rows,
    load,
    rows_of,
    session_settings,
    write_text_files,
)


@pytest.fixture
def plan_of(spark, tiny, capsys):
    def explain(job, mode="simple"):
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
            jobs()[job](spark, tiny).explain(mode=mode)
        return capsys.readouterr().out

    return explain


def make_skewed_df(spark):
    """Create a DataFrame in which half the rows of every partition have a null key."""
    return spark.range(0, 8000, numPartitions=16).select(
        when(col("id") % 2 == 1, col("id") % 100).alias("key")
    )


def get_max_partition_size(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize(
    "job",
    [
        "labeled_points",
        "train_test_split",
        "split_keyless_lines",
        "predict_tree",
        "majority_vote",
        "weighted_vote",
        "report_class_metrics",
        "report_confusion_cells",
    ],
)
def test_map_only_jobs_do_not_shuffle(plan_of, job):
    assert "Exchange" not in plan_of(job)


@pytest.mark.parametrize(
    ("job", "scan_detail"),
    [
        ("tree_fitness", "ReadSchema: struct<features:array<double>,label:int>"),
        ("tree_fitness", "LessThanOrEqual(label,13)"),
        ("hardest_flows", "ReadSchema: struct<flow_id:bigint,host:string,label:int>"),
        (
            "stage_metrics",
            "ReadSchema: struct<run_id:bigint,stage:string,label:int,prediction:int>",
        ),
        ("pair_donors", "EqualTo(node_pos,1)"),
        ("select_stages", "In(stage, [BEST TREES SELECTION MODEL,"),
        ("encode_labels", "ReadSchema: struct<flow_id:bigint,class_name:string>"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(plan_of, job, scan_detail):
    assert scan_detail in plan_of(job)


@pytest.mark.parametrize(
    "job",
    [
        "tree_agreement",
        "confusion_matrix",
        "class_distribution",
        "saved_tree_fitness",
        "run_completeness",
    ],
)
def test_jobs_avoid_cartesian_and_nested_loop_joins(plan_of, job):
    plan = plan_of(job)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


@pytest.mark.parametrize(
    "job",
    [
        "labeled_points",
        "scan_labeled_csv",
        "scan_results_csv",
        "report_class_metrics",
        "run_completeness",
    ],
)
def test_parsing_codegen_stays_below_jit_method_size_limit(spark, plan_of, job):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(job, "codegen"))
    assert max(map(int, method_sizes)) < 6000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join_and_distributes_hot_key(
    spark, large_scale_plans, how
):
    df = make_skewed_df(spark)
    lookup_df = create_local_df(
        spark,
        [(None, "null"), (1, "one"), (1, "again"), (500, "unused")],
        "key bigint, fact string",
    )
    joined_df = join_lookup(df, lookup_df, ["key"], how)
    assert_same_rows(
        joined_df,
        df.join(lookup_df, df.key.eqNullSafe(lookup_df.key), how).drop(lookup_df.key),
    )
    assert get_max_partition_size(joined_df) < 2000


def test_number_rows_distributes_duplicate_rows_across_partitions(spark):
    settings = {
        limits.GROUP_ROWS.setting: 100,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        hot_key_df = number_rows(
            make_skewed_df(spark).withColumn("value", lit(0)), ["key"], ["value"]
        ).filter("key IS NULL")
        assert sorted(rows_of(hot_key_df.select("row_no", "n_in_group"))) == [
            (row_no, 4000) for row_no in range(1, 4001)
        ]
        assert get_max_partition_size(hot_key_df) < 2000


def test_quartiles_of_large_groups_are_exact_for_any_distribution(
    spark, large_scale_plans
):
    rng = np.random.default_rng(3)
    groups = {
        "wide": rng.normal(size=402) * 10.0 ** rng.integers(-300, 300, 402),
        "narrow": 0.9 + rng.random(403) * 1e-7,
        "negative": -rng.random(404),
        "tied": np.repeat([-0.0, 0.0, 0.5], [100, 101, 200]),
        "pair": np.array([0.1, 0.7]),
        None: np.array([0.3]),
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    box_stats_df = compute_box_stats(
        create_local_df(spark, rows, "name string, value double"), ["name"], "value"
    )
    expected = [
        (name, *np.quantile(values, [0.25, 0.5, 0.75]))
        for name, values in groups.items()
    ]
    assert_same_rows(box_stats_df.select("name", "q1", "median", "q3"), expected)


def test_tree_exceeding_node_limit_is_traversed_with_joins(spark, awkward, tmp_path):
    for table in ("labeled_flows", "stage_predictions"):
        append_parquet_file(tmp_path, table, load(awkward, table))
    for table in ("pool_nodes", "saved_nodes"):
        append_parquet_file(
            tmp_path,
            table,
            [row for row in rows_of(load(awkward, table)) if row[2] < 16],
        )
    with session_settings(spark, {limits.MODEL_NODES.setting: 7}):
        assert_matches_sql(
            scoring.predict_tree(spark, str(tmp_path)), "predict_tree", tmp_path
        )
        for job in ("saved_tree_fitness", "evolve_saved_ensembles"):
            assert_matches_sql(jobs()[job](spark, str(tmp_path)), job, tmp_path)


@pytest.mark.parametrize("model_nodes", [7, 100])
def test_classifies_stream_with_model_too_large_to_broadcast(
    spark, awkward, tmp_path, model_nodes
):
    with session_settings(spark, {limits.MODEL_NODES.setting: model_nodes}):
        model = load_pool(spark, awkward)
        stream_df = classify(
            stream_table(spark, awkward, "flow_feed"), model, ["flow_id"]
        )
    writer = stream_df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", str(tmp_path / "progress")
    )
    writer.start(str(tmp_path / "out")).awaitTermination()
    expected_df = classify(
        read_table(spark, awkward, "flow_feed"), load_pool(spark, awkward), ["flow_id"]
    )
    assert not model.is_broadcast
    assert_same_rows(spark.read.parquet(str(tmp_path / "out")), expected_df)


def test_hot_key_in_single_input_partition_is_redistributed(spark, large_scale_plans):
    df = spark.range(0, 8000, numPartitions=1).withColumn(
        "key", (col("id") > 100).cast("int")
    )
    assert (
        get_max_partition_size(
            join_lookup(
                df,
                create_local_df(spark, [(1, "one")], "key int, fact string"),
                ["key"],
            )
        )
        < 2000
    )


def test_flow_held_out_by_every_run_avoids_shuffled_hash_join(
    spark, tmp_path, large_scale_plans, plan_of
):
    append_parquet_file(tmp_path, "labeled_flows", [(7, None, None, [0.0] * 80, 3)])
    append_parquet_file(
        tmp_path,
        "stage_predictions",
        [(run_id, "any", 7, 3, 3) for run_id in range(200)],
    )
    append_parquet_file(
        tmp_path,
        "saved_nodes",
        [(run_id, 0, 1, None, None, run_id % 14) for run_id in range(200)],
    )
    fitness_df = saved_ensembles.saved_tree_fitness(spark, str(tmp_path)).select(
        "run_id", "n_flows", "fitness"
    )
    assert_same_rows(
        fitness_df, [(run_id, 1, int(run_id % 14 == 3)) for run_id in range(200)]
    )
    assert "ShuffledHashJoin" not in plan_of("saved_tree_fitness")


def test_gene_pool_size_limit_counts_trees_not_shards(spark, tiny):
    with session_settings(spark, {limits.MODEL_NODES.setting: 100}):
        assert (
            len(
                GenePool(
                    read_table(spark, tiny, "pool_nodes"), max_trees=50
                ).trees.roots
            )
            == 50
        )


def test_csv_is_materialized_once_and_reads_are_pruned_by_split(spark, tiny, tmp_path):
    input_dir = write_text_files(load(tiny, "flow_lines"), tmp_path / "csv")
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    existing_paths = set(shared_dir.rglob("*"))
    with parsed_csv(
        spark, input_dir, 14, split=assign_split(random_percent(LINE_KEY), 70)
    ) as parsed:
        for path in shared_dir.glob("examples-*/**/*.parquet"):
            if path.parent.name != "split=test":
                path.write_text("made up for the test: reading this file fails")
        assert len(side(parsed.examples, TEST).collect()) == parsed.counts[TEST] > 0
    leftover_files = [
        path for path in set(shared_dir.rglob("*")) - existing_paths if path.is_file()
    ]
    assert sum(path.stat().st_size for path in leftover_files) < 5000


def test_size_estimates_do_not_compound_across_iterative_joins(spark):
    df = spark.range(3, numPartitions=1)
    for _ in range(9):
        df = checkpoint(df.join(broadcast(df), "id"))
    assert (
        df.count() == 3
        and df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**80
    )
