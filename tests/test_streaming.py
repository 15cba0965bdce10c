"""Streaming jobs match the batch result for any micro-batch split and recover from restarts and failures."""

from itertools import pairwise

import pyarrow.compute as pc
import pytest
from pyspark.errors import StreamingQueryException

from graftwood import limits
from graftwood.plans.resuming import IncompatibleStateError
from graftwood.sources.inputs import load_pool
from graftwood.sources.tables import read_table, stream_table
from graftwood.streaming.learning import EvolvingClassifier, stream_evolve_and_classify
from graftwood.streaming.monitoring import (
    ExampleLoader,
    LatestReports,
    StageMetrics,
    TreeFitness,
)
from graftwood.streaming.traffic import AttackAlerts, AttackWindows, DailyAccuracy
from tests import brute_force
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    assert_same_rows,
    load,
    rows_of,
    session_settings,
    run_reference_sql,
)

JOB_INPUT_TABLES = {
    "stream_labeled_csv": "flow_lines",
    "stream_attack_alerts": "flow_feed",
    "stream_attack_windows": "flow_feed",
    "stream_daily_accuracy": "flow_feed",
    "stream_tree_fitness": "labeled_flows",
    "stream_stage_metrics": "stage_predictions",
    "stream_latest_reports": "run_reports",
}


def make_job(job_name, spark, data_dir, output_dir):
    pool = load_pool(spark, data_dir)
    classes = read_table(spark, data_dir, "traffic_classes")
    job_class, *args = {
        "stream_labeled_csv": (ExampleLoader, spark),
        "stream_attack_alerts": (AttackAlerts, pool, classes),
        "stream_attack_windows": (AttackWindows, pool),
        "stream_daily_accuracy": (DailyAccuracy, pool, classes),
        "stream_tree_fitness": (TreeFitness, pool),
        "stream_stage_metrics": (StageMetrics, spark),
        "stream_latest_reports": (LatestReports, spark),
    }[job_name]
    return job_class(*args, str(output_dir))


def fail_before_commit(job, stream):
    """Fail the job after it writes a micro-batch but before Spark commits that batch to the checkpoint."""
    original_store = job.store

    def store_and_fail(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise RuntimeError("stopped on purpose")

    job.store = store_and_fail
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        job.drain(stream)


@pytest.mark.parametrize("name", JOB_INPUT_TABLES)
def test_result_is_unaffected_by_arrival_order_restarts_and_batch_replay(
    spark, name, awkward, tmp_path
):
    table = JOB_INPUT_TABLES[name]
    input_dir = str(tmp_path / "inbox")
    rows = load(awkward, table)
    midpoint = len(rows) // 2
    append_parquet_file(input_dir, table, rows.slice(midpoint))
    make_job(name, spark, awkward, tmp_path).drain(
        stream_table(spark, input_dir, table)
    )
    append_parquet_file(input_dir, table, rows.slice(0, midpoint))
    fail_before_commit(
        make_job(name, spark, awkward, tmp_path), stream_table(spark, input_dir, table)
    )
    result = make_job(name, spark, awkward, tmp_path).drain(
        stream_table(spark, input_dir, table)
    )
    assert_matches_sql(result, name, awkward)


def test_lines_are_loaded_as_examples_or_quarantined(spark, awkward, tmp_path):
    job = ExampleLoader(spark, str(tmp_path))
    job.drain(stream_table(spark, awkward, "flow_lines", files_per_batch=1))
    assert job.examples.numbers() == [0, 1, 2]
    assert_matches_sql(job.examples.read(), "labeled_points", awkward)
    data_lines = load(awkward, "flow_lines").filter(pc.field("line_no") > 1)
    assert job.quarantine.read().count() + job.examples.read().count() == len(
        data_lines
    )


def test_long_running_job_quarantines_invalid_flows_exactly_once(
    spark, awkward, tmp_path
):
    job = make_job("stream_attack_alerts", spark, awkward, tmp_path)
    query = job.start(
        stream_table(spark, awkward, "flow_feed", files_per_batch=2),
        every="100 milliseconds",
    )
    query.processAllAvailable()
    query.stop()
    invalid_flows = {
        flow[0]: flow
        for flow in rows_of(load(awkward, "flow_feed"))
        if not brute_force.is_valid_vector(flow[4])
    }
    assert_same_rows(job.set_aside.read(), list(invalid_flows.values()))
    assert list(tmp_path.glob("progress/state/**/*.changelog"))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_backlog_is_processed_in_bounded_batches(spark, awkward, tmp_path):
    job = ExampleLoader(spark, str(tmp_path))
    result = job.drain(stream_table(spark, awkward, "flow_lines", batch_bytes=1))
    assert job.examples.numbers() == [0, 1, 2]
    assert_matches_sql(result, "stream_labeled_csv", awkward)


@pytest.fixture(params=[limits.GRAFT_COUNTS.default, 0])
def any_graft_counts(spark, request):
    with session_settings(spark, {limits.GRAFT_COUNTS.setting: request.param}):
        yield


def test_ensemble_evolves_on_cumulative_labels_and_classifies_later_flows(
    spark, small, tmp_path, any_graft_counts
):
    nodes = read_table(spark, small, "pool_nodes")
    classes = read_table(spark, small, "traffic_classes")
    feed = load(small, "flow_feed")
    input_dir = str(tmp_path / "inbox")
    labels = {
        row["flow_id"]: row["label"]
        for row in run_reference_sql("prepare_labeled_csv", small).to_pylist()
    }
    population = [
        tree._replace(fitness=1) for tree in brute_force.score_tree_pool(small, [])
    ]
    generation = None
    completed_generations = 0
    labeled_flows = []
    expected = {}
    initial_tree_ids = []

    # The first micro-batch is too small to rank trees reliably by fitness.
    for start, end in pairwise([0, 3, 500, len(feed)]):
        append_parquet_file(input_dir, "flow_feed", feed[start:end])
        stream = stream_table(spark, input_dir, "flow_feed")
        if start == 500:
            fail_before_commit(
                EvolvingClassifier(nodes, classes, str(tmp_path)), stream
            )
        job = EvolvingClassifier(nodes, classes, str(tmp_path))
        job.drain(stream)

        for flow in feed[start:end].to_pylist():
            flow_id, is_valid = flow["flow_id"], brute_force.is_valid_vector(
                flow["features"]
            )
            if flow_id not in expected:
                expected[flow_id] = generation, (
                    brute_force.predict_ensemble(population, flow["features"])
                    if is_valid
                    else None
                )
                if is_valid and labels[flow_id] is not None:
                    labeled_flows.append(flow | {"label": labels[flow_id]})
        rescored_offspring = [
            tree._replace(fitness=brute_force.fitness(tree.nodes, labeled_flows))
            for tree in population
            if tree.born
        ]
        initial_population = brute_force.rank_trees(
            rescored_offspring + brute_force.score_tree_pool(small, labeled_flows)
        )[:11]
        population = brute_force.simulate_evolution(
            initial_population, labeled_flows, 5, after=completed_generations
        )[-1].survivors
        initial_tree_ids.append({tree.tree_no for tree in initial_population})
        generation = completed_generations = completed_generations + 5
        saved_trees = brute_force.rank_trees(
            brute_force.build_model(job.newest_model().toArrow().to_pylist())
        )
        assert [tree[:3] for tree in saved_trees] == [tree[:3] for tree in population]

    assert any(tree.born > 5 for tree in population)
    assert (
        brute_force.score_tree_pool(small, labeled_flows)[0].tree_no
        in initial_tree_ids[1] - initial_tree_ids[0]
    )
    predictions = job.read().select("flow_id", "generation", "prediction")
    assert_same_rows(
        predictions, [(flow_id, *values) for flow_id, values in expected.items()]
    )

    with pytest.raises(IncompatibleStateError):
        EvolvingClassifier(nodes.filter("tree_no > 0"), classes, str(tmp_path))


def test_empty_feed_saves_no_model(spark, empty, tmp_path):
    assert stream_evolve_and_classify(spark, empty, str(tmp_path)).collect() == []
    assert not (tmp_path / "models").exists()
