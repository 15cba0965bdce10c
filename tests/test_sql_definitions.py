"""Every job with a SQL definition matches that reference query under each of its execution plans."""

import pytest

from graftwood import limits
from graftwood.cli import jobs
from graftwood.sql_definitions import load_sql_definitions
from tests.support import assert_matches_sql, session_settings

SKEW_AWARE_JOBS = [
    "accuracy_trend",
    "analyze_results",
    "best_configurations",
    "box_by_stage_and_trees",
    "box_outliers",
    "class_recall_boxes",
    "encode_labels",
    "errors_by_host",
    "model_roundtrip",
    "natural_levels",
    "saved_tree_fitness",
    "scan_results_csv",
    "stage_order",
]


@pytest.mark.parametrize("data_dir", ["tiny", "awkward", "empty"], indirect=True)
@pytest.mark.parametrize("job", load_sql_definitions())
def test_job_matches_sql_definition(spark, job, data_dir):
    assert_matches_sql(jobs()[job](spark, data_dir), job, data_dir)


@pytest.mark.parametrize("job", SKEW_AWARE_JOBS)
def test_skew_aware_plans_match_sql_definition(spark, large_scale_plans, job, awkward):
    assert_matches_sql(jobs()[job](spark, awkward), job, awkward)


@pytest.mark.parametrize(
    "job",
    [
        "predict_tree",
        "predict_unlabeled",
        "accept_offspring",
        "retest_best_ensembles",
        "saved_tree_fitness",
        "stream_attack_alerts",
        "stream_tree_fitness",
    ],
)
def test_sharded_tree_plans_match_sql_definition(spark, job, awkward):
    with session_settings(
        spark, {limits.MODEL_NODES.setting: 70, limits.BLOCK_FLOWS.setting: 10}
    ):
        assert_matches_sql(jobs()[job](spark, awkward), job, awkward)
