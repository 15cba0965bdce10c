"""Small cases with hand-computed results, so tie-breaking and null handling are verified independently of the SQL.

All runs, flows and reports are synthetic.
"""

import math

import pytest

from graftwood.cli import jobs
from tests.support import append_parquet_file, assert_same_rows

SELECTION = "BEST TREES SELECTION MODEL"
FOREST = "RANDOM FOREST 1"
G1, G2, G3, G15 = (f"GENERATION-{generation}" for generation in (1, 2, 3, 15))


@pytest.fixture
def check(spark, tmp_path):
    def assert_job_output(job_name, expected, **tables):
        for table_name, rows in tables.items():
            append_parquet_file(tmp_path, table_name, rows)
        assert_same_rows(jobs()[job_name](spark, str(tmp_path)), expected)

    return assert_job_output


def make_flow(flow_id, label, *features, host=None):
    return (
        flow_id,
        host,
        None,
        [*map(float, features), *[0.0] * (80 - len(features))],
        label,
    )


def run(
    run_id, trees=10, forests=1, generations=1, split=70.0, depth=4, impurity="gini"
):
    return (
        run_id,
        None,
        "series",
        14,
        trees,
        forests,
        impurity,
        depth,
        100,
        "in",
        "out",
        generations,
        "auto",
        split,
    )


def make_stump(key, feature, threshold, left_label, right_label, own=0):
    """Build node rows for a root and its leaves, prefixed with the two ``key`` columns. A None label omits the leaf."""
    leaves = [
        (*key, position, None, None, label)
        for position, label in ((2, left_label), (3, right_label))
    ]
    return [
        (*key, 1, feature, threshold, own),
        *(leaf for leaf in leaves if leaf[-1] is not None),
    ]


FLOWS = [
    make_flow(1, 0, 1, 9),
    make_flow(2, 0, 2, 0),
    make_flow(3, 1, 3, 9),
    make_flow(4, 2, 4, 0),
    make_flow(5, 0, math.nan),
    make_flow(6, 14),
]


def test_family_confusion(check):
    predictions = [
        (1, G1, 1, 1, 1),
        (1, G1, 1, 1, 1),
        (2, G1, 2, 1, 2),
        (2, G1, 3, 2, 0),
        (1, G1, 4, 9, 9),
    ]
    check(
        "family_confusion",
        [
            (G1, "dos", "dos", 3, 1, 2, 0.75),
            (G1, "dos", "benign", 1, 1, 1, 0.25),
            (G1, None, None, 1, 0, 1, 1.0),
            (G1.lower(), "dos", None, 1, 1, 1, 1.0),
        ],
        stage_predictions=[
            *predictions,
            (1, G1.lower(), 1, 1, 9),
            (1, G1, 5, 1, None),
            (1, G1, 6, None, 0),
        ],
        traffic_classes=[
            ("benign", 0, "benign"),
            ("slow", 1, "dos"),
            ("flood", 2, "dos"),
        ],
    )


def test_stage_flips(check):
    before = [
        (1, SELECTION, flow_id, 1, prediction)
        for flow_id, prediction in enumerate([0, 1, 2, 1, None])
    ]
    after = [
        (1, G1, flow_id, 1, prediction)
        for flow_id, prediction in enumerate([1, 0, 3, 1, 1, 1])
    ]
    unmatched = [(1, G3, 0, 1, 0), (2, G1, 0, 1, 1), (1, "GENERATION-02", 0, 1, 0)]
    check(
        "stage_flips",
        [(1, 1, 4, 3, 1, 1)],
        stage_predictions=[*before, *after, after[0], *unmatched],
    )


def test_class_recall_change(check):
    before = [
        (1, SELECTION, *row)
        for row in [(1, 1, 1), (1, 1, 1), (2, 1, 0), (3, 2, 0), (4, 3, 3), (5, 4, 0)]
    ]
    after = [(1, G2, *row) for row in [(1, 1, 0), (3, 2, 0), (5, 4, 4), (6, 5, 5)]]
    ignored_rows = [(1, G1, 4, 3, 3), (1, G3, 1, 1, None), (2, SELECTION, 1, 1, 1)]
    expected = [
        (1, 1, 2, 2 / 3, 0.0, True),
        (1, 2, 2, 0.0, 0.0, False),
        (1, 4, 2, 0.0, 1.0, False),
    ]
    check(
        "class_recall_change", expected, stage_predictions=before + after + ignored_rows
    )


def test_hardest_flows(check):
    base_rows = [(1, G1, flow_id, 0, 0) for flow_id in [*range(1, 26), 90, 91]]
    extra_rows = [
        (2, G1, 25, 1, 0),
        (2, G1, 1, None, 1),
        (1, G2, 2, 0, 1),
        (2, G1, 3, 1, None),
        (1, G2, 4, 1, 5),
    ]
    check(
        "hardest_flows",
        [
            (1, 1, 25, "h", 2, 2),
            *((1, rank, rank + 1, "h", 1, 1) for rank in range(2, 21)),
        ],
        stage_predictions=base_rows + extra_rows,
        labeled_flows=[
            *(make_flow(flow_id, 1, host="h") for flow_id in range(1, 26)),
            make_flow(90, 14),
        ],
    )


def test_errors_by_host(check):
    final_stage_rows = [
        (1, G2, *row) for row in [(1, 0, 3), (1, 0, 3), (2, 4, 0), (3, 4, 5), (9, 0, 0)]
    ]
    other_rows = [
        (1, G1, 1, 0, 0),
        (1, G3, 1, 0, None),
        (2, SELECTION, 2, 4, 4),
        (3, FOREST, 2, 4, 0),
    ]
    check(
        "errors_by_host",
        [("a", 2, 1, 2, 2, 0), ("A", 2, 1, 1, 0, 1), (None, 2, 2, 1, 0, 0)],
        stage_predictions=final_stage_rows + other_rows,
        labeled_flows=[
            make_flow(1, 7, host="a"),
            make_flow(2, 7, host="A"),
            make_flow(3, 7),
        ],
    )


def test_run_completeness(check):
    footer = "WeightedFalsePositiveRate=NaN"
    results = [
        (1, FOREST, 0.9),
        (1, FOREST, 0.8),
        (1, G2, 0.9),
        (2, FOREST, 0.9),
        (2, SELECTION, math.nan),
    ]
    bodies = [
        (1, f"Name={SELECTION}\r\n{footer}\r\n"),
        (1, f"Name={G1}\n{footer}\n"),
        (2, f"Name={G1}\n{footer}"),
        (3, None),
    ]
    check(
        "run_completeness",
        [
            (1, 3, 3, None, "complete"),
            (2, 3, 1, SELECTION, "partial"),
            (3, 3, 0, FOREST, "absent"),
        ],
        experiment_runs=[
            run(1),
            run(2),
            run(3, forests=2, generations=0),
            run(4, forests=0),
            run(5, generations=None),
        ],
        run_results=[
            (run_id, stage, None, None, None, None, accuracy)
            for run_id, stage, accuracy in results
        ],
        run_reports=[
            (report_id, run_id, None, body)
            for report_id, (run_id, body) in enumerate(bodies)
        ],
    )


def test_run_cost(check):
    def make_block(stage, *training_times):
        return f"Name={stage}\n" + "".join(
            f"TrainingTime={seconds}\n" for seconds in training_times
        )

    bodies = [
        (
            1,
            make_block(FOREST, 1, 99)
            + make_block(FOREST, " 2E0 ")
            + make_block(SELECTION, 5)
            + make_block(G1, "NaN", 7),
        ),
        (
            2,
            make_block("RANDOM FOREST x", 6)
            + make_block(G1, 0.5)
            + make_block(G2, "0,5")
            + make_block(G3, 4)[:-1],
        ),
        (9, make_block(G1, 3)),
    ]
    check(
        "run_cost",
        [
            (1, 10, "forest", 2, 3, 9.0, 3.0, 6.0),
            (1, 10, "generation", 1, 1, 0.5, 0.5, 0.5),
            (None, None, "generation", 1, 1, 3.0, 3.0, 3.0),
        ],
        experiment_runs=[run(1), run(2)],
        run_reports=[
            (report_id, run_id, None, body)
            for report_id, (run_id, body) in enumerate(bodies)
        ],
    )


def test_evolution_gain(check):
    runs = {
        (1, 10): [(SELECTION, 0.5), (G15, 0.25), (G15, 0.75), (FOREST, 0.5)],
        (2, 10): [(SELECTION, 0.5), (G15, 0.5), (FOREST, 0.5)],
        (3, 10): [(SELECTION, 0.5), (G15, 0.25), ("RANDOM FOREST 01", 0.1)],
        (4, 10): [(SELECTION, 0.5), (G15, math.nan)],
        (1, None): [(SELECTION, 0.25), (G15, 0.5)],
    }
    check(
        "evolution_gain",
        [
            (70.0, 1, 10, 3, 1, 1, 1, 0.5, 0.5, 1),
            (70.0, 1, None, 1, 1, 0, 0, 0.25, 0.5, 0),
        ],
        run_results=[
            (run_id, stage, "", trees, 1, 70.0, accuracy)
            for (run_id, trees), rows in runs.items()
            for stage, accuracy in rows
        ],
    )


def test_best_configurations(check):
    final_accuracies = [
        (1, 0.9),
        (2, 0.6),
        (3, 0.6),
        (4, 0.6),
        (5, 0.6),
        (6, 1.0),
        (7, 1.0),
        (8, 1.0),
        (9, 0.1),
        (9, 0.2),
    ]
    results = [
        *((run_id, G2, accuracy) for run_id, accuracy in final_accuracies),
        (2, G1, 1.0),
        (2, G3, None),
    ]
    runs = [
        run(1),
        run(2),
        run(3, impurity="entropy"),
        run(4, forests=2, trees=1),
        run(5, trees=5, depth=9),
    ]
    check(
        "best_configurations",
        [
            (70.0, 1, 1, 5, 9, "gini", 1, 0.6),
            (70.0, 2, 1, 10, 4, "entropy", 1, 0.6),
            (70.0, 3, 1, 10, 4, "gini", 2, 0.6),
            (10.0, 1, 1, 10, 4, "gini", 1, 0.2),
        ],
        experiment_runs=[
            *runs,
            run(6, split=math.nan),
            run(7, depth=None),
            run(9, split=10.0),
        ],
        run_results=[
            (run_id, stage, None, None, None, None, accuracy)
            for run_id, stage, accuracy in results
        ],
    )


def test_convergence_generation(check):
    first_run = [
        (SELECTION, 0.5),
        (G1, 0.2),
        (G1, 0.7),
        (G2, math.nan),
        (G3, 0.6),
        ("GENERATION-9", 0.7),
        (G15, 0.7),
    ]
    results = [*((1, *row) for row in first_run), (2, SELECTION, 0.4), (3, FOREST, 0.9)]
    check(
        "convergence_generation",
        [(1, 15, 0.7, 1, 9, 1), (2, 0, 0.4, 0, None, 0)],
        run_results=[
            (run_id, stage, None, None, None, None, accuracy)
            for run_id, stage, accuracy in results
        ],
    )


def test_vote_confidence(check):
    # The first two trees each classify three flows correctly, the third none. Flows 3 and 4 tie and resolve to class 1.
    pool = [
        *make_stump((0, 1), 0, 2.0, 0, 1),
        *make_stump((1, 1), 0, 2.0, 0, 2),
        *make_stump((2, 1), 0, 3.0, 5, 1),
    ]
    expected = [(0, 2, 2, 2, 1.0), (1, 1, 1, 1, 0.5), (1, 2, 1, 0, 0.0)]
    check("vote_confidence", expected, labeled_flows=FLOWS, pool_nodes=pool)


def test_node_coverage(check):
    # Flows 3 and 4 route to the missing right child and fall back to the root's class. A leaf's child is unreachable.
    pool = [*make_stump((0, 1), 0, 2.0, 0, None, own=1), (0, 1, 4, None, None, 0)]
    expected = [(0, 1, 4, 1, 3), (0, 2, 2, 2, 2), (0, 4, 0, 0, 0)]
    check("node_coverage", expected, labeled_flows=FLOWS, pool_nodes=pool)


def test_tree_agreement(check):
    pool = [
        *make_stump((0, 1), 0, 2.0, 0, 1),
        *make_stump((4, 2), 0, 2.0, 0, 1),
        (7, 2, 1, None, None, 0),
    ]
    expected = [(0, 4, 4, 3, 1, 0.0), (0, 7, 2, 2, 1, 0.5), (4, 7, 2, 2, 1, 0.5)]
    check("tree_agreement", expected, labeled_flows=FLOWS, pool_nodes=pool)


def test_feature_importance(check):
    # Feature 0 splits the labels into {0, 0} and {1, 2} in two trees: 2 * 2 / 4 * (1 + 1/4 + 1/4). Feature 1 splits
    # them into {0, 2} and {0, 1}, and feature 2 routes every flow left.
    pool = [
        *make_stump((0, 1), 0, 2.0, 0, 1),
        *make_stump((1, 1), 0, 2.0, None, None),
        *make_stump((2, 1), 1, 0.0, 0, 0),
    ]
    expected = [
        (0, 2, 3.0, 6 / 7),
        (1, 1, 0.5, 1 / 7),
        *((feature, 0, 0.0, 0.0) for feature in range(2, 80)),
    ]
    check(
        "feature_importance",
        expected,
        labeled_flows=FLOWS,
        pool_nodes=pool + make_stump((3, 1), 2, 0.0, 0, 1),
    )


def test_feature_importance_without_flows(check):
    expected = [(feature, 0, 0.0, None) for feature in range(80)]
    check(
        "feature_importance",
        expected,
        labeled_flows=[],
        pool_nodes=make_stump((0, 1), 0, 2.0, 0, 1),
    )


def test_evolve_saved_ensembles(check):
    # With two trees, each must be the other's donor. One has the accurate left branch, the other the accurate right.
    nodes = [*make_stump((1, 0), 0, 2.0, 0, 5), *make_stump((1, 1), 0, 2.0, 5, 1)]
    nodes += [
        *make_stump((2, 0), 0, 2.0, 0, 1),
        (2, 1, 1, None, None, 0),
        *make_stump((3, 0), 0, 2.0, 0, 1),
    ]
    check(
        "evolve_saved_ensembles",
        [
            (1, 0, None, None, 2, "dropped", 3),
            (1, 1, None, None, 1, "dropped", 4),
            (1, 1_000_000, 0, 1, 0, "refused", None),
            (1, 1_000_001, 0, 1, 3, "survives", 1),
            (1, 1_000_002, 1, 0, 3, "survives", 2),
            (1, 1_000_003, 1, 0, 0, "refused", None),
            (2, 0, None, None, 3, "survives", 1),
            (2, 1, None, None, 2, "survives", 2),
        ],
        saved_nodes=nodes,
        labeled_flows=FLOWS,
        stage_predictions=[
            (run_id, stage, flow_id, 0, 0)
            for run_id in (1, 2)
            for stage in (G1, G2)
            for flow_id in range(1, 8)
        ],
    )
