"""Test evolution from per-subtree counts against a brute-force reference that builds and evaluates every child."""

import re
from functools import cache

import pytest

from graftwood import limits
from graftwood.operators.gene_pool import GenePool
from graftwood.plans import evolving
from graftwood.plans.resuming import (
    IncompatibleStateError,
    continue_evolution,
    resume_evolution,
)
from graftwood.sources.inputs import read_valid_flows
from graftwood.sources.models import load_model
from graftwood.sources.tables import read_table
from tests import brute_force
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    load,
    rows_of,
    session_settings,
    text_of,
)

parametrize_datasets = pytest.mark.parametrize(
    "data_dir", ["tiny", "awkward", "empty"], indirect=True
)


@cache
def expected(data_dir):
    flows = brute_force.load_valid_flows(data_dir)
    return flows, brute_force.simulate_evolution(
        brute_force.score_tree_pool(data_dir, flows)[:11], flows
    )


def to_history_rows(steps):
    return [
        (
            generation,
            tree.tree_no,
            rank,
            tree.fitness,
            tree.born,
            tree.parent_no,
            tree.donor_no,
        )
        for generation, step in enumerate(steps)
        for rank, tree in enumerate(step.survivors, 1)
    ]


def to_node_rows(trees):
    return [
        (tree.tree_no, position, *node, tree.fitness)
        for tree in trees
        for position, node in tree.nodes.items()
    ]


def get_best_and_total_fitness(trees):
    return trees[0].fitness, sum(tree.fitness for tree in trees)


@pytest.fixture
def passes(monkeypatch):
    """Record the number of subtrees scored in each pass over the examples."""
    subtree_counts = []
    original_count_right = GenePool.count_right

    def count_right_spy(pool, examples, subtrees):
        subtree_counts.append(len(subtrees))
        return original_count_right(pool, examples, subtrees)

    monkeypatch.setattr(GenePool, "count_right", count_right_spy)
    return subtree_counts


@parametrize_datasets
def test_history_is_computed_in_single_pass(spark, data_dir, passes):
    assert_same_rows(
        evolving.evolve_population(spark, data_dir),
        to_history_rows(expected(data_dir)[1]),
    )
    assert len(passes) == 1


def test_datasets_produce_survivors_from_later_generations(tiny, awkward):
    for data_dir in (tiny, awkward):
        assert any(tree.born > 1 for tree in expected(data_dir)[1][-1].survivors)


def test_large_pool_precomputes_grafts_for_selected_trees_only(spark, tiny, passes):
    with session_settings(spark, {limits.GRAFT_COUNTS.setting: 1000}):
        assert_same_rows(
            evolving.evolve_population(spark, tiny), to_history_rows(expected(tiny)[1])
        )
    assert passes == [2 * 50, 2 * 11 * 10]


def test_large_population_uses_one_pass_per_generation(spark, tiny, passes):
    with session_settings(spark, {limits.GRAFT_COUNTS.setting: 0}):
        assert_same_rows(
            evolving.evolve_population(spark, tiny, generations=3),
            to_history_rows(expected(tiny)[1][:4]),
        )
    assert len(passes) == 4 and max(passes[1:]) <= 2 * 11


def test_describe_population_lists_initial_and_final_rules(spark, tiny):
    flows, steps = expected(tiny)

    def build_rule(nodes, leaf):
        path = [leaf >> shift for shift in reversed(range(leaf.bit_length() - 1))]
        conditions = [
            (nodes[pos // 2][0], ">" if pos % 2 else "<=", nodes[pos // 2][1])
            for pos in path
        ]
        return conditions, nodes[leaf][2]

    def parse_rule(text):
        conditions = [
            (int(feature), op, float(value))
            for feature, op, value in re.findall(r"f(\d+) (\S+) (\S+)", text)
        ]
        return conditions, int(text.split()[-1])

    actual_rows = [
        (*row[:-1], *parse_rule(row.rule))
        for row in evolving.describe_population(spark, tiny).collect()
    ]
    expected_rows = [
        (
            generation,
            tree.tree_no,
            tree.fitness / len(flows),
            position,
            *build_rule(tree.nodes, position),
        )
        for generation in (0, 15)
        for tree in steps[generation].survivors
        for position, node in tree.nodes.items()
        if None in node
    ]
    assert_same_rows(actual_rows, expected_rows)


def test_single_tree_population_produces_no_offspring(spark, tiny):
    history = rows_of(evolving.evolve_population(spark, tiny, size=1, generations=2))
    assert [row[1:] for row in history] == [history[0][1:]] * 3


@parametrize_datasets
def test_select_survivors_matches_reference(spark, data_dir):
    flows = brute_force.load_valid_flows(data_dir)
    initial, step = brute_force.simulate_evolution(
        brute_force.score_tree_pool(data_dir, flows), flows, generations=1
    )
    outcomes = [
        (
            tree.tree_no,
            tree.parent_no,
            tree.fitness,
            "survives" if tree in step.survivors else "dropped",
            rank,
        )
        for rank, tree in enumerate(
            brute_force.rank_trees(initial.survivors + step.accepted), 1
        )
    ]
    outcomes += [
        (child.tree_no, child.parent_no, child.fitness, "refused", None)
        for child in step.refused
    ]
    assert_same_rows(evolving.select_survivors(spark, data_dir), outcomes)


@parametrize_datasets
def test_each_forest_evolves_independently(spark, data_dir):
    flows = brute_force.load_valid_flows(data_dir)
    expected_rows = [
        (
            forest_no,
            generation,
            len(accepted),
            *get_best_and_total_fitness(survivors),
            brute_force.count_correct_predictions(survivors, flows),
        )
        for forest_no, trees in brute_force.score_forests(data_dir, flows).items()
        for generation, (survivors, accepted, _) in enumerate(
            brute_force.simulate_evolution(trees, flows)
        )
    ]
    assert_same_rows(evolving.evolve_each_forest(spark, data_dir), expected_rows)


@parametrize_datasets
def test_evolve_many_seeds_matches_reference(spark, data_dir):
    flows, (initial, *_) = expected(data_dir)
    expected_rows = []
    for seed in range(1, 11):
        steps = brute_force.simulate_evolution(initial.survivors, flows, seed=seed)
        correct_counts = [
            brute_force.count_correct_predictions(step.survivors, flows)
            for step in (initial, steps[-1])
        ]
        expected_rows.append(
            (
                seed,
                sum(len(step.accepted) for step in steps),
                *get_best_and_total_fitness(steps[-1].survivors),
                *correct_counts,
            )
        )
    assert_same_rows(evolving.evolve_many_seeds(spark, data_dir), expected_rows)


@parametrize_datasets
def test_validation_and_test_accuracy_match_reference(spark, data_dir):
    splits = [], []
    for flow in brute_force.load_valid_flows(data_dir):
        splits[brute_force.draw(f"42:{flow['flow_id']}") % 10_000 >= 5_000].append(flow)
    steps = brute_force.simulate_evolution(
        brute_force.score_tree_pool(data_dir, splits[0])[:11], splits[0]
    )
    expected_rows = [
        (
            generation,
            *(
                (
                    brute_force.count_correct_predictions(step.survivors, split)
                    / len(split)
                    if split
                    else None
                )
                for split in splits
            ),
        )
        for generation, step in enumerate(steps)
    ]
    assert_same_rows(evolving.evolve_with_validation(spark, data_dir), expected_rows)


@pytest.mark.parametrize("data_dir", ["tiny", "awkward"], indirect=True)
def test_reports_metrics_for_every_stage_and_saves_model(spark, data_dir, tmp_path):
    flows, steps = expected(data_dir)
    forests = sorted(brute_force.score_forests(data_dir, flows).items())
    stages = [
        (f"RANDOM FOREST {forest_no}", trees, False) for forest_no, trees in forests
    ]
    stages += [("BEST TREES SELECTION MODEL", steps[0].survivors, True)]
    stages += [
        (f"GENERATION-{generation}", steps[generation].survivors, True)
        for generation in range(1, 16)
    ]

    def compute_metrics(trees, weighted):
        pairs = [
            (
                flow["label"],
                brute_force.predict_ensemble(trees, flow["features"], weighted),
            )
            for flow in flows
        ]
        return brute_force.compute_summary_metrics(pairs)

    result_df = evolving.evolve_and_report(spark, data_dir, str(tmp_path / "out"))
    assert_same_rows(
        result_df,
        [(name, *compute_metrics(trees, weighted)) for name, trees, weighted in stages],
    )
    assert_same_rows(
        load_model(spark, str(tmp_path / "out/model")),
        to_node_rows(steps[-1].survivors),
    )

    num_classes = len({flow["label"] for flow in flows})
    blocks = [
        block.splitlines()
        for block in text_of(tmp_path / "out/report").split("Name=")[1:]
    ]
    assert [block[0] for block in blocks] == [name for name, *_ in stages]
    for block, row in zip(blocks, result_df.collect()):
        assert [line.split("=")[0] for line in block[1:3]] == [
            "TrainingTime",
            "TestingTime",
        ]
        assert [len(line.split()) for line in block[4 : 4 + num_classes]] == [
            num_classes
        ] * num_classes
        assert float(block[4 + num_classes].removeprefix("Accuracy=")) == row.accuracy
        assert len(block) == 9 + 5 * num_classes


def test_stage_metrics_are_null_for_empty_input(spark, empty):
    rows = rows_of(evolving.evolve_and_report(spark, empty))
    assert len(rows) == 21 and {row[1:] for row in rows} == {(None,) * 5}


def test_resumed_evolution_matches_uninterrupted_run(spark, awkward):
    assert_same_rows(
        resume_evolution(spark, awkward),
        to_node_rows(expected(awkward)[1][-1].survivors),
    )


def test_resume_keeps_completed_generations_and_ignores_partial_writes(
    spark, tiny, tmp_path
):
    nodes_df = read_table(spark, tiny, "pool_nodes")
    flows_df = read_valid_flows(spark, tiny)
    continue_evolution(nodes_df, flows_df, str(tmp_path), until=2)
    (tmp_path / "3.interrupted").mkdir()
    (tmp_path / "3.interrupted/part-0.parquet").write_text(
        "made up for the test: a file that was cut off"
    )

    _, steps = expected(tiny)
    assert_same_rows(
        continue_evolution(nodes_df, flows_df, str(tmp_path), until=4),
        to_node_rows(steps[4].survivors),
    )
    assert sorted(path.name.split(".")[0] for path in tmp_path.iterdir()) == [
        "0",
        "1",
        "2",
        "3",
        "3",
        "4",
    ]
    assert_same_rows(
        continue_evolution(nodes_df, flows_df, str(tmp_path), until=1),
        to_node_rows(steps[1].survivors),
    )


def test_resume_rejects_state_from_different_settings_or_inputs(spark, tiny, tmp_path):
    nodes_df = read_table(spark, tiny, "pool_nodes")
    flows_df = read_valid_flows(spark, tiny)
    base_kwargs = dict(nodes=nodes_df, examples=flows_df, folder=str(tmp_path), until=1)
    continue_evolution(**base_kwargs)
    overrides = [
        {"seed": 1},
        {"size": 5},
        {"nodes": nodes_df.filter("tree_no > 0")},
        {"examples": flows_df.filter("label = 0")},
    ]
    for override in overrides:
        with pytest.raises(IncompatibleStateError):
            continue_evolution(**base_kwargs | override)


def test_pool_without_valid_trees_returns_no_rows(spark, tiny, tmp_path):
    append_parquet_file(tmp_path, "labeled_flows", load(tiny, "labeled_flows"))
    append_parquet_file(tmp_path, "pool_nodes", [(0, 1, 2, None, None, 0)])
    for job in (
        evolving.evolve_population,
        evolving.select_survivors,
        evolving.evolve_each_forest,
    ):
        assert job(spark, str(tmp_path)).collect() == []
