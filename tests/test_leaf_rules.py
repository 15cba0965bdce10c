"""Leaf rule extraction shuffles the nodes once, even for trees too large for a single task."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from graftwood import limits
from graftwood.operators.small_tables import create_local_df
from graftwood.operators.tree_audit import extract_leaf_rules
from graftwood.sources.tables import SCHEMAS, read_table
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    assert_same_rows,
    session_settings,
)

LEAF = None, None


def build_tree_nodes(subtree_roots, n_levels):
    """Build the nodes of a tree with a path to each position in ``subtree_roots`` and ``n_levels`` of splits from there."""
    splits = {
        root >> shift for root in subtree_roots for shift in range(root.bit_length())
    }
    splits |= {
        (root << level) + i
        for root in subtree_roots
        for level in range(n_levels)
        for i in range(2**level)
    }
    leaves = {2 * split + side for split in splits for side in range(2)} - splits
    return [
        *((pos, pos % 80, pos / 2, 0) for pos in splits),
        *((pos, *LEAF, pos % 14) for pos in leaves),
    ]


def test_nodes_are_shuffled_once_before_exploding_ancestors(spark, tiny, capsys):
    extract_leaf_rules(read_table(spark, tiny, "saved_nodes")).explain()
    downstream, *upstream = re.split(r"\bExchange ", capsys.readouterr().out)
    assert (
        len(upstream) == 1
        and "Generate explode" in downstream
        and "SortMergeJoin" not in downstream + upstream[0]
    )


def test_large_unbalanced_tree_is_distributed_across_partitions(spark, tmp_path):
    large_tree = build_tree_nodes(range(2**15, 2**15 + 256), n_levels=3)
    missing_positions = {2**13 + 5, 2**15 + 100, 2**16 + 300}
    append_parquet_file(
        tmp_path,
        "saved_nodes",
        [(1, 0, *node) for node in large_tree if node[0] not in missing_positions],
    )
    append_parquet_file(
        tmp_path,
        "saved_nodes",
        [(1, 1, *node) for node in build_tree_nodes([2**40 + 9], n_levels=2)],
    )
    with session_settings(spark, {limits.GROUP_ROWS.setting: 5_000}):
        rules_df = extract_leaf_rules(read_table(spark, str(tmp_path), "saved_nodes"))
        assert_matches_sql(rules_df, "describe_trees", tmp_path)
        assert (
            rules_df.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            < rules_df.count() / 3
        )


def test_partition_count_scales_with_tree_count(spark):
    rows = [
        (run_id, 0, *node)
        for run_id in range(200)
        for node in build_tree_nodes([1], n_levels=3)
    ]
    with session_settings(spark, {limits.GROUP_ROWS.setting: 200}):
        rules_df = extract_leaf_rules(
            create_local_df(spark, rows, SCHEMAS["saved_nodes"])
        )
        assert rules_df.select(spark_partition_id()).distinct().count() > 20


@pytest.mark.parametrize("group_rows", [1, limits.GROUP_ROWS.default])
def test_handles_null_keys_duplicate_rows_and_invalid_positions(spark, group_rows):
    stump = [(1, 3, 0.5, 0), (2, *LEAF, 1), (3, *LEAF, 2)]
    trees = {
        (None, 0): stump,
        (0, None): stump,
        (None, None): [(1, *LEAF, 4)],
        (1, 0): [(1, *LEAF, 5)] * 2,
        (1, 1): [*stump, stump[0]],
        (1, 2): [*stump, stump[1]],
        (1, 3): [*stump, (3, 7, None, None)],
        (1, 4): [
            *stump,
            *((pos, *split, 0) for pos in (None, 0, -1) for split in (LEAF, (1, 1.0))),
        ],
    }
    nodes_df = create_local_df(
        spark,
        [(*key, *node) for key, nodes in trees.items() for node in nodes],
        SCHEMAS["saved_nodes"],
    )
    left = (2, 1, "L", [3], [0.5])
    right = (3, 1, "R", [3], [0.5])
    expected = [
        (None, None, 1, 0, "", [], [], 4),
        (1, 0, 1, 0, "", [], [], 5),
        (1, 2, *right, 2),
        *(
            (1, tree_no, *rule)
            for tree_no in (3, 4)
            for rule in ((*left, 1), (*right, 2))
        ),
        (1, 3, *right, None),
    ]
    with session_settings(spark, {limits.GROUP_ROWS.setting: group_rows}):
        assert_same_rows(extract_leaf_rules(nodes_df), expected)
        assert extract_leaf_rules(nodes_df.limit(0)).isEmpty()
