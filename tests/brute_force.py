"""Brute-force reference for tree prediction, voting and evolution. Every child tree is fully built and evaluated."""

import hashlib
import math
from collections import Counter, namedtuple

from tests.support import load

Tree = namedtuple(
    "Tree", "tree_no nodes fitness born parent_no donor_no", defaults=(0, None, None)
)
Step = namedtuple("Step", "survivors accepted refused")


def is_valid_vector(features, width=80):
    return (
        features is not None
        and len(features) == width
        and all(x is not None and math.isfinite(x) for x in features)
    )


def load_valid_flows(data_dir):
    flows = load(data_dir, "labeled_flows").to_pylist()
    return [
        flow
        for flow in flows
        if flow["label"] in range(14) and is_valid_vector(flow["features"])
    ]


def build_trees(rows):
    """Return ``{tree_no: {position: (feature, threshold, prediction)}}``, skipping trees without a root."""
    trees = {}
    for row in rows:
        trees.setdefault(row["tree_no"], {})[row["node_pos"]] = (
            row["feature"],
            row["threshold"],
            row["prediction"],
        )
    return {tree_no: nodes for tree_no, nodes in trees.items() if 1 in nodes}


def find_terminal_node(nodes, features):
    position = 1
    while True:
        feature, threshold, _ = nodes[position]
        if feature is None or threshold is None:
            return position
        child_position = (
            2 * position if features[feature] <= threshold else 2 * position + 1
        )
        if child_position not in nodes:
            return position
        position = child_position


def predict(nodes, features):
    return nodes[find_terminal_node(nodes, features)][2]


def fitness(nodes, flows):
    return sum(predict(nodes, flow["features"]) == flow["label"] for flow in flows)


def get_majority_class(classes, weights):
    totals = Counter()
    for label, weight in zip(classes, weights):
        totals[label] += weight
    return min(totals, key=lambda label: (-totals[label], label))


def predict_ensemble(trees, features, weighted=True):
    weights = [tree.fitness if weighted else 1 for tree in trees]
    return get_majority_class(
        [predict(tree.nodes, features) for tree in trees], weights
    )


def count_correct_predictions(trees, flows):
    return sum(
        predict_ensemble(trees, flow["features"]) == flow["label"] for flow in flows
    )


def build_model(rows):
    """Build the weighted trees of a saved model from its node rows."""
    weights = {row["tree_no"]: row["weight"] for row in rows}
    return [
        Tree(tree_no, nodes, weights[tree_no])
        for tree_no, nodes in build_trees(rows).items()
    ]


def score_forests(data_dir, flows):
    rows = load(data_dir, "pool_nodes").to_pylist()
    trees, forests = build_trees(rows), {}
    for root in (row for row in rows if row["node_pos"] == 1):
        nodes = trees[root["tree_no"]]
        forests.setdefault(root["forest_no"], []).append(
            Tree(root["tree_no"], nodes, fitness(nodes, flows))
        )
    return forests


def score_tree_pool(data_dir, flows):
    return rank_trees(
        tree for forest in score_forests(data_dir, flows).values() for tree in forest
    )


def rank_trees(trees):
    return sorted(trees, key=lambda tree: (-tree.fitness, tree.tree_no))


def draw(key):
    return int(hashlib.md5(key.encode()).hexdigest()[:8], 16)


def get_subtree_side(position):
    while position > 3:
        position //= 2
    return {1: None, 2: "L", 3: "R"}[position]


def simulate_evolution(initial_population, flows, generations=15, seed=42, after=0):
    steps = [Step(rank_trees(initial_population), [], [])]
    for generation in range(after + 1, after + generations + 1):
        parents = sorted(steps[-1].survivors, key=lambda tree: tree.tree_no)
        size, accepted, rejected = len(parents), [], []
        for index, parent in enumerate(parents if size > 1 else []):
            for side in "LR":
                donor = parents[
                    (
                        index
                        + 1
                        + draw(f"{seed}:{generation}:{parent.tree_no}:{side}")
                        % (size - 1)
                    )
                    % size
                ]
                if None in parent.nodes[1][:2] + donor.nodes[1][:2]:
                    continue
                nodes = {
                    pos: node
                    for pos, node in parent.nodes.items()
                    if get_subtree_side(pos) != side
                }
                nodes |= {
                    pos: node
                    for pos, node in donor.nodes.items()
                    if get_subtree_side(pos) == side
                }
                tree_no = generation * 1_000_000 + 2 * index + (side == "R")
                child = Tree(
                    tree_no,
                    nodes,
                    fitness(nodes, flows),
                    generation,
                    parent.tree_no,
                    donor.tree_no,
                )
                (accepted if child.fitness > parent.fitness else rejected).append(child)
        steps.append(Step(rank_trees(parents + accepted)[:size], accepted, rejected))
    return steps


def compute_summary_metrics(pairs):
    """Return accuracy and weighted precision, recall, F1 and false-positive rate for (label, prediction) pairs."""
    n = len(pairs)
    support = Counter(label for label, _ in pairs)
    predicted = Counter(prediction for _, prediction in pairs)
    true_positives = Counter(
        label for label, prediction in pairs if label == prediction
    )

    def weighted_average(metric):
        return (
            sum(
                metric(true_positives[label], predicted[label], n_true) * n_true
                for label, n_true in support.items()
            )
            / n
        )

    return (
        true_positives.total() / n,
        weighted_average(lambda tp, n_pred, n_true: tp / n_pred if n_pred else 0),
        weighted_average(lambda tp, n_pred, n_true: tp / n_true),
        weighted_average(lambda tp, n_pred, n_true: 2 * tp / (n_true + n_pred)),
        (
            weighted_average(lambda tp, n_pred, n_true: (n_pred - tp) / (n - n_true))
            if len(support) > 1
            else None
        ),
    )


def compute_majority_baseline(labels):
    labels = Counter(labels)
    return max(labels.values()) / labels.total()
