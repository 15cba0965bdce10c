"""Test the boosted-tree quality classifier, trained on text only and evaluated on held-out documents."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from graftwood.llm.boosting import BoostingSettings, fit_trees
from graftwood.llm.jobs import quality_scores, read_corpus_table
from graftwood.llm.quality_classifier import fit_quality_classifier, score_quality
from graftwood.llm.text_statistics import TextStatistics
from tests.llm import brute_force
from tests.llm.corpora import documents, make_df, read_rows, write_data_dir
from tests.support import assert_same_rows

FRAGMENTS = [*"aZ7é😀.,!|(#~ \n\t", "abc", "x" * 20, "one line\n", "la " * 5]


def test_scores_every_row(spark, corpus):
    rows = quality_scores(spark, corpus).collect()
    expected_folds = [
        (doc["doc_id"], brute_force.in_fold(doc["doc_id"], 1, 3))
        for doc in read_rows(corpus, "documents")
    ]
    assert_same_rows([(row.doc_id, row.held_out) for row in rows], expected_folds)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )


def test_held_out_recall_is_high_for_both_classes(spark, medium):
    quality_by_id = {
        label["doc_id"]: label["quality"] for label in read_rows(medium, "labels")
    }
    held_out_rows = [
        row
        for row in quality_scores(spark, medium).collect()
        if row.held_out and row.doc_id in quality_by_id
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in held_out_rows
                    if quality_by_id[row.doc_id] == label
                ]
            )
            > 0.95
        )


def test_held_out_labels_and_metadata_do_not_affect_scores(spark, tiny, tmp_path):
    docs = [
        (doc["doc_id"], doc["text"], None, None, None)
        for doc in read_rows(tiny, "documents")
    ]
    quality_by_id = {
        label["doc_id"]: label["quality"] for label in read_rows(tiny, "labels")
    }
    labels = [
        (doc_id, label ^ brute_force.in_fold(doc_id, 1, 3))
        for doc_id, label in quality_by_id.items()
    ]
    modified_dir = write_data_dir(tmp_path, documents=docs[::-1], labels=labels)
    assert_same_rows(quality_scores(spark, modified_dir), quality_scores(spark, tiny))


def test_fit_respects_max_examples(spark, tiny):
    docs_df = read_corpus_table(spark, tiny, "documents")
    model = fit_quality_classifier(
        docs_df, docs_df.selectExpr("doc_id", "1 AS quality"), max_examples=30
    )
    assert 15 <= round(np.exp(model.bias)) - 1 <= 30


def test_scores_are_one_half_without_training_examples(spark):
    docs_df = documents(spark, ["some words", None])
    scored_df = score_quality(
        docs_df, fit_quality_classifier(docs_df, make_df(spark, "labels", []))
    )
    assert [(row.score, row.predicted) for row in scored_df.collect()] == [(0.5, 1)] * 2


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_features_match_brute_force(texts):
    features = TextStatistics([text.encode() for text in texts]).features()
    assert features == pytest.approx(
        np.array(list(map(brute_force.text_features, texts)))
    )


@pytest.mark.parametrize("seed", range(3))
def test_histogram_splits_match_exhaustive_search(seed):
    """Histogram splits are exact for low-cardinality features because each value gets its own bin."""
    rng = np.random.default_rng(seed)
    boosting_settings = BoostingSettings(n_trees=5, depth=3, l2=1.0)
    features = rng.integers(0, 8, (120, 3)).astype(np.float32)
    labels = np.clip(
        (features[:, 0] > 2) * (features[:, 1] / 7) + rng.normal(0, 0.3, 120), 0, 1
    )
    expected = brute_force.compute_boosted_scores(
        features.tolist(), labels.tolist(), boosting_settings
    )
    assert fit_trees(features, labels, boosting_settings).probabilities(
        features
    ) == pytest.approx(expected)


def test_split_tie_break_prefers_first_feature():
    features = np.repeat(np.arange(20, dtype=np.float32)[:, None], 2, axis=1)
    model = fit_trees(
        features,
        (features[:, 0] > 9).astype(float),
        BoostingSettings(n_trees=1, depth=1),
    )
    assert (model.feature.item(), model.threshold.item()) == (0, 9.5)


def test_array_encoded_trees_learn_feature_interaction():
    features = np.random.default_rng(1).random((3000, 3), np.float32)
    labels = ((features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)).astype(float)
    model = fit_trees(features[:2000], labels[:2000], BoostingSettings(depth=3))
    scores = model.probabilities(features[2000:])
    assert np.mean((scores >= 0.5) == labels[2000:]) > 0.97

    def get_leaf_value(tree, row, node=0):
        if node >= 7:
            return model.leaf_value[tree, node - 7]
        return get_leaf_value(
            tree,
            row,
            2 * node
            + 1
            + int(row[model.feature[tree, node]] > model.threshold[tree, node]),
        )

    margin = model.bias + sum(
        get_leaf_value(tree, features[2000]) for tree in range(len(model.feature))
    )
    assert scores[0] == pytest.approx(1 / (1 + np.exp(-margin)))
