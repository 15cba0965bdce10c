"""Test the distributed language models against reference PPM and unigram implementations."""

import math
from collections import Counter

import pytest

from graftwood.llm.adaptive_ppm import score_adaptively
from graftwood.llm.jobs import language_model_scores
from graftwood.llm.language_models import (
    DEFAULT_ORDER,
    LanguageModel,
    score_documents,
    train_ppm,
)
from tests.llm import brute_force
from tests.llm.corpora import documents, generate_text, read_rows
from tests.support import rows_of


def tokens(text):
    return [*brute_force.words(brute_force.lowercase_ascii(text)), None]


def test_scores_match_brute_force(spark, corpus):
    docs = [(doc["doc_id"], doc["text"]) for doc in read_rows(corpus, "documents")]
    train_texts = [
        text for doc_id, text in docs if not brute_force.in_fold(doc_id, 2, 7)
    ]
    counts = Counter(token for text in train_texts for token in tokens(text))
    ppm = brute_force.PpmModel(train_texts, DEFAULT_ORDER)
    total = counts.total()
    expected = []
    for doc_id, text in docs:
        token_counts = [counts[token] for token in tokens(text)]
        unigram_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        doc_stats = (
            brute_force.in_fold(doc_id, 2, 7),
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
        )
        expected.append(
            (
                doc_id,
                *doc_stats,
                unigram_score,
                ppm.score(text),
                len(brute_force.symbols(text)),
            )
        )

    def sort_rows(rows):
        return sorted(rows, key=lambda row: (str(row[0]), row[-1]))

    for actual_row, expected_row in zip(
        sort_rows(rows_of(language_model_scores(spark, corpus))),
        sort_rows(expected),
        strict=True,
    ):
        assert actual_row[:5] == expected_row[:5] and actual_row[5:] == pytest.approx(
            expected_row[5:], rel=1e-7
        )


@pytest.mark.parametrize("order", [0, 2, 5])
def test_ppm_escapes_and_exclusion_match_reference(spark, order):
    train_texts = ["abracadabra", "cadabra abra", ""]
    test_texts = ["abrad", "zebra é", "", "aaaa", None]
    scores = score_documents(
        documents(spark, test_texts), train_ppm(documents(spark, train_texts), order)
    )
    reference = brute_force.PpmModel(train_texts, order)
    assert [row.score for row in scores.orderBy("doc_id").collect()] == pytest.approx(
        list(map(reference.score, test_texts))
    )


@pytest.mark.parametrize("order", [0, 2, 5])
def test_adaptive_scores_match_reference(spark, order):
    texts = [
        "abracadabra",
        "abracadabra",
        "Zebra  é",
        "",
        None,
        "a" * 300,
        generate_text(1, 2000),
    ]
    scores = (
        score_adaptively(documents(spark, texts).coalesce(1), order)
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        brute_force.PpmModel([], order).score_while_learning(text) for text in texts
    ]
    assert [row.score for row in scores] == pytest.approx(expected)


def test_adaptive_scores_distinguish_repetition_from_prose_in_long_texts(spark):
    docs = documents(
        spark, [f"{generate_text(1, 10)} " * 5000, generate_text(2, 50_000)]
    ).withColumnRenamed("lang", "score")
    repetitive, varied = score_adaptively(docs).orderBy("doc_id").collect()
    assert (
        repetitive.bits_per_symbol < 0.2
        and varied.bits_per_symbol > 1
        and varied.score < 0
    )
    assert score_adaptively(documents(spark, [])).collect() == []


@pytest.mark.parametrize("context", [b"ra", b"za", b"zz"])
def test_reference_model_probabilities_sum_to_one(context):
    reference = brute_force.PpmModel(["abracadabra"], 2)
    assert sum(
        reference.probability(tuple(context), symbol) for symbol in range(257)
    ) == pytest.approx(1)


def test_untrained_model_assigns_uniform_probabilities(spark):
    (row,) = score_documents(
        documents(spark, ["abc"]), train_ppm(documents(spark, []))
    ).collect()
    assert row.score == pytest.approx(-4 * math.log10(257))


def test_reloaded_model_scores_in_domain_text_higher(spark, tmp_path):
    model = train_ppm(documents(spark, [generate_text(n, 200) for n in range(10)]))
    model.table.write.parquet(str(tmp_path / "model"))
    loaded = LanguageModel(spark.read.parquet(str(tmp_path / "model")), model.reader)
    docs = documents(spark, [generate_text(99, 50), generate_text(99, 50)[::-1]])
    in_domain_row, reversed_row = score_documents(docs, loaded).sort("doc_id").collect()
    assert in_domain_row.score > reversed_row.score / 2
