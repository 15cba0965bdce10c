"""Test frequent-line removal, rejection of documents with too little text left, and exact text counts."""

import random
from dataclasses import replace

import pytest

from graftwood.llm.jobs import quality_verdicts
from graftwood.llm.quality_rules import (
    HOST_LINES,
    QualityThresholds,
    apply_quality_rules,
    find_frequent_lines,
)
from tests.llm import brute_force
from tests.llm.corpora import document, make_df, generate_text, read_rows
from tests.support import assert_same_rows, rows_of, session_settings

LIMITS = QualityThresholds(line_documents=3, line_share=0.1)
FOOTER = generate_text("footer", 25)


def run_quality_rules(spark, rows, thresholds=LIMITS):
    return {
        row.doc_id: row
        for row in apply_quality_rules(
            make_df(spark, "documents", rows), thresholds
        ).collect()
    }


def test_counts_match_brute_force(spark, corpus):
    rows = rows_of(quality_verdicts(spark, corpus))
    expected = [
        (doc["doc_id"], *brute_force.compute_quality_counts(doc["text"]))
        for doc in read_rows(corpus, "documents")
    ]
    assert_same_rows([row[:7] for row in rows], expected)
    assert all(
        kept == (not failed and not depleted)
        for *_, failed, kept, _, _, depleted in rows
    )


def test_frequent_lines_are_removed_per_host(spark, large_scale_plans):
    notices = [
        "Copyright 2001, Site.",
        "COPYRIGHT 2024 site",
        " copyright  1999 - Site!\r",
        "Copyright 2001 Site",
    ]
    rows = [
        document(n, f"{generate_text(n, 30)}\n---\n{notice}", None)
        for n, notice in enumerate(notices)
    ]
    rows += [
        document(
            10 + n, f"{generate_text(n + 10, 30)}\n{notices[0]}\n{notices[0]}", "other"
        )
        for n in range(3)
    ]
    result = run_quality_rules(spark, rows)
    assert [result[n].clean_text for n in range(4)] == [
        f"{generate_text(n, 30)}\n---" for n in range(4)
    ]
    assert [result[n].n_removed_lines for n in (0, 10, 11, 12)] == [1, 0, 0, 0]
    assert all(row.kept for row in result.values())


def test_line_removal_matches_brute_force(spark):
    rng = random.Random(4)
    thresholds = QualityThresholds(2, 0.1, kept_words=5, kept_share=0.5, line_ceiling=6)

    def generate_line():
        words = generate_text(rng.randrange(rng.choice([10, 150])), rng.choice([2, 5]))
        return rng.choice(
            [
                words,
                words,
                f" {words.replace('k', 'K')}!",
                f"{words} {rng.randrange(20)}",
                "--",
                "",
            ]
        )

    hosts = [
        host
        for host, size in ((None, 15), ("a", 40), ("b", 50), ("c", 120))
        for _ in range(size)
    ]
    docs = [
        (host, "\n".join(generate_line() for _ in range(rng.randint(1, 9))))
        for host in hosts
    ]
    docs += [*docs[::7], ("a", None)]
    docs += [
        (host, f"{text}\n{'x' * size}")
        for host, text in docs[:200:9]
        for size in (1, 3, 6)
    ]
    result = run_quality_rules(
        spark,
        [document(n, text, host) for n, (host, text) in enumerate(docs)],
        thresholds,
    )
    actual = [
        (result[n].clean_text, result[n].n_removed_lines, result[n].depleted)
        for n in range(len(docs))
    ]
    assert actual == list(brute_force.remove_frequent_lines(docs, thresholds))
    overrides = {
        "line_documents": 3,
        "line_share": 0.15,
        "line_ceiling": 7,
        "kept_words": 6,
        "kept_share": 0.6,
    }
    for name, value in (overrides | {"version_share": 1}).items():
        assert actual != list(
            brute_force.remove_frequent_lines(
                docs, replace(thresholds, **{name: value})
            )
        ), name


def test_rejects_documents_with_too_little_text_remaining(spark):
    texts = [
        f"{generate_text(n, n_words)}\n{FOOTER}"
        for n, n_words in enumerate([0, 14, 15, 100])
    ]
    result = run_quality_rules(
        spark, [document(*id_and_text) for id_and_text in enumerate(texts)]
    )
    assert [(result[n].n_kept_words, result[n].kept) for n in range(4)] == [
        (0, False),
        (14, False),
        (15, True),
        (100, True),
    ]
    assert not any(row.base_failed for row in result.values())


def test_exact_duplicates_count_as_one_document(spark):
    result = run_quality_rules(spark, [document(n, FOOTER) for n in range(9)])
    assert all(row.kept and row.clean_text == FOOTER for row in result.values())


def test_frequency_threshold_scales_with_host_size(spark):
    def get_frequent_line_counts(n_other_docs):
        texts = [
            f"{generate_text(n, 30)}\n{FOOTER}" if n < 4 else generate_text(n, 30)
            for n in range(4 + n_other_docs)
        ]
        docs_df = make_df(
            spark,
            "documents",
            [document(*id_and_text) for id_and_text in enumerate(texts)],
        )
        return [
            row.n_documents for row in find_frequent_lines(docs_df, LIMITS).collect()
        ]

    assert (get_frequent_line_counts(35), get_frequent_line_counts(36)) == ([4], [])


def test_line_above_ceiling_is_removed_regardless_of_host_size(spark):
    lines = [FOOTER] * 101 + [generate_text("quote", 25)] * 100 + [""] * 25_000
    result = run_quality_rules(
        spark,
        [document(n, f"{line}\n{generate_text(n, 4)}") for n, line in enumerate(lines)],
        QualityThresholds(),
    )
    assert [(result[n].n_removed_lines, result[n].kept) for n in range(201)] == [
        (1, False)
    ] * 101 + [(0, True)] * 100


@pytest.mark.parametrize("host_lines", [HOST_LINES.default, 5])
def test_handles_any_number_of_frequent_lines_per_host(spark, host_lines):
    texts = [
        f"{generate_text(n, 30)}\n{generate_text(100 + n // 4, 6)}" for n in range(40)
    ]
    rows = [document(n, text, None) for n, text in enumerate([*texts, texts[0], None])]
    with session_settings(spark, {HOST_LINES.setting: host_lines}):
        result = run_quality_rules(
            spark,
            [*rows, document(42, texts[0])],
            QualityThresholds(line_documents=3, line_share=0),
        )
    assert [result[n].clean_text for n in range(43)] == [
        *(generate_text(n % 40, 30) for n in range(41)),
        "",
        texts[0],
    ]
