"""Test exact detection of validated identifiers and bootstrapping of others from trusted contexts. All PII is synthetic."""

import random
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from graftwood.llm.identifiers import KINDS, VALIDATED_KINDS, find_identifier_spans
from graftwood.llm.jobs import personal_data_spans
from graftwood.llm.personal_data import (
    Bootstrapping,
    find_personal_data,
    learn_patterns,
    redact_personal_data,
)
from graftwood.operators.small_tables import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import documents, generate_text, read_rows
from tests.support import assert_same_rows, rows_of

FRAGMENTS = [
    *"a@.-+ (é0",
    "1",
    "25",
    "256",
    "4111",
    "4111111111111111",
    "+1555",
    "b.co",
    "1.2.3",
]


def embed_in_random_text(phrases):
    return [
        f"{generate_text(n, 5)} {phrase} {generate_text(-n - 1, 5)}"
        for n, phrase in enumerate(phrases)
    ]


# Known phone numbers yield the pattern "ring me _", which matches local numbers. Those yield "badge _", which matches
# a badge ID in a different format.
CHAINED_TEXTS = embed_in_random_text(
    [f"ring me: +1 (555) 010-010{n}" for n in range(6)]
    + [f"Ring me 555-020{n}" for n in range(3)]
    + [f"badge 555-020{n}" for n in range(3)]
    + ["badge QX-77123", "printed 2019-04-01", "ring me tomorrow"]
)


def found(spark, texts, **options):
    rows = find_personal_data(documents(spark, texts), **options).collect()
    return {
        (span.kind, row.text[span.start : span.end])
        for row in rows
        for span in row.spans
    }


def test_validated_spans_match_brute_force(spark, corpus):
    rows = rows_of(personal_data_spans(spark, corpus))
    expected = []
    for doc in read_rows(corpus, "documents"):
        spans = brute_force.find_validated_spans(doc["text"])
        counts = [sum(span[0] == kind for span in spans) for kind in VALIDATED_KINDS]
        expected.append(
            (
                doc["doc_id"],
                *counts,
                brute_force.sha256(":".join(map(str, span)) for span in spans),
            )
        )
    assert_same_rows([row[:-1] for row in rows], expected)
    for *_, digest, spans in rows:
        assert (
            brute_force.sha256(
                span for span in spans.split(",") if span.startswith(VALIDATED_KINDS)
            )
            == digest
        )


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_linear_time_regexes_match_reference(text):
    spans = sorted(
        find_identifier_spans(text), key=lambda span: (span[0], KINDS.index(span[2]))
    )
    validated = [
        (kind, start, end) for start, end, kind in spans if kind in VALIDATED_KINDS
    ]
    assert validated == brute_force.find_validated_spans(text)


def test_bootstrapping_expands_one_hop_per_iteration(spark, large_scale_plans):
    local_numbers = {("identifier", f"555-020{n}") for n in range(3)}
    phones = {("phone", f"+1 (555) 010-010{n}") for n in range(6)}
    with pytest.warns(UserWarning, match="stopped at iteration 1"):
        assert (
            found(spark, CHAINED_TEXTS, settings=Bootstrapping(iterations=1))
            == phones | local_numbers
        )
    assert found(spark, CHAINED_TEXTS) == phones | local_numbers | {
        ("identifier", "QX-77123")
    }


def test_learn_patterns_returns_trusted_patterns(spark):
    with pytest.warns(UserWarning, match="still found identifiers"):
        patterns = learn_patterns(
            documents(spark, CHAINED_TEXTS), settings=Bootstrapping(iterations=1)
        )
    assert sorted(rows_of(patterns)) == [
        ("me _", 6, pytest.approx(0.6)),
        ("ring me _", 6, pytest.approx(0.6)),
    ]


def test_single_trusted_pattern_match_does_not_redact_common_term(spark):
    phones = [f"+1 (555) 010-010{n}" for n in range(6)]
    phrases = [
        *(f"contact {value}" for value in [*phones, "QX-771"]),
        "please contact COVID-19 support",
    ]
    texts = embed_in_random_text([*phrases, *["COVID-19"] * 500, "QX-771"])
    rows = redact_personal_data(documents(spark, texts)).collect()
    assert sorted(row.doc_id for row in rows if row.text != texts[row.doc_id]) == [
        *range(7),
        len(texts) - 1,
    ]


def test_patterns_match_whole_words_at_any_distance(spark):
    cue, gap = "k" * 100, " -" * 200
    texts = embed_in_random_text(
        [
            *(f"{cue}{gap} +1 (555) 010-010{n}" for n in range(4)),
            f"{cue}{gap} QX-771",
            f"x{cue} QX-772",
        ]
    )
    assert [
        row.pattern for row in learn_patterns(documents(spark, texts)).collect()
    ] == [f"{cue} _"]
    assert {value for kind, value in found(spark, texts) if kind == "identifier"} == {
        "QX-771"
    }


def test_bootstrapping_matches_brute_force(spark):
    """Consecutive cue words mostly precede overlapping ranges of instances, so confidence can propagate between cues."""
    rng = random.Random(33)
    settings = Bootstrapping(min_support=2, min_confidence=0.2, min_selectivity=0.5)

    def make_phrase():
        cue = rng.randrange(20)
        instance = f"id{2 * cue + rng.randrange(5)}"
        filler = "".join(rng.choices("vwxyz", k=3))
        return (
            rng.choice(
                [f"cue{'a' * cue} {instance}"] * 5 + [f"cue{'a' * cue}", instance]
            )
            + f" {filler}"
        )

    texts = [" ".join(make_phrase() for _ in range(3)) for _ in range(100)]
    texts, seeds = texts + texts[:3] * 5, [
        f"id{n}" for n in (0, 1, 2, 14, 15, 16, 28, 29, 30)
    ]
    expected = brute_force.bootstrap_instances(texts, seeds, settings)
    seeds_df = create_local_df(spark, zip(seeds), "value string")
    assert {
        value for _, value in found(spark, texts, seeds=seeds_df, settings=settings)
    } == expected
    overrides = {
        "min_support": 3,
        "min_confidence": 0.25,
        "min_selectivity": 0.6,
        "decay": 0.8,
        "min_score": 0.2,
    }
    for name, value in overrides.items():
        assert (
            brute_force.bootstrap_instances(
                texts, seeds, replace(settings, **{name: value})
            )
            != expected
        )


def test_common_words_and_duplicates_yield_no_patterns(spark):
    common_word_texts = embed_in_random_text(
        [
            *(f"the +1 (555) 010-010{n}" for n in range(4)),
            "the 2019-04-01",
            "the end " * 30,
        ]
    )
    duplicate_texts = ["ring +1 (555) 010-0199"] * 5 + ["ring 2020-05-02"]
    assert {kind for kind, _ in found(spark, common_word_texts + duplicate_texts)} == {
        "phone"
    }


def test_large_duplicate_group_does_not_prune_patterns(spark):
    spans = found(
        spark, CHAINED_TEXTS + [CHAINED_TEXTS[-1]] * 500 + [CHAINED_TEXTS[0]] * 70
    )
    assert {value for kind, value in spans if kind == "identifier"} == {
        "555-0200",
        "555-0201",
        "555-0202",
        "QX-77123",
    }


def test_learns_patterns_from_user_seeds(spark):
    texts = embed_in_random_text(f"patient ZK{n}0417" for n in range(5))
    seeds_df = create_local_df(
        spark, [("zk00417",), ("ZK10417",), ("ZK20417",), (None,)], "value string"
    )
    assert found(spark, texts) == set()
    assert found(spark, texts, seeds=seeds_df) == {
        ("identifier", f"ZK{n}0417") for n in range(5)
    }


def test_trusted_patterns_match_short_identifiers_but_not_quantities(spark):
    # The phone numbers and usernames are synthetic.
    phones = [f"+1 (555) 010-010{n}" for n in range(6)]
    usernames = ["QX-771", "jsmith42", "j_roe"]
    texts = embed_in_random_text(
        f"contact {value}"
        for value in [*phones, *usernames, "(jsmith42)", "2", "5pm", "us"]
    )
    spans = found(spark, texts)
    assert spans == {("phone", phone) for phone in phones} | {
        ("identifier", name) for name in usernames
    }


def test_user_seeds_of_any_format_are_redacted_in_all_texts(spark):
    # The names are synthetic.
    seeds_df = create_local_df(
        spark, [("qx-7",), ("jroe",), ("Zoë Roe",), ("42",), (" ",)], "value string"
    )
    expected = {
        "😀 ask ZOË ROE, not Zoë": "😀 ask [IDENTIFIER], not Zoë",
        "/home/jroe/notes of jroes": "/home/[IDENTIFIER]/notes of jroes",
        "QX-7, QX-78, 42 or 420": "[IDENTIFIER], QX-78, [IDENTIFIER] or 420",
        None: None,
    }
    redacted = redact_personal_data(documents(spark, expected), seeds_df).orderBy(
        "doc_id"
    )
    assert [row.text for row in redacted.collect()] == list(expected.values())


def test_redaction_covers_overlapping_and_adjacent_numbers(spark):
    expected = {
        None: None,
        "nothing in version 2.0": "nothing in version 2.0",
        "😀 a.b@example.org, 10.0.0.1": "😀 [EMAIL], [IP]",
        "root@10.0.0.1 again": "[EMAIL] again",
        'api_key = "0123456789abcdef0123"': 'api_key = "[SECRET]"',
        "+1 (555) 010-0199 4111111111111111": "[IDENTIFIER] [IDENTIFIER]",
    }
    redacted = redact_personal_data(documents(spark, expected)).orderBy("doc_id")
    assert [row.text for row in redacted.collect()] == list(expected.values())
