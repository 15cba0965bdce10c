"""Test that suffix array search finds every benchmark n-gram and locates the longest matches."""

import random
from pathlib import Path

from graftwood.folders import absolute_path, get_shared_folder
from graftwood.llm.decontamination import decontaminate, find_contamination
from graftwood.llm.jobs import benchmark_overlap
from tests.llm import brute_force
from tests.llm.corpora import (
    BENCHMARK_ITEM,
    document,
    documents,
    make_df,
    generate_text,
    read_rows,
    write_data_dir,
)
from tests.support import assert_same_rows, rows_of


def assert_matches_brute_force(spark, data_dir):
    docs = read_rows(data_dir, "documents")
    items = [
        (item["item_id"], item["text"]) for item in read_rows(data_dir, "benchmark")
    ]
    overlaps = brute_force.find_benchmark_overlaps([doc["text"] for doc in docs], items)
    expected = [
        (doc["doc_id"], *overlap) for doc, overlap in zip(docs, overlaps, strict=True)
    ]
    assert_same_rows(
        [row[:6] for row in rows_of(benchmark_overlap(spark, data_dir))], expected
    )


def test_overlap_matches_brute_force(spark, corpus):
    assert_matches_brute_force(spark, corpus)


def test_repetitive_sharded_benchmark_matches_brute_force(
    spark, tmp_path, large_scale_plans
):
    rng = random.Random(3)

    def make_text(word_limit):
        return " ".join(
            rng.choices(["tick", "tock"], [4, 1], k=rng.randrange(word_limit))
        )

    docs = [document(n, make_text(120)) for n in range(40)]
    items = [(n, make_text(45)) for n in range(70)]
    assert_matches_brute_force(
        spark, write_data_dir(tmp_path, documents=docs, benchmark=items)
    )


def test_sharded_benchmark_does_not_materialize_corpus(spark, large_scale_plans):
    def get_stored_bytes():
        files = Path(absolute_path(spark, get_shared_folder(spark))).rglob("part-*")
        return sum(file.stat().st_size for file in files)

    items = [(n, generate_text(n, 100)) for n in range(20)]
    texts = (
        [generate_text(100 + n, 5000) for n in range(20)]
        + [text for _, text in items[::2]] * 2
        + [None]
    )
    bytes_before = get_stored_bytes()
    clean_df = decontaminate(
        documents(spark, texts), make_df(spark, "benchmark", items)
    )
    assert sorted(row.doc_id for row in clean_df.collect()) == [*range(20), 40]
    assert (
        get_stored_bytes() - bytes_before < sum(len(text or "") for text in texts) / 20
    )


def test_matches_all_items_with_shared_instructions(spark):
    instructions = generate_text(0, 60)
    benchmark_df = make_df(
        spark, "benchmark", [(n, f"{instructions} question{n}") for n in range(300)]
    )
    docs_df = documents(
        spark, [f"{generate_text(n + 1, n)} {instructions}" for n in range(100)]
    ).coalesce(1)
    for row in find_contamination(docs_df, benchmark_df).collect():
        assert [tuple(match) for match in row.matches] == [
            (row.doc_id, 60, n, 0) for n in range(300)
        ]


def test_matches_are_maximal(spark):
    item_words = BENCHMARK_ITEM.split()
    text = " ".join(
        [
            generate_text(1, 4),
            *item_words[2:22],
            generate_text(2, 3),
            *item_words[10:23],
        ]
    )
    (row,) = find_contamination(
        documents(spark, [text]), make_df(spark, "benchmark", [(8, BENCHMARK_ITEM)])
    ).collect()
    assert [tuple(match) for match in row.matches] == [(4, 20, 8, 2), (27, 13, 8, 10)]
    assert (row.longest_match, row.n_hit, row["items"]) == (20, 33, [8])


def test_copied_item_with_repeated_ngram_is_single_match(spark, tmp_path):
    repeated_phrase = generate_text("refrain", 15)
    item = " ".join(
        [repeated_phrase, generate_text(1, 2), repeated_phrase, generate_text(2, 30)]
    )
    data_dir = write_data_dir(
        tmp_path,
        documents=[document(0, f"{generate_text(3, 4)} {item}")],
        benchmark=[(1, item)],
    )
    (row,) = benchmark_overlap(spark, data_dir).collect()
    assert (row.longest_match, row.match_start) == (62, 4)


def test_matches_with_repetitive_items_equal_brute_force(spark):
    rng = random.Random(7)
    texts, items = (
        ["".join(rng.choices("ab", [3, 1], k=rng.randint(4, 40))) for _ in range(25)]
        for _ in range(2)
    )
    benchmark_df = make_df(spark, "benchmark", list(enumerate(map(" ".join, items))))
    for row in find_contamination(
        documents(spark, map(" ".join, texts)), benchmark_df, window=4
    ).collect():
        text = f"^{texts[row.doc_id]}$"
        expected = [
            (start - 1, end - start, item_id, item.index(text[start:end]))
            for start in range(1, len(text))
            for end in range(start + 4, len(text))
            for item_id, item in enumerate(items)
            if text[start:end] in item
            and text[start - 1 : end] not in item
            and text[start : end + 1] not in item
        ]
        assert [tuple(match) for match in row.matches] == expected


def test_matches_do_not_cross_document_boundaries(spark):
    item_words = BENCHMARK_ITEM.split()
    docs_df = documents(
        spark, [" ".join(item_words[:10]), " ".join(item_words[10:20])]
    ).coalesce(1)
    assert (
        decontaminate(
            docs_df, make_df(spark, "benchmark", [(1, BENCHMARK_ITEM)])
        ).count()
        == 2
    )


def test_contamination_threshold_is_five_percent_of_words(spark):
    ngram = " ".join(BENCHMARK_ITEM.split()[:13])
    rows = [
        document(0, f"{ngram} {generate_text(1, 247)}"),
        document(1, f"{ngram} {generate_text(1, 248)}"),
        document(2, None),
    ]
    docs_df = make_df(spark, "documents", rows)
    assert_same_rows(
        decontaminate(docs_df, make_df(spark, "benchmark", [(1, BENCHMARK_ITEM)])),
        rows[1:],
    )
    assert_same_rows(decontaminate(docs_df, make_df(spark, "benchmark", [])), rows)
