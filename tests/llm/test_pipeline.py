"""Test that each stage consumes the previous stage's output and that operators tolerate extra columns."""

import pytest
from pyspark.sql.functions import create_map, lit, struct, to_json

import corpus_pipeline
from graftwood.llm import jobs
from graftwood.llm.decontamination import find_contamination
from graftwood.llm.personal_data import find_personal_data
from graftwood.llm.quality_classifier import fit_quality_classifier, score_quality
from graftwood.llm.quality_rules import apply_quality_rules
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    BENCHMARK_ITEM,
    TABLE_SCHEMAS,
    document,
    apply_random_edits,
    make_df,
    generate_text,
    read_rows,
    write_data_dir,
)
from tests.support import assert_same_rows, rows_of

CONFLICTING_COLUMN_NAMES = "row kept Spans matches n_words score host text_hash stays count key token _added _host _salt _found a.b"
FOOTER = generate_text("footer", 30)


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    texts = [f"{generate_text(n, 80)}\n{FOOTER}" for n in range(12)]
    # The email address is fictitious.
    texts += [
        f"{generate_text(20, 50)} ann@example.org",
        "too short",
        FOOTER,
        texts[0],
        apply_random_edits(generate_text(1, 80), 1, 1),
    ]
    texts += [f"{generate_text(21, 50)} {BENCHMARK_ITEM}"]
    return write_data_dir(
        tmp_path_factory.mktemp("planted"),
        documents=[document(*id_and_text) for id_and_text in enumerate(texts)],
        benchmark=[(1, BENCHMARK_ITEM)],
        labels=[(n, n % 2) for n in range(18)],
        pages=[
            (n, f"http://example.net/en/{n}", f"<p>{generate_text(n % 3, 20)}")
            for n in range(5)
        ],
    )


def add_conflicting_columns(df):
    return df.select(
        "*",
        *(
            create_map(lit(name), lit(1)).alias(name)
            for name in CONFLICTING_COLUMN_NAMES.split()
        ),
    )


def test_pipeline_applies_every_stage(spark, planted, tmp_path):
    encoded_df = corpus_pipeline.run(spark, planted, str(tmp_path / "out"))
    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.columns == DOCUMENTS_SCHEMA.names for df in stage_dfs)
    clean_ids = list(range(13))
    assert [sorted(row.doc_id for row in df.collect()) for df in stage_dfs] == [
        [*clean_ids, 15, 16, 17],
        [*clean_ids, 17],
        clean_ids,
        clean_ids,
    ]
    expected_texts = [
        *(generate_text(n, 80) for n in range(12)),
        f"{generate_text(20, 50)} [EMAIL]",
    ]
    assert_same_rows(
        stage_dfs[-1],
        [document(*id_and_text) for id_and_text in enumerate(expected_texts)],
    )
    assert sorted((row.doc_id, row.round_trip) for row in encoded_df.collect()) == [
        (n, True) for n in clean_ids
    ]


def test_deduplicates_versions_differing_only_in_byline(spark):
    stories = {
        11: generate_text("story", 80),
        300: "\n".join(generate_text(f"part {n}", 10 + 3 * n) for n in range(12)),
    }
    texts = [
        f"By {generate_text(n, 2)}\n{story}"
        for n_versions, story in stories.items()
        for n in range(n_versions)
    ]
    filtered_df = corpus_pipeline.keep_quality(
        spark, make_df(spark, "documents", map(document, range(311), texts)), ""
    )
    assert sorted(row.text for row in filtered_df.collect()) == sorted(texts)
    assert sorted(
        row.doc_id
        for row in corpus_pipeline.keep_one_per_group(spark, filtered_df, "").collect()
    ) == [0, 11]


def test_text_shared_by_over_ten_distinct_documents_is_boilerplate(spark):
    versions = [
        (f"{generate_text(n, 10)}\n{generate_text('story', 80)}", f"has {n_versions}")
        for n_versions in (10, 11)
        for n in range(n_versions)
    ]
    docs_df = make_df(
        spark,
        "documents",
        [document(n, *version) for n, version in enumerate(versions)],
    )
    assert [
        row.source for row in corpus_pipeline.keep_quality(spark, docs_df, "").collect()
    ] == ["has 10"] * 10


def test_empty_corpus_returns_no_rows(spark, no_corpus):
    assert corpus_pipeline.run(spark, no_corpus).count() == 0


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, odd_corpus, name, stage
):
    docs_df = add_conflicting_columns(
        jobs.read_corpus_table(spark, odd_corpus, "documents")
    )
    result_df = stage(spark, docs_df, odd_corpus)
    texts = [doc["text"] for doc in read_rows(odd_corpus, "documents")]
    benchmark_items = [
        (item["item_id"], item["text"]) for item in read_rows(odd_corpus, "benchmark")
    ]
    dropped_count_fns = {
        "quality_rules": lambda: sum(
            brute_force.compute_quality_counts(text)[-1] for text in texts
        ),
        "jaccard_join": lambda: 8,
        "decontamination": lambda: sum(
            overlap[-1]
            for overlap in brute_force.find_benchmark_overlaps(texts, benchmark_items)
        ),
    }
    assert len(result_df.toArrow()) == len(texts) - dropped_count_fns.get(name, int)()
    assert name == "sentence_pieces" or result_df.dtypes == docs_df.dtypes


def test_operators_overwrite_output_columns_and_preserve_others(
    spark, planted, large_scale_plans
):
    docs_df, _, benchmark_df, labels_df = (
        jobs.read_corpus_table(spark, planted, table) for table in TABLE_SCHEMAS
    )
    model = fit_quality_classifier(
        add_conflicting_columns(docs_df), add_conflicting_columns(labels_df)
    )
    for operator in (
        apply_quality_rules,
        find_personal_data,
        lambda df: find_contamination(df, benchmark_df),
        lambda df: score_quality(df, model),
    ):
        baseline_df = operator(docs_df)
        extra_columns_df = operator(add_conflicting_columns(docs_df))
        assert_same_rows(
            extra_columns_df.select(to_json(struct(baseline_df.columns))),
            baseline_df.select(to_json(struct("*"))),
        )
        assert sorted(map(str.lower, extra_columns_df.columns)) == sorted(
            {*baseline_df.columns, *CONFLICTING_COLUMN_NAMES.lower().split()}
        )


@pytest.mark.parametrize(
    "job",
    [
        jobs.url_verdicts,
        jobs.archived_captures,
        jobs.language_model_scores,
        jobs.page_texts,
        jobs.near_duplicate_groups,
    ],
)
def test_remaining_operators_ignore_extra_columns(spark, planted, tmp_path, job):
    for table in TABLE_SCHEMAS:
        extra_columns_df = add_conflicting_columns(
            jobs.read_corpus_table(spark, planted, table)
        )
        extra_columns_df.write.parquet(str(tmp_path / f"{table}.parquet"))
    assert_same_rows(job(spark, str(tmp_path)), rows_of(job(spark, planted)))
