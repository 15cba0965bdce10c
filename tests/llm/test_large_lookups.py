"""Test that with lookup broadcasts disabled, jobs return the same rows and still avoid shuffling document text."""

from pathlib import Path

import pytest

import corpus_pipeline
from graftwood.limits import BROADCAST_BYTES
from graftwood.llm import jobs
from tests.llm.corpora import document, generate_text, write_data_dir
from tests.llm.measures import measure_shuffle
from tests.support import assert_same_rows, rows_of, session_settings


def stage(stage_fn):
    return lambda spark, data_dir: stage_fn(
        spark, jobs.read_corpus_table(spark, data_dir, "documents"), data_dir
    )


@pytest.fixture(scope="module")
def long_texts(tmp_path_factory):
    # The email addresses are synthetic.
    texts = [
        f"{generate_text(n % 110, 3_000)} user{n % 110}@example.org\n{generate_text('footer', 9)}"
        for n in range(120)
    ]
    return write_data_dir(
        tmp_path_factory.mktemp("long_texts"),
        documents=[document(*id_and_text) for id_and_text in enumerate(texts)],
        pages=[
            (n, f"http://example.org/{n}", f"<p>{text}") for n, text in enumerate(texts)
        ],
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.archived_captures,
        jobs.page_texts,
        stage(corpus_pipeline.keep_quality),
        stage(corpus_pipeline.keep_one_per_group),
        stage(corpus_pipeline.redact),
    ],
)
def test_lookups_do_not_shuffle_text(spark, long_texts, job):
    expected, broadcast_metrics = measure_shuffle(
        spark, lambda: rows_of(job(spark, long_texts))
    )
    with session_settings(spark, {BROADCAST_BYTES.setting: 0}):
        actual, no_broadcast_metrics = measure_shuffle(
            spark, lambda: rows_of(job(spark, long_texts))
        )
    assert_same_rows(actual, expected)
    table_bytes = sum(
        path.stat().st_size for path in Path(long_texts, "documents.parquet").iterdir()
    )
    assert no_broadcast_metrics.n_bytes - broadcast_metrics.n_bytes < table_bytes / 3
