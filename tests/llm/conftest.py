"""Data directory fixtures for edge-case and empty corpora."""

import pytest

from tests.llm import corpora


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return corpora.write_data_dir(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=corpora.EDGE_CASE_DOCUMENTS,
        pages=corpora.EDGE_CASE_PAGES,
        benchmark=corpora.EDGE_CASE_BENCHMARK,
        labels=corpora.EDGE_CASE_LABELS,
    )


@pytest.fixture(scope="session")
def no_corpus(tmp_path_factory) -> str:
    return corpora.write_data_dir(tmp_path_factory.mktemp("no_corpus"))


@pytest.fixture(params=["tiny", "odd_corpus", "no_corpus"])
def corpus(request) -> str:
    return request.getfixturevalue(request.param)
