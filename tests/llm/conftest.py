"""Fixtures for edge-case, blank-text and empty corpus directories."""

import pytest

from tests.llm.corpus import edge_case_documents, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("odd-corpus"), edge_case_documents())


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), [])


@pytest.fixture(scope="session")
def blank_corpus(tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("blank-corpus"),
        list(enumerate([None, "", None, "", None])),
    )


@pytest.fixture(
    scope="session", params=["sample_dir", "odd_corpus", "blank_corpus", "empty_corpus"]
)
def corpus(request) -> str:
    """Parametrize a test over the sample, edge-case, blank-text and empty corpus directories."""
    return request.getfixturevalue(request.param)
