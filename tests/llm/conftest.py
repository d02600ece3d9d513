"""Shared corpus dataset fixtures."""

import pytest

from tests.llm import corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return corpus.write_tables(
        tmp_path_factory.mktemp("odd-corpus"), **corpus.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return corpus.write_tables(tmp_path_factory.mktemp("empty-corpus"))
