"""Corpus and vocabulary fixtures for the text operator tests."""

from __future__ import annotations

import os

import pytest

from methylgrid.llm.queries import load_piece_vocabulary
from tests.llm.corpus import edge_case_documents, edge_case_pages, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    """Write edge-case rows and conflicting column names to a path with special characters."""
    corpus_dir = tmp_path_factory.mktemp("corpora") / "odd [1]"
    return write_corpus(corpus_dir, edge_case_documents(), edge_case_pages())


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    """Write a corpus of empty tables."""
    return write_corpus(tmp_path_factory.mktemp("corpora") / "empty", [], [])


@pytest.fixture(params=["odd_corpus", "empty_corpus", "realistic"])
def corpus(request) -> str:
    """Parametrize a test over all corpora."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tokenizers() -> str:
    """Return the directory of vocabulary files, or skip the test if TOKENIZER_DIR is unset."""
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")


@pytest.fixture(scope="session")
def vocabulary(tokenizers):
    return load_piece_vocabulary(tokenizers)
