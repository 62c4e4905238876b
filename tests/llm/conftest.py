"""Shared fixtures for the corpus tests."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from tenantry.llm.tokens import Vocabulary
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def token_ids(vocabulary):
    """Return a function that encodes text directly with the tokenizer and appends the end-of-document ID."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return with_conflicting_columns(documents(spark, []))
