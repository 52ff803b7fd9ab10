"""The session, folders and helpers come from the tests' shared fixtures."""

import os

import pytest


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]
