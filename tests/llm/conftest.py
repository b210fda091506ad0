"""Shared reference tokenizer for tests that check token output."""

import pytest
from tokenizers import Tokenizer

from policyframe.llm.tokenizing import default_tokenizer_file


@pytest.fixture(scope="session")
def plain_ids():
    """Return a function that encodes text to token IDs without chunking or adding special tokens."""
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
