"""Shared fixtures for the corpus operator tests."""

import pytest
from tokenizers import Tokenizer

from holdfast.llm.encoding import tokenizer_file
from holdfast.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY


@pytest.fixture(autouse=True)
def few_shuffle_partitions(set_option) -> None:
    set_option("spark.sql.shuffle.partitions", 3)


@pytest.fixture(scope="session")
def encode():
    """Return a reference encoder that passes the full text directly to the named tokenizer."""
    tokenizers_by_name = {
        name: Tokenizer.from_file(tokenizer_file(name))
        for name in (BYTE_VOCABULARY, WORD_VOCABULARY)
    }

    def encode_text(text: str | None, name: str = BYTE_VOCABULARY) -> list[int]:
        return tokenizers_by_name[name].encode(text or "", add_special_tokens=False).ids

    return encode_text
