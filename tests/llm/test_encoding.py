"""Tests that encoding with a pre-token cache yields the same token IDs as encoding the full text."""

import json
from functools import cache
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.errors import ModelError
from holdfast.llm import encoding
from holdfast.llm.chunks import chunks
from holdfast.llm.encoding import ID_TYPE, Encoder, SharedTokenizer, tokenizer_file
from holdfast.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from tests.llm.corpus import prose

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x7f\x85\xa0\u1680\u2003\u2028\u3000.,!'aZs19éß×Σİ\u0301漢ก📞",
    "'ll",
    "word",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map(
    "".join
) | st.text(max_size=20)


@cache
def encoder(name: str) -> Encoder:
    return Encoder(Path(tokenizer_file(name)).read_text(encoding="utf-8"))


def encode_to_token_ids(
    name: str, texts: list[str], end_id: int | None = None
) -> list[list[int]]:
    encoded = encoder(name).encode(pa.array(texts, pa.string()), end_id)
    return [np.frombuffer(token_bytes, ID_TYPE).tolist() for token_bytes in encoded]


@pytest.mark.parametrize("name", [BYTE_VOCABULARY, WORD_VOCABULARY])
@settings(max_examples=400, deadline=None)
@given(texts=st.lists(TEXT_STRATEGY, max_size=6))
def test_token_ids_match_reference_tokenizer(encode, name, texts):
    assert encode_to_token_ids(name, texts, end_id=7) == [
        [*encode(text, name), 7] for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(encode, monkeypatch):
    monkeypatch.setattr(encoding, "MAX_REMEMBERED_BYTES", 800)
    for text in (prose(seed, 60) for seed in (1, 2, 1, 3)):
        assert encode_to_token_ids(BYTE_VOCABULARY, [text]) == [encode(text)]


def test_releases_unused_memory_when_caller_stops_at_last_text(monkeypatch):
    pools = {"default_memory_pool": Mock(), "system_memory_pool": Mock()}
    for name, pool in pools.items():
        monkeypatch.setattr(pa, name, Mock(return_value=pool))
    next(encoder(BYTE_VOCABULARY).encode(pa.array(["the only text"])))
    assert [pool.release_unused.call_count for pool in pools.values()] == [1, 1]


def test_rejects_position_dependent_tokenizer(spark, tmp_path):
    config = json.loads(
        Path(tokenizer_file(BYTE_VOCABULARY)).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(config))
    with pytest.raises(ModelError, match="independently"):
        SharedTokenizer(spark, str(tmp_path / "prefixed.json"))


def test_chunks_by_max_bytes_without_splitting_texts():
    texts = pa.array(["skipped", "ab", "", "cd", "longer than four", "e"])[1:]
    actual = [list(chunk.strings()) for chunk in chunks(texts, max_bytes=4)]
    assert actual == [[b"ab", b"", b"cd"], [b"longer than four"], [b"e"]]
