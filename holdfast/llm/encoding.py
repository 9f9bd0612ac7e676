"""Encode text to token ids with a `tokenizers` vocabulary file, caching repeated pre-tokens.

A BPE tokenizer never merges across pre-tokenizer boundaries. Texts are split wherever the two
adjacent characters guarantee such a boundary, and only pre-tokens missing from the worker's cache
are sent to the tokenizer. The resulting ids are identical to those from encoding the whole text.
"""

import os
from collections.abc import Iterator
from itertools import batched
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import make_valid_utf8
from tokenizers import AddedToken, Tokenizer

from holdfast.errors import ModelError
from holdfast.llm.chunks import Chunk, chunks
from holdfast.llm.documents import text_or_empty

# Token ids are passed between Spark and Python workers as binary values with this dtype.
ID_TYPE = np.dtype("<u4")

MAX_REMEMBERED_BYTES = 40 << 20
# Approximate cost of scanning one cache entry, relative to encoding one pre-token.
_LOOKUP_COST = 0.002
_PRE_TOKENS_PER_CALL = 128

# Texts are always split between these two characters, so no pre-token can contain this sequence.
_SEPARATOR = "\x7f\x0b"
_PROBE_TEXT = "A word, it's here.  Two\n\n lines é \u00a0 \t12.5 end "


class PreTokens(NamedTuple):
    """Pre-tokens for a batch of texts. Text i covers the index range `first[i]:first[i + 1]`."""

    first: np.ndarray
    text: Chunk
    ids: Chunk


class Encoder:
    """A process-local tokenizer with a bounded cache of encoded pre-tokens."""

    def __init__(self, definition: str):
        self._tokenizer = _load(definition)
        self._tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        self._separator_id = self._tokenizer.token_to_id(_SEPARATOR)
        self._known = self._encoded(pa.array([], pa.large_binary()))

    def pre_tokens(self, texts: Chunk) -> PreTokens:
        """Split UTF-8 texts into pre-tokens, or short runs of them, and encode each."""
        bounds = _find_safe_boundaries(texts)
        segments = Chunk(texts.data, bounds)
        dict_array = segments.to_arrow().dictionary_encode()
        ids = (
            self._look_up(dict_array.dictionary)
            .combine_chunks()
            .take(dict_array.indices)
        )
        return PreTokens(
            np.searchsorted(bounds, texts.offsets), segments, Chunk.of(ids)
        )

    def encode(self, texts: pa.Array, end_id: int | None = None) -> Iterator[bytes]:
        """Yield each text's token ids as packed `ID_TYPE` values, appending `end_id` if given."""
        suffix = np.array([] if end_id is None else [end_id], ID_TYPE).tobytes()
        for chunk in chunks(texts):
            starts, _, ids = self.pre_tokens(chunk)
            yield from (
                body + suffix for body in Chunk(ids.data, ids.offsets[starts]).strings()
            )

    def _look_up(self, segments: pa.Array) -> pa.ChunkedArray:
        """Return token ids for distinct pre-tokens, using the cache when that is faster."""
        if len(segments) < _LOOKUP_COST * len(self._known):
            return self._encoded(segments)["ids"]
        indices = pc.index_in(self._known["text"], value_set=segments)
        cache_hits = indices.drop_null().to_numpy()
        cache_misses = np.delete(np.arange(len(segments)), cache_hits)
        new_entries = self._encoded(segments.take(cache_misses))
        ids = pa.concat_tables([self._known.filter(indices.is_valid()), new_entries])[
            "ids"
        ]
        self._known = pa.concat_tables([self._known, new_entries])
        while self._known.nbytes > MAX_REMEMBERED_BYTES:
            # Evict the newest entries: frequent words appear early, so older ones are more useful.
            self._known = self._known[: len(self._known) * 3 // 4]
        return ids.take(np.argsort(np.concatenate([cache_hits, cache_misses])))

    def _encoded(self, segments: pa.Array) -> pa.Table:
        batches = batched(segments.to_numpy(zero_copy_only=False), _PRE_TOKENS_PER_CALL)
        ids = [
            segment_ids for batch in batches for segment_ids in self._encode_each(batch)
        ]
        return pa.table({"text": segments, "ids": pa.array(ids, pa.large_binary())})

    def _encode_each(self, segments: tuple[bytes, ...]) -> list[bytes]:
        joined = _SEPARATOR.encode().join([*segments, b""]).decode()
        encoded = self._tokenizer.encode_batch_fast([joined], add_special_tokens=False)[
            0
        ]
        ids = np.array(encoded.ids, ID_TYPE)
        ends = (np.flatnonzero(ids == self._separator_id) * ID_TYPE.itemsize).tolist()
        starts = [0, *(end + ID_TYPE.itemsize for end in ends)]
        data = ids.tobytes()
        return [data[start:end] for start, end in zip(starts, ends)]


class SharedTokenizer:
    """A tokenizer read once and broadcast, so executors do not need the vocabulary file.

    Raises:
        ModelError: If the tokenizer's tokens can span whitespace or depend on their position.
    """

    def __init__(self, spark: SparkSession, path: str):
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = _load(definition)
        expected = np.array(
            tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids, ID_TYPE
        )
        if (
            next(Encoder(definition).encode(pa.array([_PROBE_TEXT])))
            != expected.tobytes()
        ):
            raise ModelError(
                f"{path} does not encode words independently of each other"
            )
        self.n_ids = tokenizer.get_vocab_size()
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encoder(self) -> Encoder:
        """Return this worker's encoder, cached in the broadcast value for reuse across tasks."""
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            worker_state["encoder"] = Encoder(worker_state["definition"])
        return worker_state["encoder"]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encodable_text() -> Column:
    """Return `text` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(text_or_empty())


def _load(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _find_safe_boundaries(texts: Chunk) -> np.ndarray:
    """Return byte offsets where a text or whitespace run starts, or "." or "," follows a letter."""
    data = texts.data
    # Non-ASCII whitespace characters have the UTF-8 lead bytes C2, E1, E2 and E3.
    ends_non_space = (data > 0x20) & (data < 0x80)
    ends_non_space[1:] |= (data[:-1] > 0xC2) & (data[:-1] < 0xE0)
    ends_non_space[2:] |= (data[:-2] == 0xE0) | (
        (data[:-2] > 0xE3) & (data[:-2] < 0xF0)
    )
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_punct = (data == ord(".")) | (data == ord(","))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (ends_non_space[:-1] & is_space[1:]) | (
        is_letter[:-1] & is_punct[1:]
    )
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)
