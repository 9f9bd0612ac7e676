"""Vectorised word splitting and normalisation for batches of texts.

A word is a run of ASCII letters, digits and any non-ASCII characters. Only A-Z are lowercased.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import concat, lit

from holdfast.llm.chunks import Chunk
from holdfast.llm.documents import text_or_empty

# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def terminated_text() -> Column:
    """Return the document text as bytes with a trailing space, as `Words.of` expects."""
    return concat(text_or_empty(), lit(" ")).cast("binary")


class Words(NamedTuple):
    """The words in a batch of texts, indexed consecutively across the batch.

    Attributes:
        first: The index of each text's first word, followed by the total word count.
        starts: The byte offset of each word within its source text.
        normalised: All words, each followed by one space.
        bounds: The byte offset of each word in `normalised`, followed by the total length.
    """

    first: np.ndarray
    starts: np.ndarray
    normalised: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Chunk) -> "Words":
        """Split UTF-8 texts into words. No text may end with a word character."""
        data = texts.data
        lowered = data | ((data >= ord("A")) & (data <= ord("Z"))) * np.uint8(0x20)
        is_letter = (lowered >= ord("a")) & (lowered <= ord("z"))
        is_word_byte = (
            is_letter | ((data >= ord("0")) & (data <= ord("9"))) | (data >= 0x80)
        )
        starts, ends = (
            np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T
        )
        lowered[ends], is_word_byte[ends] = ord(" "), True
        bounds = np.concatenate([[0], np.cumsum(ends - starts + 1)])
        first_word_indices = np.searchsorted(starts, texts.offsets)
        relative_starts = starts - np.repeat(
            texts.offsets[:-1], np.diff(first_word_indices)
        )
        return cls(
            first_word_indices, relative_starts, lowered[is_word_byte].tobytes(), bounds
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each of the given words."""
        return np.searchsorted(self.first, word_indices, "right") - 1

    def byte_range(self, start: int, end: int) -> tuple[int, int]:
        """Return the byte range of words `start` to `end` (exclusive) in their source text."""
        last_word_size = self.bounds[end] - self.bounds[end - 1] - 1
        return self.starts[start], self.starts[end - 1] + last_word_size

    def window_hashes(self, max_length: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each length from 1 to `max_length` with the hashes of all windows of that length.

        A word is hashed by its size and its first and last eight bytes, so matches need verifying.
        """
        padded = self.normalised + bytes(8)
        uint64_view = np.ndarray(len(self.normalised), "<u8", padded, strides=(1,))
        starts = self.bounds[:-1]
        sizes = np.diff(self.bounds) - 1
        excess_bits = (8 * np.maximum(8 - sizes, 0)).astype(np.uint64)
        head = uint64_view[starts] << excess_bits >> excess_bits
        tail = (
            uint64_view[starts + np.maximum(sizes - 8, 0)] << excess_bits >> excess_bits
        )
        word_hashes = (
            head * _HASH_MULTIPLIER + tail + sizes.astype(np.uint64)
        ) * _HASH_MULTIPLIER
        word_hashes ^= word_hashes >> np.uint64(32)
        rolling_hashes = word_hashes
        for length in range(1, max_length + 1):
            yield length, rolling_hashes
            rolling_hashes = (
                rolling_hashes[:-1] * _HASH_MULTIPLIER + word_hashes[length:]
            )
