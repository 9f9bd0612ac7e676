"""Zstandard dictionaries for toxic and non-toxic text, and the compression savings between them.

Each window is compressed with the non-toxic dictionary, and again with the toxic one appended. The
size difference (the savings) is near zero for non-toxic text and several bytes per toxic term,
including word forms not seen in training.
"""

import random
from collections import Counter
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import zstandard

from holdfast.llm.dictionaries import train_dictionary
from holdfast.llm.words import Words

WINDOW_WORDS = 8
NON_TOXIC_BYTES = 64 << 10
TOXIC_BYTES = 16 << 10

_SEGMENT_BYTES = 24

# Matches below min_match occur by chance. The tables are sized to fully index both dictionaries.
_COMPRESSION_PARAMS = {
    "min_match": 6,
    "search_log": 4,
    "hash_log": 17,
    "chain_log": 16,
    "window_log": 17,
}
_COMPRESSION_LEVEL = 6
# Zstandard finds no matches in a frame's last bytes, and stores incompressible frames raw.
_PADDING = bytes(24)
# Never occurs in normalised text, so a match cannot span two dictionary entries.
_SEPARATOR = b"\x01\x01"


class Dictionaries(NamedTuple):
    """The non-toxic and toxic dictionaries, limited to `NON_TOXIC_BYTES` and `TOXIC_BYTES`."""

    ordinary: bytes
    toxic: bytes

    @classmethod
    def train(cls, non_toxic: Counter[bytes], toxic: Counter[bytes]) -> "Dictionaries":
        """Train each dictionary on its class's word counts. With no toxic words, savings are 0."""
        return cls(
            _train_word_dictionary(non_toxic, NON_TOXIC_BYTES),
            _train_word_dictionary(toxic, TOXIC_BYTES),
        )

    def savings(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes saved per window, and per-text window offsets ending with the total."""
        position = np.arange(len(words.starts)) - np.repeat(
            words.first[:-1], np.diff(words.first)
        )
        window_starts = np.flatnonzero(position % WINDOW_WORDS == 0)
        offsets = [*words.bounds[window_starts].tolist(), len(words.normalised)]
        windows = [
            b" " + words.normalised[start:end] + _PADDING
            for start, end in pairwise(offsets)
        ]
        # Pad by the toxic dictionary's size so non-toxic match distances are equal in both passes.
        baseline_lengths = _compressed_lengths(
            windows, self.ordinary + b"\xff" * len(self.toxic)
        )
        toxic_lengths = _compressed_lengths(windows, self.ordinary + self.toxic)
        return baseline_lengths - toxic_lengths, np.searchsorted(
            window_starts, words.first
        )


def _compressed_lengths(windows: list[bytes], dictionary: bytes) -> np.ndarray:
    # Load as raw content so that neither class benefits from entropy tables fitted to its sample.
    content = _SEPARATOR + dictionary + _SEPARATOR + b" " + _PADDING
    compressor = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        ),
        compression_params=zstandard.ZstdCompressionParameters.from_level(
            _COMPRESSION_LEVEL, **_COMPRESSION_PARAMS
        ),
    )
    return np.fromiter(
        map(len, map(compressor.compress, windows)), np.int64, len(windows)
    )


def _train_word_dictionary(word_counts: Counter[bytes], max_bytes: int) -> bytes:
    entries = Counter(
        {b" " + word + _SEPARATOR: n for word, n in sorted(word_counts.items())}
    )
    samples = list(entries.elements())
    # The trainer picks one segment per input range, so shuffle to spread out each word's copies.
    random.Random(0).shuffle(samples)
    return train_dictionary(samples, max_bytes, _SEGMENT_BYTES)
