"""Split Arrow string arrays into flat NumPy byte buffers of a few megabytes each."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20


class Chunk(NamedTuple):
    """Byte strings in a contiguous buffer: string i is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.Array) -> "Chunk":
        """Create a zero-copy view of a string or binary array, which must not contain nulls."""
        values = values.cast(pa.large_binary())
        _, offsets, data = values.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        return cls(np.frombuffer(data or b"", np.uint8), bounds).part(0, len(values))

    def part(self, start: int, end: int) -> "Chunk":
        """Return the strings from index `start` (inclusive) to `end` (exclusive)."""
        bounds = self.offsets[start : end + 1]
        return Chunk(self.data[bounds[0] : bounds[-1]], bounds - bounds[0])

    def to_arrow(self) -> pa.Array:
        """Return the strings as an Arrow binary array without copying."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def strings(self) -> Iterator[bytes]:
        """Iterate over the byte strings."""
        return (
            self.data[start:end].tobytes()
            for start, end in pairwise(self.offsets.tolist())
        )


def chunks(values: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Yield consecutive chunks of whole values. Only a single-value chunk can exceed `max_bytes`.

    Unused memory is released to the OS afterwards, even if the caller stops iterating early.
    """
    batch, start = Chunk.of(values), 0
    try:
        while start < len(values):
            max_end = (
                np.searchsorted(
                    batch.offsets, batch.offsets[start] + max_bytes, "right"
                )
                - 1
            )
            end = max(start + 1, max_end)
            yield batch.part(start, end)
            start = end
    finally:
        _release_freed_memory()


def _release_freed_memory() -> None:
    """Release unused memory so that Spark's reused Python workers do not stay at peak usage."""
    pa.default_memory_pool().release_unused()
    # The system pool is the C allocator, which NumPy and the tokenizers also use.
    pa.system_memory_pool().release_unused()
