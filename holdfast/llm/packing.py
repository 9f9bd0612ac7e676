"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Each partition keeps a bounded number of open windows (bins). A piece is placed in the open window
with the tightest fit. If none fits, a new one is opened, emitting the fullest window when at the
limit. Only windows still open at the end are shuffled, to merge with those of adjacent partitions.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import batched, count
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    floor,
    lit,
    rpad,
    shiftright,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from holdfast.llm.documents import TEXT_BATCH_BYTES, materialize_in_small_batches
from holdfast.llm.encoding import ID_TYPE, SharedTokenizer, encodable_text

# Number of partitions whose leftover windows are merged together. Bounds memory per merge task.
MERGED_PARTITIONS = 4

_SEQUENCE_BITS = 32
_PACKED_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "doc_tokens": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "is_leftover": pa.bool_(),
    }
)


class Piece(NamedTuple):
    """A slice of `length` token ids from a document, beginning at offset `start`."""

    doc_id: int | None
    doc_tokens: int
    start: int
    length: int
    ids: bytes

    def cut(self, first_length: int, max_length: int) -> Iterator["Piece"]:
        """Split into one piece of up to `first_length` ids, then pieces of up to `max_length`."""
        starts = [0, *range(first_length, self.length, max_length)]
        for start, end in zip(starts, [*starts[1:], self.length]):
            ids = self.ids[start * ID_TYPE.itemsize : end * ID_TYPE.itemsize]
            yield Piece(
                self.doc_id, self.doc_tokens, self.start + start, end - start, ids
            )


Window = list[Piece]


class BestFitPacker:
    """Best-fit bin packer that keeps up to `max_open` partially filled windows, fullest first."""

    def __init__(self, capacity: int, max_open: int):
        self.capacity, self.max_open = capacity, max_open
        self.open: list[Window] = []
        self._rooms: list[int] = []

    def place(self, piece: Piece) -> Window | None:
        """Place a piece of at most `capacity` ids, and return the window it closes, if any."""
        best_fit = bisect_left(self._rooms, piece.length)
        free_space, window = (
            self._take(best_fit) if best_fit < len(self.open) else (self.capacity, [])
        )
        window.append(piece)
        free_space -= piece.length
        if free_space == 0:
            return window
        closed_window = self._take(0)[1] if len(self.open) == self.max_open else None
        index = bisect_left(self._rooms, free_space)
        self._rooms.insert(index, free_space)
        self.open.insert(index, window)
        return closed_window

    def _take(self, index: int) -> tuple[int, Window]:
        return self._rooms.pop(index), self.open.pop(index)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    max_open: int = 64,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and pack into sequences of `capacity` token ids.

    A document is split only if it is longer than a sequence or when leftover windows are merged.
    All rows are packed, including duplicates and null ids. Null or empty text encodes to just
    `end_id`, and empty input gives no pieces. Sequence ids are unique but not consecutive.

    Returns:
        One row per piece: `doc_id`, `doc_tokens`, `start` and `length` within the document, `ids`
        as little-endian 32-bit integers, `sequence_id`, and `offset` within that sequence.
    """
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path)
    windows_per_batch = max(1, TEXT_BATCH_BYTES // (capacity * ID_TYPE.itemsize))

    def encode_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in batches:
            encoded = tokenizer.encoder().encode(batch["text"], end_id)
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded):
                n_tokens = len(ids) // ID_TYPE.itemsize
                yield from Piece(doc_id, n_tokens, 0, n_tokens, ids).cut(
                    capacity, capacity
                )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(capacity, max_open)
        sequence_ids = _sequence_ids(2 * TaskContext.get().partitionId())
        closed_windows = filter(None, map(packer.place, encode_pieces(batches)))
        for windows in batched(closed_windows, windows_per_batch):
            yield _to_batch(windows, sequence_ids)
        yield _to_batch(packer.open, sequence_ids, is_leftover=True)

    def merge_group(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        sorted_rows = rows.sort_by(
            [("sequence_id", "ascending"), ("offset", "ascending")]
        )
        leftover_pieces = (
            Piece(**row) for row in sorted_rows.select(Piece._fields).to_pylist()
        )
        sequence_ids = _sequence_ids(2 * key[0].as_py() + 1)
        return pa.table(
            _to_batch(_pack_contiguously(leftover_pieces, capacity), sequence_ids)
        )

    schema = from_arrow_schema(_PACKED_PIECE_SCHEMA)
    texts_df = docs.select(
        col("doc_id").alias("doc_id"), encodable_text().alias("text")
    )
    # Packing depends on row order, so materialize it to keep task retries from repacking.
    packed_df = materialize_in_small_batches(
        texts_df.mapInArrow(pack_partition, schema)
    )
    group_key = floor(shiftright("sequence_id", _SEQUENCE_BITS + 1) / MERGED_PARTITIONS)
    leftover_groups = (
        packed_df.where("is_leftover").withColumn("group", group_key).groupBy("group")
    )
    merged_df = leftover_groups.applyInArrow(merge_group, schema)
    return packed_df.where("not is_leftover").unionByName(merged_df).drop("is_leftover")


def assemble_sequences(
    pieces_df: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Concatenate packed pieces into one row per sequence: `sequence_id`, `n_tokens` and `ids`.

    `ids` is padded to `capacity`, unless the sequence's length is a power of two.
    """
    ordered_ids = sort_array(collect_list(struct("offset", "ids")))["ids"]
    n_tokens = F.sum("length")
    padded_length = when(bit_count(n_tokens) == 1, n_tokens).otherwise(capacity)
    ids = rpad(
        aggregate(ordered_ids, lit(b""), lambda acc, piece: concat(acc, piece)),
        (padded_length * ID_TYPE.itemsize).cast("int"),
        lit(pad_id.to_bytes(ID_TYPE.itemsize, "little")),
    )
    return pieces_df.groupBy("sequence_id").agg(
        n_tokens.alias("n_tokens"), ids.alias("ids")
    )


def _pack_contiguously(pieces: Iterable[Piece], capacity: int) -> Iterator[Window]:
    window, free_space = [], capacity
    for piece in pieces:
        for part in piece.cut(free_space, capacity):
            window.append(part)
            free_space -= part.length
            if free_space == 0:
                yield window
                window, free_space = [], capacity
    yield window


def _sequence_ids(writer_id: int) -> Iterator[int]:
    return count(writer_id << _SEQUENCE_BITS)


def _to_batch(
    windows: Iterable[Window], numbers: Iterator[int], is_leftover: bool = False
) -> pa.RecordBatch:
    rows = []
    for window, sequence_id in zip(windows, numbers):
        offset = 0
        for piece in window:
            rows.append((*piece, sequence_id, offset, is_leftover))
            offset += piece.length
    return pa.RecordBatch.from_struct_array(
        pa.array(rows, pa.struct(_PACKED_PIECE_SCHEMA))
    )
