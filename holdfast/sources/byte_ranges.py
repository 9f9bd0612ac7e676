"""Byte-exact file copies and file statistics, with large files split across tasks.

Spark's text reader strips byte order marks and line endings, so it cannot make an exact copy.
Tasks open files through Arrow filesystems instead: mounted directories, S3, GCS, Azure and HDFS.
"""

import os
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
)

from holdfast.schema import LONG, STRING, struct
from holdfast.session import get_parallelism, create_local_df
from holdfast.storage import Entry

CHUNK_BYTES = 256 << 20
_BLOCK_BYTES = 8 << 20
_LINE_SEARCH_BYTES = 64 << 10

# A continuation file is named NAME!<offset> and starts at the first line at or after that offset.
_CONTINUATION_PATTERN = r"!\d{16}$"
# Spark decompresses files with these extensions, which would fail if they were split.
_COMPRESSED_EXTENSIONS = (
    ".bz2",
    ".deflate",
    ".gz",
    ".gzip",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
)


class CopySpec(NamedTuple):
    """The source path, size in bytes and target path of a file to copy."""

    source: str
    size: int
    target: str


def is_mounted(uri: str) -> bool:
    """Return whether a URI is on a mounted filesystem, which supports random-access writes."""
    return uri.startswith("file:")


def mounted_path(uri: str) -> str:
    """Convert a URI on a mounted filesystem to a local OS path."""
    return "/" + uri.removeprefix("file:").lstrip("/")


def is_continuation(path: str) -> bool:
    """Return whether a file is a second or later chunk written by `copy_as_pieces`."""
    return re.search(_CONTINUATION_PATTERN, path) is not None


def open_file(uri: str) -> pa.NativeFile:
    """Open a URI for reading within a task."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def create_file(uri: str) -> pa.NativeFile:
    """Open a URI for writing within a task. The parent directory must exist."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_output_stream(path, compression=None)


def copy_in_chunks(
    spark: SparkSession, copies: list[CopySpec], piece_bytes: int = CHUNK_BYTES
) -> None:
    """Copy files to mounted targets in parallel chunks. Task retries are idempotent."""

    def write_chunk(chunk: dict) -> int:
        descriptor = os.open(
            mounted_path(chunk["target"]), os.O_WRONLY | os.O_CREAT, 0o666
        )
        with open(descriptor, "wb") as target:
            target.seek(chunk["offset"])
            return sum(target.write(block) for block in _read_blocks(chunk))

    _force_evaluation(_map_chunks(spark, copies, piece_bytes, write_chunk))


def copy_as_pieces(
    spark: SparkSession, copies: list[CopySpec], piece_bytes: int = CHUNK_BYTES
) -> None:
    """Copy files to stores without random-access writes, as one object per line-aligned chunk.

    The first chunk uses the target name. Concatenating a file's chunks in name order reproduces
    it exactly. Compressed files cannot be split and are written as a single object.
    """

    def write_chunk(chunk: dict) -> int:
        start, end = (
            _find_split_offset(chunk, chunk["offset"] + n) for n in (0, chunk["length"])
        )
        if chunk["offset"] and start == end:
            return 0
        suffix = f"!{chunk['offset']:016d}" if chunk["offset"] else ""
        with create_file(chunk["target"] + suffix) as target:
            return sum(
                map(
                    target.write,
                    _read_blocks(chunk | {"offset": start, "length": end - start}),
                )
            )

    _force_evaluation(_map_chunks(spark, copies, piece_bytes, write_chunk))


def compute_file_stats(
    spark: SparkSession, files: Iterable[Entry], piece_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return file_name, n_lines and n_bytes for each file, aggregated across its chunks.

    A final line without a trailing newline is included in the count.
    """

    def count_lines(chunk: dict) -> int:
        n_lines, block = 0, b"\n"
        for block in _read_blocks(chunk):
            n_lines += block.count(b"\n")
        is_last = chunk["offset"] + chunk["length"] == chunk["size"]
        return n_lines + (is_last and not block.endswith(b"\n"))

    specs = [
        CopySpec(file.path, file.size, re.sub(_CONTINUATION_PATTERN, "", file.name))
        for file in files
    ]
    return (
        _map_chunks(spark, specs, piece_bytes, count_lines)
        .groupBy(col("target").alias("file_name"))
        .agg(F.sum("result").alias("n_lines"), F.sum("length").alias("n_bytes"))
    )


def _map_chunks(
    spark: SparkSession, copies: list[CopySpec], piece_bytes: int, work
) -> DataFrame:
    @arrow_udf("bigint")
    def process_chunks(chunks: pa.Array) -> pa.Array:
        return pa.array([work(chunk) for chunk in chunks.to_pylist()], pa.int64())

    schema = struct(source=STRING, size=LONG, target=STRING)
    n_chunks = sum(spec.size // piece_bytes + 1 for spec in copies)
    n_tasks = max(1, min(n_chunks, get_parallelism(spark)))
    offsets = sequence(lit(0), greatest(col("size") - 1, lit(0)), lit(piece_bytes))
    return (
        create_local_df(spark, copies, schema)
        .withColumn("offset", explode(offsets))
        .withColumn("length", least(col("size") - col("offset"), lit(piece_bytes)))
        .repartition(n_tasks, "source", "offset")
        .withColumn("result", process_chunks(F.struct("*")))
    )


def _force_evaluation(work: DataFrame) -> None:
    work.write.format("noop").mode("overwrite").save()


def _find_split_offset(chunk: dict, position: int) -> int:
    """Return the first offset at or after `position` where the source file can be split."""
    if position == 0:
        return 0
    if not chunk["source"].lower().endswith(_COMPRESSED_EXTENSIONS):
        with open_file(chunk["source"]) as source:
            for start in range(position - 1, chunk["size"], _LINE_SEARCH_BYTES):
                newline_index = source.read_at(_LINE_SEARCH_BYTES, start).find(b"\n")
                if newline_index >= 0:
                    return start + newline_index + 1
    return chunk["size"]


def _read_blocks(chunk: dict) -> Iterator[bytes]:
    with open_file(chunk["source"]) as source:
        if source.size() != chunk["size"]:
            raise OSError(f"{chunk['source']} changed while it was being read")
        end = chunk["offset"] + chunk["length"]
        for start in range(chunk["offset"], end, _BLOCK_BYTES):
            yield source.read_at(min(_BLOCK_BYTES, end - start), start)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if is_mounted(uri):
        return fs.LocalFileSystem(), mounted_path(uri)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
