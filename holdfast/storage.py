"""Utilities for listing, renaming and metadata file I/O on any filesystem Spark supports.

Table data is handled by Spark's readers and writers and never passes through this module.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

# The marker that Spark adds to a directory once all of its part files are written.
SUCCESS_MARKER = "_SUCCESS"


class Entry(NamedTuple):
    """A file or directory, with its fully qualified path."""

    path: str
    size: int
    is_folder: bool
    modified_ms: int

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]


def join(folder: str, *names: str) -> str:
    """Join `folder` and `names` into a single path."""
    return "/".join([folder.rstrip("/"), *names])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing directory."""
    return exists(spark, path) and status(spark, path).is_folder


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing file."""
    return exists(spark, path) and not status(spark, path).is_folder


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as an absolute path that includes its filesystem scheme."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def status(spark: SparkSession, path: str) -> Entry:
    """Return metadata for the file or directory at `path`, which must exist."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return _entry(fs.getFileStatus(hadoop_path))


def list_entries(spark: SparkSession, path: str) -> Iterator[Entry]:
    """Yield a directory's children, the file itself for a file, or nothing for a missing path."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    if fs.exists(hadoop_path):
        yield from map(_entry, fs.listStatus(hadoop_path))


def list_committed_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the paths of subdirectories that contain a _SUCCESS marker, sorted by name."""
    fs, hadoop_path = _resolve_filesystem(spark, parent)
    markers = fs.globStatus(hadoop_path.suffix(f"/*/{SUCCESS_MARKER}"))
    return sorted(marker.getPath().getParent().toString() for marker in markers)


def fingerprint(spark: SparkSession, folder: str) -> list[int]:
    """Fingerprint a directory to detect rewrites or corruption without fetching its listing.

    Returns the file count, total size and modification times of markers such as _SUCCESS.
    """
    fs, hadoop_path = _resolve_filesystem(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    summary = fs.getContentSummary(hadoop_path)
    markers = fs.globStatus(hadoop_path.suffix("/[._]*"))
    marker_mtimes = sorted(marker.getModificationTime() for marker in markers)
    return [summary.getFileCount(), summary.getLength(), *marker_mtimes]


def total_size(spark: SparkSession, folder: str) -> int:
    """Return the size in bytes of all files under a directory without fetching its listing."""
    fs, hadoop_path = _resolve_filesystem(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create the folder {path}")


def create_unique_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory in `parent` and return its path."""
    folder = join(parent, f"{prefix}-{uuid.uuid4().hex}")
    make_folder(spark, folder)
    return folder


def create_temp_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a temporary directory that is deleted when the application exits."""
    folder = create_unique_folder(spark, parent, prefix)
    fs, hadoop_path = _resolve_filesystem(spark, folder)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(
    spark: SparkSession, parent: str, prefix: str = "_staging"
) -> Iterator[str]:
    """Yield a temporary directory, hidden from readers by default, and delete it on exit."""
    folder = create_unique_folder(spark, parent, prefix)
    try:
        yield folder
    finally:
        fs, hadoop_path = _resolve_filesystem(spark, folder)
        fs.delete(hadoop_path, True)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    fs, hadoop_path = _resolve_filesystem(spark, source)
    if not fs.rename(hadoop_path, _hadoop_class(spark, "fs.Path")(target)):
        raise OSError(f"cannot rename {source} to {target}")


def read_bytes(spark: SparkSession, path: str, limit: int | None = None) -> bytes:
    """Read a small file in full, or the first `limit` bytes of any file."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(
            stream.readAllBytes() if limit is None else stream.readNBytes(limit)
        )


def first_line(spark: SparkSession, path: str) -> str:
    """Read the first line of an uncompressed UTF-8 file."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    line = _hadoop_class(spark, "io.Text")()
    with closing(
        _hadoop_class(spark, "util.LineReader")(fs.open(hadoop_path))
    ) as reader:
        reader.readLine(line)
    return line.toString()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    return json.loads(read_bytes(spark, path))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, creating parent directories as needed."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small JSON file, creating parent directories as needed."""
    write_bytes(spark, path, json.dumps(value).encode())


def commit_json(spark: SparkSession, folder: str, name: str, value: Any) -> None:
    """Atomically write a small JSON file. The target must not already exist."""
    temp_path = join(folder, f"draft-{name}")
    write_json(spark, temp_path, value)
    rename(spark, temp_path, join(folder, name))


def _entry(found) -> Entry:
    path = found.getPath().toString()
    return Entry(path, found.getLen(), found.isDirectory(), found.getModificationTime())


def _hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.{name}")


def _resolve_filesystem(spark: SparkSession, path: str):
    hadoop_path = _hadoop_class(spark, "fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
