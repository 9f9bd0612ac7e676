"""The raw zone: exact copies of the delivered files, read by all downstream steps."""

import logging
import time
from dataclasses import dataclass
from pathlib import Path
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession

from holdfast import storage
from holdfast.errors import MissingInputError
from holdfast.sources import byte_ranges
from holdfast.sources.byte_ranges import CHUNK_BYTES, CopySpec, is_mounted, mounted_path
from holdfast.storage import Entry

log = logging.getLogger(__name__)

POLL_SECONDS = 10
WAIT_SECONDS = 18 * 60 * 60

# Records the latest delivery's directory, file names and sizes, so that stale files are excluded.
_MANIFEST = ".delivery.json"


@dataclass(frozen=True)
class LandingResult:
    """The files of a delivery in the raw zone; `origin` is 'source' or 'existing_copy'."""

    origin: str
    files: list[Entry]


def wait_for_delivery(
    spark: SparkSession,
    source: str,
    poll_seconds: float = POLL_SECONDS,
    wait_seconds: float = WAIT_SECONDS,
) -> None:
    """Poll until `source` is a file, or a directory of files with no Spark write in progress."""
    deadline = time.monotonic() + wait_seconds
    while True:
        entries = list(storage.list_entries(spark, source))
        if any(map(_is_data_file, entries)) and all(
            entry.name != "_temporary" for entry in entries
        ):
            return
        remaining = deadline - time.monotonic()
        if remaining <= 0:
            raise MissingInputError(
                f"nothing arrived at {source} within {wait_seconds:g} seconds"
            )
        time.sleep(min(poll_seconds, remaining))


def land_delivery(
    spark: SparkSession,
    source: str | None,
    raw_zone: str,
    piece_bytes: int = CHUNK_BYTES,
) -> LandingResult:
    """Copy a file, or the files in a directory, into the raw zone, replacing older copies.

    If `source` is None, the most recently landed copy is used. An unreadable source raises an
    error instead of falling back, which would score stale data as if it were new.

    Files are copied in chunks of `piece_bytes`, and a failed copy leaves the previous delivery
    usable. On HDFS and object stores each delivery gets a new directory, and large files remain
    split into chunks.
    """
    if source is None:
        log.warning("No source is configured; using the copy in %s", raw_zone)
        return LandingResult("existing_copy", list_landed_files(spark, raw_zone))
    source_files = _list_data_files(spark, source)
    if not source_files:
        raise MissingInputError(f"the source {source} cannot be read or holds no file")
    storage.make_folder(spark, raw_zone)
    zone = storage.qualify_path(spark, raw_zone)
    if is_mounted(zone):
        with storage.temporary_folder(spark, zone) as staging_dir:
            byte_ranges.copy_in_chunks(
                spark, _build_copy_specs(source_files, staging_dir), piece_bytes
            )
            _write_manifest(spark, zone, "", source_files)
            for file in source_files:
                Path(mounted_path(staging_dir), file.name).replace(
                    Path(mounted_path(zone), file.name)
                )
    else:
        delivery_dir = storage.create_unique_folder(spark, zone, "delivery")
        byte_ranges.copy_as_pieces(
            spark, _build_copy_specs(source_files, delivery_dir), piece_bytes
        )
        _write_manifest(
            spark, zone, basename(delivery_dir), _list_data_files(spark, delivery_dir)
        )
    log.info("Landed %d file(s) from %s in %s", len(source_files), source, raw_zone)
    return LandingResult("source", list_landed_files(spark, raw_zone))


def list_landed_files(spark: SparkSession, raw_zone: str) -> list[Entry]:
    """List the latest delivery's files, or all data files if added manually without a manifest."""
    manifest_path = storage.join(raw_zone, _MANIFEST)
    if not storage.exists(spark, manifest_path):
        files = _list_data_files(spark, raw_zone)
        if not files:
            raise MissingInputError(
                f"there is no source and no landed copy in {raw_zone}"
            )
        return files
    manifest = storage.read_json(spark, manifest_path)
    files, expected_sizes = (
        _list_data_files(spark, storage.join(raw_zone, manifest["folder"])),
        manifest["sizes"],
    )
    valid_files = [file for file in files if expected_sizes.get(file.name) == file.size]
    if len(valid_files) < len(expected_sizes):
        raise MissingInputError(
            f"the copy in {raw_zone} differs from the delivery in {_MANIFEST}"
        )
    return valid_files


def resolve_input_paths(spark: SparkSession, path: str) -> list[str]:
    """Return the latest delivery's file paths if `path` is a raw zone, otherwise `[path]`."""
    if storage.is_folder(spark, path) and storage.exists(
        spark, storage.join(path, _MANIFEST)
    ):
        return [file.path for file in list_landed_files(spark, path)]
    return [path]


def describe_delivery(spark: SparkSession, raw_zone: str) -> DataFrame:
    """Return file_name, n_lines and n_bytes for each file in the latest delivery."""
    return byte_ranges.compute_file_stats(spark, list_landed_files(spark, raw_zone))


def _write_manifest(
    spark: SparkSession, zone: str, folder: str, files: list[Entry]
) -> None:
    manifest = {"folder": folder, "sizes": {file.name: file.size for file in files}}
    storage.write_json(spark, storage.join(zone, _MANIFEST), manifest)


def _build_copy_specs(files: list[Entry], folder: str) -> list[CopySpec]:
    return [
        CopySpec(file.path, file.size, storage.join(folder, file.name))
        for file in files
    ]


def _list_data_files(spark: SparkSession, path: str) -> list[Entry]:
    return sorted(filter(_is_data_file, storage.list_entries(spark, path)))


def _is_data_file(entry: Entry) -> bool:
    is_marker = entry.name.startswith("_") and "." not in entry.name
    return not (entry.is_folder or is_marker or entry.name.startswith("."))
