"""Test raw zone ingestion and the file readers."""

import gzip
import threading
from pathlib import Path

import pytest

from holdfast import storage
from holdfast.errors import MissingInputError
from holdfast.schema import PREDICTION_SCHEMA
from holdfast.sources import byte_ranges, raw_zone
from holdfast.sources.csv_files import read_csv, read_csv_inferred, read_customer_file
from holdfast.sources.csv_lines import read_lines
from tests.awkward_data import make_customer
from tests.comparison import collect_sorted_rows
from tests.samples import write_csv_file

# Synthetic edge cases for copying: a byte order mark, mixed line endings and invalid UTF-8.
CONTENT = b"\xef\xbb\xbfid,x\r\n\n1,\xff\xfe \nlast line without an end"


@pytest.fixture
def source(tmp_path):
    folder = tmp_path / "the source"
    folder.mkdir()
    (folder / "_a.csv").write_bytes(CONTENT)
    (folder / "empty.csv").touch()
    (folder / "_SUCCESS").touch()
    return folder


def test_files_are_landed_byte_for_byte(spark, source, tmp_path):
    raw_dir = tmp_path / "new" / "raw"
    assert raw_zone.land_delivery(spark, str(source), str(raw_dir)).origin == "source"
    assert (raw_dir / "_a.csv").read_bytes() == CONTENT
    file_stats = collect_sorted_rows(raw_zone.describe_delivery(spark, str(raw_dir)))
    assert file_stats == [("_a.csv", 4, len(CONTENT)), ("empty.csv", 0, 0)]


def test_new_delivery_overwrites_existing_copy(spark, source, tmp_path):
    raw_dir = tmp_path / "raw"
    raw_zone.land_delivery(spark, str(source), str(raw_dir))
    (source / "_a.csv").write_bytes(b"new\n")
    raw_zone.land_delivery(spark, str(source / "_a.csv"), str(raw_dir))
    fallback = raw_zone.land_delivery(spark, None, str(raw_dir))
    assert (raw_dir / "_a.csv").read_bytes() == b"new\n"
    assert fallback.origin == "existing_copy"
    assert [file.name for file in fallback.files] == ["_a.csv"]


def test_falls_back_to_manual_copy_without_source(spark, source):
    assert len(raw_zone.land_delivery(spark, None, str(source)).files) == 2


def test_unreadable_source_does_not_fall_back(spark, source, tmp_path):
    with pytest.raises(MissingInputError, match="cannot be read"):
        raw_zone.land_delivery(spark, str(tmp_path / "gone"), str(source))


def test_raises_without_source_or_existing_copy(spark, tmp_path):
    with pytest.raises(MissingInputError, match="no source and no landed copy"):
        raw_zone.land_delivery(spark, None, str(tmp_path / "raw"))


def test_rejects_corrupted_copy(spark, source, tmp_path):
    raw_zone.land_delivery(spark, str(source), str(tmp_path / "raw"))
    (tmp_path / "raw" / "_a.csv").write_bytes(CONTENT[:9])
    with pytest.raises(MissingInputError, match="differs"):
        raw_zone.land_delivery(spark, None, str(tmp_path / "raw"))


def test_copies_file_and_computes_stats_in_chunks(spark, source, tmp_path):
    file = storage.status(spark, str(source / "_a.csv"))
    copy_spec = byte_ranges.CopySpec(file.path, file.size, f"file:{tmp_path}/copy")
    byte_ranges.copy_in_chunks(spark, [copy_spec], piece_bytes=5)
    assert (tmp_path / "copy").read_bytes() == CONTENT
    file_stats = byte_ranges.compute_file_stats(spark, [file], piece_bytes=5)
    assert collect_sorted_rows(file_stats) == [("_a.csv", 4, len(CONTENT))]


@pytest.fixture
def object_store(monkeypatch, tmp_path) -> str:
    """Return a raw zone path treated as an object store (no random-access writes or renames)."""
    monkeypatch.setattr(raw_zone, "is_mounted", lambda uri: False)
    return str(tmp_path / "store")


def read_landing_files(landing: raw_zone.LandingResult) -> list[bytes]:
    return [
        Path(byte_ranges.mounted_path(file.path)).read_bytes() for file in landing.files
    ]


@pytest.mark.parametrize("piece_bytes", [1, 5, 9])
def test_file_is_landed_in_object_store_as_chunks(
    spark, source, object_store, piece_bytes
):
    chunks = read_landing_files(
        raw_zone.land_delivery(spark, str(source / "_a.csv"), object_store, piece_bytes)
    )
    assert len(chunks) > 1 and b"".join(chunks) == CONTENT
    assert collect_sorted_rows(raw_zone.describe_delivery(spark, object_store)) == [
        ("_a.csv", 4, len(CONTENT))
    ]


def test_compressed_file_is_landed_unchanged_without_splitting(
    spark, object_store, tmp_path
):
    (tmp_path / "a.csv.gz").write_bytes(
        compressed := gzip.compress(CONTENT, compresslevel=0)
    )
    assert read_landing_files(
        raw_zone.land_delivery(spark, str(tmp_path / "a.csv.gz"), object_store, 5)
    ) == [compressed]


def test_landed_chunks_are_read_as_one_file_in_order(spark, object_store, tmp_path):
    ids = [str(i) for i in range(60)]
    source = write_csv_file(
        tmp_path / "a.csv", [make_customer(customerid=key) for key in ids]
    )
    assert (
        len(raw_zone.land_delivery(spark, source, object_store, piece_bytes=400).files)
        > 10
    )
    df = read_customer_file(spark, raw_zone.resolve_input_paths(spark, object_store))
    assert [
        row.customerid for row in sorted(df.collect(), key=lambda row: row.row_id)
    ] == ids


def test_failed_copy_preserves_previous_delivery(
    spark, source, object_store, monkeypatch
):
    raw_zone.land_delivery(spark, str(source), object_store)
    (source / "_a.csv").write_bytes(b"newer\n")
    original_copy = byte_ranges.copy_as_pieces

    def fail_after_first_file(session, copy_specs, piece_bytes):
        original_copy(session, copy_specs[:1], piece_bytes)
        raise OSError("connection lost")

    monkeypatch.setattr(byte_ranges, "copy_as_pieces", fail_after_first_file)
    with pytest.raises(OSError, match="connection lost"):
        raw_zone.land_delivery(spark, str(source), object_store)
    assert read_landing_files(raw_zone.land_delivery(spark, None, object_store)) == [
        CONTENT,
        b"",
    ]


def test_wait_for_delivery_returns_when_file_arrives(spark, tmp_path):
    timer = threading.Timer(0.3, (tmp_path / "late.csv").touch)
    timer.start()
    raw_zone.wait_for_delivery(spark, str(tmp_path / "late.csv"), 0.05, wait_seconds=30)
    assert (tmp_path / "late.csv").exists()


def test_wait_for_delivery_times_out_while_write_is_in_progress(spark, source):
    (source / "_temporary").mkdir()
    with pytest.raises(MissingInputError, match="nothing arrived"):
        raw_zone.wait_for_delivery(spark, str(source), 0.05, wait_seconds=0.1)


def test_schema_inference_is_opt_in(spark, tmp_path):
    path = write_csv_file(tmp_path / "a.csv", [{"CustomerID": "007", "extra": "1.5"}])
    assert collect_sorted_rows(read_csv(spark, path, PREDICTION_SCHEMA)) == [
        ("007", "1.5")
    ]
    assert collect_sorted_rows(read_csv_inferred(spark, path)) == [(7, 1.5)]


def test_rejects_hidden_file_that_spark_would_skip(spark, source):
    with pytest.raises(MissingInputError, match="underscore"):
        read_csv(spark, str(source / "_a.csv"), PREDICTION_SCHEMA)


def test_rejects_part_file_with_mismatched_header(spark, tmp_path):
    write_csv_file(tmp_path / "a.csv", [{"customerid": "1", "prediction": "0"}])
    write_csv_file(tmp_path / "b.csv", [{"prediction": "0", "customerid": "1"}])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), PREDICTION_SCHEMA).collect()


def test_lines_are_numbered_across_splits(spark, tmp_path, set_option):
    set_option("spark.sql.files.maxPartitionBytes", 200)
    files = {
        "a.csv": [f"line {number}" * (number % 3) for number in range(150)],
        "b.csv": ["x"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    expected = [
        (name, i, line) for name in files for i, line in enumerate(files[name], 1)
    ]
    assert collect_sorted_rows(read_lines(spark, str(tmp_path))) == expected
