"""Tests for the compressed token store: lossless round trips and per-document lookups."""

import hashlib
import shutil
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
import zstandard
from pyspark.sql.functions import col

from holdfast.errors import HoldfastError, MissingInputError
from holdfast.llm.encoding import ID_TYPE, tokenizer_file
from holdfast.llm.queries import WORD_VOCABULARY
from holdfast.llm.token_store import MAGIC, TokenStore
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    prose,
    with_conflicting_columns,
)

ROWS = [(i * 37 % 1000, prose(i, 30)) for i in range(1000)] + EDGE_CASE_ROWS


def write(spark, store_dir: Path, rows: list[tuple]) -> TokenStore:
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    return TokenStore(spark, str(store_dir)).write(
        docs_df, tokenizer_file(WORD_VOCABULARY), end_id=2
    )


def get_token_ids(row) -> list[int]:
    return np.frombuffer(row.ids, ID_TYPE).tolist()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    path = tmp_path_factory.mktemp("tokens")
    write(spark, path, ROWS)
    return path


def test_round_trips_all_rows_in_doc_id_order(spark, folder, encode):
    stored_rows = sorted(
        TokenStore(spark, str(folder)).read().collect(), key=lambda row: row.start
    )
    doc_ids = sorted(doc_id for doc_id, _ in ROWS if doc_id is not None)
    assert [row.doc_id for row in stored_rows] == [None, None, *doc_ids]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]
    expected = [(doc_id, [*encode(text, WORD_VOCABULARY), 2]) for doc_id, text in ROWS]
    assert sorted(
        repr((row.doc_id, get_token_ids(row))) for row in stored_rows
    ) == sorted(map(repr, expected))


def test_filtered_read_returns_documents_with_original_offsets(spark, folder):
    store = TokenStore(spark, str(folder))
    predicate = col("doc_id").isin(3, 4, 6, 999)
    assert sorted(store.read(predicate).collect()) == sorted(
        store.read().filter(predicate).collect()
    )


def test_dictionary_decodes_standalone_frame_and_improves_compression(
    spark, folder, encode
):
    entry = TokenStore(spark, str(folder)).index().filter("doc_id = 37").first()
    dictionary = (folder / "dictionary.zstd").read_bytes()
    shard = (folder / "shards" / entry.file).read_bytes()
    assert shard.startswith(MAGIC + hashlib.sha256(dictionary).digest())
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    decompressed = decompressor.decompress(
        shard[entry.offset : entry.offset + entry.n_bytes]
    )
    assert np.frombuffer(decompressed, "<u2").tolist() == [
        *encode(prose(1, 30), WORD_VOCABULARY),
        2,
    ]
    assert entry.n_bytes < 0.85 * len(zstandard.compress(decompressed))


def test_ignores_orphaned_shard_from_failed_task(spark, folder, tmp_path):
    store_dir = shutil.copytree(folder, tmp_path / "moved")
    # Simulate a partial shard left by a failed task attempt.
    (store_dir / "shards" / "000000-lost.bin").write_bytes(MAGIC)
    assert TokenStore(spark, str(store_dir)).read().count() == len(ROWS)


def test_rejects_mismatched_dictionary(spark, folder, tmp_path):
    store_dir = shutil.copytree(
        folder, tmp_path / "mixed", ignore=shutil.ignore_patterns("*.crc")
    )
    (store_dir / "dictionary.zstd").write_bytes(b"another dictionary")
    with pytest.raises(MissingInputError, match="does not match"):
        TokenStore(spark, str(store_dir)).read()


def test_rejects_overwriting_existing_store_and_reading_incomplete_store(
    spark, folder, tmp_path
):
    with pytest.raises(HoldfastError, match="already"):
        write(spark, folder, [])
    with pytest.raises(MissingInputError, match="no finished"):
        TokenStore(spark, str(tmp_path)).read()


@pytest.mark.parametrize(
    "rows", [[], [(5, None)], [(5, "a")]], ids=["none", "null", "tiny"]
)
def test_round_trips_input_too_small_for_dictionary_training(
    spark, tmp_path, encode, rows
):
    actual = [
        (row.doc_id, get_token_ids(row))
        for row in write(spark, tmp_path, rows).read().collect()
    ]
    assert actual == [
        (doc_id, [*encode(text, WORD_VOCABULARY), 2]) for doc_id, text in rows
    ]
