"""Tests for sequence packing: token preservation, fill ratio and bounded best-fit placement."""

from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np

from holdfast.llm import packing
from holdfast.llm.encoding import ID_TYPE, tokenizer_file
from holdfast.llm.packing import (
    BestFitPacker,
    Piece,
    assemble_sequences,
    pack_documents,
)
from holdfast.llm.queries import BYTE_VOCABULARY
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    prose,
    with_conflicting_columns,
)


def pack(docs_df, **options):
    return pack_documents(docs_df, tokenizer_file(BYTE_VOCABULARY), end_id=1, **options)


def validate_packing_and_get_fill_ratio(
    pieces: list, rows: list[tuple], encode, capacity: int
) -> float:
    """Assert that each token is packed exactly once with no gaps, and return the fill ratio."""
    expected = Counter(
        (doc_id, len(token_ids), position, token_id)
        for doc_id, token_ids in ((doc_id, [*encode(text), 1]) for doc_id, text in rows)
        for position, token_id in enumerate(token_ids)
    )
    actual = Counter()
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        token_ids = np.frombuffer(piece.ids, ID_TYPE).tolist()
        assert (
            len(token_ids) == piece.length > 0
            and piece.offset == sequence_lengths[piece.sequence_id]
        )
        sequence_lengths[piece.sequence_id] += piece.length
        actual.update(
            (piece.doc_id, piece.doc_tokens, *indexed_token)
            for indexed_token in enumerate(token_ids, piece.start)
        )
    assert actual == expected
    assert max(sequence_lengths.values()) <= capacity
    return sum(sequence_lengths.values()) / (len(sequence_lengths) * capacity)


def test_packer_uses_best_fit_or_evicts_fullest_sequence():
    packer = BestFitPacker(capacity=10, max_open=2)

    def place_piece(length: int) -> list[int] | None:
        closed_sequence = packer.place(Piece(0, length, 0, length, b""))
        return closed_sequence and [piece.length for piece in closed_sequence]

    closed_sequences = list(map(place_piece, [5, 7, 2, 10, 6, 4]))
    assert closed_sequences == [None, None, None, [10], [7, 2], [6, 4]]
    assert [[piece.length for piece in sequence] for sequence in packer.open] == [[5]]


def test_fill_ratio_stays_high_across_partitions(spark, encode, monkeypatch):
    monkeypatch.setattr(packing, "MERGED_PARTITIONS", 2)
    rows = [(doc_id, prose(doc_id, doc_id * 7 % 60)) for doc_id in range(500)]
    pieces = pack(
        create_documents_df(spark, rows).repartition(4), capacity=256, max_open=8
    ).collect()
    assert validate_packing_and_get_fill_ratio(pieces, rows, encode, 256) > 0.94
    assert sum(piece.length < piece.doc_tokens for piece in pieces) < 0.15 * len(pieces)


def test_packs_all_edge_case_rows(spark, encode):
    pieces = pack(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    ).collect()
    assert (
        validate_packing_and_get_fill_ratio(pieces, EDGE_CASE_ROWS, encode, 2048) > 0.97
    )


def test_encoder_input_batches_are_under_5_mib(spark, monkeypatch):
    def encode_batch_size(texts, end_id) -> list[bytes]:
        return [texts.nbytes.to_bytes(4, "little")] * len(texts)

    stub_tokenizer = SimpleNamespace(
        encoder=lambda: SimpleNamespace(encode=encode_batch_size)
    )
    monkeypatch.setattr(packing, "SharedTokenizer", lambda *_: stub_tokenizer)
    text_expr = "repeat(format_string('%10d', id), 10000) AS text"
    pieces = pack(
        spark.range(200, numPartitions=1).selectExpr("id AS doc_id", text_expr)
    ).collect()
    batch_sizes = [int.from_bytes(piece.ids, "little") for piece in pieces]
    assert len(batch_sizes) == 200 and max(batch_sizes) < 5 << 20
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None


def test_output_batches_are_under_4_mib(spark, monkeypatch):
    original_to_batch = packing._to_batch

    def to_batch_with_size_check(*args, **kwargs):
        batch = original_to_batch(*args, **kwargs)
        if batch.nbytes >= 4 << 20:
            raise ValueError(f"a batch of {batch.nbytes} bytes")
        return batch

    def encode_full_sequences(texts, end_id) -> list[bytes]:
        return [bytes(8192 * ID_TYPE.itemsize)] * len(texts)

    stub_tokenizer = SimpleNamespace(
        encoder=lambda: SimpleNamespace(encode=encode_full_sequences)
    )
    monkeypatch.setattr(packing, "SharedTokenizer", lambda *_: stub_tokenizer)
    monkeypatch.setattr(packing, "_to_batch", to_batch_with_size_check)
    docs_df = spark.range(200, numPartitions=1).selectExpr(
        "id AS doc_id", "'text' AS text"
    )
    assert pack(docs_df, capacity=8192).count() == 200


def test_handles_empty_input(spark):
    assert pack(create_documents_df(spark, [])).count() == 0


def test_pads_sequences_unless_length_is_power_of_two(spark):
    def make_piece_row(sequence_id: int, offset: int, *token_ids: int) -> tuple:
        return (
            sequence_id,
            offset,
            len(token_ids),
            np.array(token_ids, ID_TYPE).tobytes(),
        )

    rows = [
        make_piece_row(0, 2, 7),
        make_piece_row(0, 0, 5, 6),
        make_piece_row(1, 0, 1, 2, 3, 4),
    ]
    pieces_df = spark.createDataFrame(
        rows, "sequence_id long, offset long, length long, ids binary"
    )
    sequences = sorted(assemble_sequences(pieces_df, pad_id=9, capacity=8).collect())
    actual = [
        (row.n_tokens, np.frombuffer(row.ids, ID_TYPE).tolist()) for row in sequences
    ]
    assert actual == [(3, [5, 6, 7, 9, 9, 9, 9, 9]), (4, [1, 2, 3, 4])]
