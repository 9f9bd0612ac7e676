"""Tests for the built-in corpus queries on the sample tables."""

import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

from holdfast.llm import queries, queries_sql
from holdfast.llm.encoding import ID_TYPE
from holdfast.sources.tables import read_table
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.llm.test_line_dedup import brute_force_line_dedup
from tests.llm.test_simhash import (
    find_pairs_within_radius,
    fingerprint,
    find_connected_components,
)
from tests.llm.test_word_runs import brute_force_word_dedup

# Maps a substring of each license notice in the sample tables to its license family.
LICENSE_NOTICES = {
    "Apache License": "apache",
    "CC BY-NC": "cc-by-nc",
    "GNU General": "gpl",
    "MIT License": "mit",
    "All rights reserved": "proprietary",
}


@pytest.fixture(scope="module")
def texts(small_dir) -> dict[int, str]:
    table = pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, ID_TYPE).tobytes())


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.nearest_embeddings, queries_sql.NEAREST_EMBEDDINGS),
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
    ],
    ids=["nearest_embeddings", "benchmark_overlap"],
)
def test_query_matches_reference_sql(spark, medium_dir, query, sql):
    assert_same_rows(query(spark, medium_dir), run_sql(sql, medium_dir))


@pytest.mark.parametrize(
    ("query", "label", "n_folds", "fold"),
    [
        (queries.quality_scores, "quality", 3, 1),
        (queries.toxicity_scores, "toxic", 5, 0),
    ],
    ids=["quality", "toxicity"],
)
def test_classifier_accuracy_on_held_out_fold(
    spark, medium_dir, query, label, n_folds, fold
):
    labels_df = read_table(spark, medium_dir, "labels")
    rows = query(spark, medium_dir).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % n_folds == fold)
        for row in rows
    )
    assert np.mean([row.predicted == row[label] for row in rows if row.held_out]) > 0.95


def test_texts_without_repeats(spark, small_dir, texts):
    actual = [
        row[1]
        for row in collect_sorted_rows(queries.texts_without_repeats(spark, small_dir))
    ]
    line_deduped_texts = brute_force_line_dedup(list(texts.values()), 3, 50)
    assert actual == [
        text for text, _ in brute_force_word_dedup(line_deduped_texts, 50)
    ]
    assert actual != line_deduped_texts != list(texts.values())


def test_license_notices(spark, small_dir, texts):
    actual = dict(
        queries.license_notices(spark, small_dir).select("doc_id", "families").collect()
    )
    assert actual == {
        doc_id: [
            family
            for phrase, family in LICENSE_NOTICES.items()
            if phrase.lower() in text.lower()
        ]
        for doc_id, text in texts.items()
    }


def test_simhash_groups(spark, small_dir, texts):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    expected = [
        (
            doc_id,
            f"{value:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in component
            ),
        )
        for component in find_connected_components(
            find_pairs_within_radius(list(fingerprints.values()), 2)
        )
        for doc_id, value in fingerprints.items()
        if value in component
    ]
    assert collect_sorted_rows(queries.simhash_groups(spark, small_dir)) == sorted(
        expected
    )


def test_packed_pieces(spark, small_dir, texts, encode):
    token_ids_by_doc = {doc_id: [*encode(text), 1] for doc_id, text in texts.items()}
    packed_counts = defaultdict(int)
    for doc_id, start, length, crc, *_ in collect_sorted_rows(
        queries.packed_pieces(spark, small_dir)
    ):
        assert (start, crc) == (
            packed_counts[doc_id],
            checksum(token_ids_by_doc[doc_id][start : start + length]),
        )
        packed_counts[doc_id] += length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }


def test_stored_token_ids(spark, small_dir, texts, encode):
    token_ids = [[*encode(text, queries.WORD_VOCABULARY), 2] for text in texts.values()]
    expected = zip(
        texts,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        map(checksum, token_ids),
    )
    assert collect_sorted_rows(queries.stored_token_ids(spark, small_dir)) == list(
        expected
    )
