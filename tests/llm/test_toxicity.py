"""Tests for compression-based toxicity scoring on held-out documents."""

import random

import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm.chunks import Chunk
from holdfast.llm.documents import sample_texts
from holdfast.llm.toxic_dictionaries import Dictionaries
from holdfast.llm.toxic_wording import count_training_words
from holdfast.llm.toxicity import drop_toxic, score_toxicity
from holdfast.llm.words import Words
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    create_labels_df,
    prose,
    with_conflicting_columns,
)

# Made-up insults.
INSULTS = ["snurgwit", "blorptwerp", "zwibbox", "grumpkuz", "vexspud"]


def abusive(seed: int, n_words: int, insults: list[str] = INSULTS) -> str:
    rng = random.Random(seed)
    tokens = prose(seed, n_words).split()
    for _ in range(2 + n_words // 50):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(insults))
    return " ".join(tokens)


ROWS = [
    (doc_id, (prose if doc_id % 6 else abusive)(doc_id, 30 + doc_id % 250))
    for doc_id in range(600)
]
TRAINING_LABELS = [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(400)]


def words(*texts: str) -> Words:
    return Words.of(Chunk.of(pa.array([f"{text} " for text in texts])))


@pytest.fixture(scope="module")
def scores(spark) -> list:
    extra_rows = [
        (700, f"{LONG_TEXT} {abusive(1, 500)}"),
        (701, abusive(2, 100).upper()),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, ROWS + extra_rows + EDGE_CASE_ROWS)
    )
    edge_case_labels = [(None, 1), (1, None), (0, 0), (2, 7), (8888, 1)]
    return score_toxicity(
        docs_df,
        create_labels_df(spark, TRAINING_LABELS + edge_case_labels),
        sample_docs=200,
    ).collect()


def test_classifies_held_out_documents(scores):
    held_out = [row for row in scores if row.doc_id in range(400, 600)]
    assert np.mean([row.predicted == (row.doc_id % 6 == 0) for row in held_out]) > 0.98


def test_detects_toxicity_at_end_of_long_text_and_in_uppercase(scores):
    assert [row.predicted for row in scores if row.doc_id in (700, 701)] == [1, 1]


def test_edge_case_rows_are_scored_as_non_toxic(scores):
    edge_case_scores = [row for row in scores if row.doc_id not in range(702)]
    assert [row.predicted for row in edge_case_scores] == [0] * len(EDGE_CASE_ROWS)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scores
    )


def test_dictionaries_compress_toxic_words_and_inflections_but_not_near_duplicate_vocabulary(
    spark,
):
    near_duplicates = [
        f"{prose(5, 20)} quixotry {abusive(7, 40)} {i}" for i in range(30)
    ]
    labelled_rows = [(int(doc_id % 6 == 0), text) for doc_id, text in ROWS] + [
        (1, text) for text in near_duplicates
    ]
    sample_df = create_documents_df(spark, labelled_rows).withColumnRenamed(
        "doc_id", "label"
    )
    dictionaries = Dictionaries.train(*count_training_words(sample_df))
    input_words = words(
        "el snurgwit an", "el blorptwerping an", "el quixotry an", prose(999, 8)
    )
    assert (dictionaries.savings(input_words)[0] >= 4).tolist() == [
        True,
        True,
        False,
        False,
    ]


def test_drops_only_toxic_rows(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [*ROWS, ROWS[6], (None, ROWS[12][1]), *EDGE_CASE_ROWS]
        )
    )
    non_toxic_rows = [row for row in ROWS if row[0] % 6] + EDGE_CASE_ROWS
    filtered_df = drop_toxic(docs_df, create_labels_df(spark, TRAINING_LABELS))
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        with_conflicting_columns(create_documents_df(spark, non_toxic_rows))
    )


def test_handles_empty_documents_and_labels(spark):
    assert (
        score_toxicity(
            create_documents_df(spark, []), create_labels_df(spark, TRAINING_LABELS)
        ).collect()
        == []
    )
    assert (
        drop_toxic(
            create_documents_df(spark, ROWS[:3]), create_labels_df(spark, [])
        ).count()
        == 3
    )


def test_sample_respects_row_and_byte_limits_regardless_of_partitioning(spark):
    docs_df = create_documents_df(spark, ROWS * 2 + EDGE_CASE_ROWS)
    byte_limited_sample = collect_sorted_rows(sample_texts(docs_df, 500, 40_000))
    assert 35_000 < sum(len(text.encode()) for text, in byte_limited_sample) <= 40_000
    assert byte_limited_sample == collect_sorted_rows(
        sample_texts(docs_df.repartition(3), 500, 40_000)
    )
    assert len(set(collect_sorted_rows(sample_texts(docs_df, 7, 40_000)))) == 7
