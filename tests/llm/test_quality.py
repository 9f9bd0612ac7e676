"""Tests for the additive model and quality scoring of held-out documents."""

import numpy as np
import pytest

from holdfast.llm.additive_model import AdditiveModel, sigmoid
from holdfast.llm.quality import score_quality, text_statistics
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_labels_df,
    prose,
    with_conflicting_columns,
)

# Synthetic text corruptions: all caps, symbol noise, a repeated phrase and numeric-only text.
TEXT_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " ## "),
    lambda text: f"{text[:30]} " * 20,
    lambda text: " ".join(map(str, text.encode())),
]


def generate_mixed_quality_rows(n_docs: int) -> list[tuple]:
    texts = (prose(doc_id, 40 + doc_id % 200) + "." for doc_id in range(n_docs))
    return [
        (doc_id, text if doc_id % 5 else TEXT_CORRUPTIONS[doc_id % 4](text))
        for doc_id, text in enumerate(texts)
    ]


def test_pairwise_terms_are_required_to_learn_xor():
    features = np.random.default_rng(0).normal(size=(6000, 4))
    labels = (features[:, 1] > 0) ^ (features[:, 3] > 0)

    def fit_and_evaluate(n_pairs: int) -> tuple[AdditiveModel, float]:
        model = AdditiveModel.fit(
            features[:4000], labels[:4000].astype(int), n_pairs=n_pairs
        )
        return (
            model,
            ((model.probability(features[4000:]) >= 0.5) == labels[4000:]).mean(),
        )

    model, accuracy = fit_and_evaluate(n_pairs=1)
    assert set(model.tables) == {(0,), (1,), (2,), (3,), (1, 3)}
    assert accuracy > 0.95 and fit_and_evaluate(n_pairs=0)[1] < 0.6


def test_score_sums_one_entry_per_lookup_table():
    tables = {(0,): np.array([1.0, 2.0]), (0, 1): np.array([[0.0, 0.25], [0.5, 0.75]])}
    model = AdditiveModel(-1.0, [np.array([0.0]), np.array([10.0])], tables)
    actual = model.probability(np.array([[0.0, 11.0], [0.1, 10.0]]))
    assert actual == pytest.approx(sigmoid(np.array([0.25, 1.5])))


def test_computes_text_statistics():
    stats = text_statistics(b"a b c.\na b c.\nEnd 42")
    assert stats["distinct_words"] == 5 / 8 and stats["repeated_triples"] == 1 / 8
    assert stats["repeated_lines"] == 1 / 3 and stats["finished_lines"] == 2 / 3
    assert stats["digits"] == 2 / 20 and set(text_statistics(b"").values()) == {0}


def test_classifies_held_out_documents_with_capped_training_sample(spark):
    labels_df = create_labels_df(
        spark, [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(600)]
    )
    scores_df = score_quality(
        create_documents_df(spark, generate_mixed_quality_rows(900)),
        labels_df,
        max_training_rows=400,
    )
    held_out_rows = scores_df.filter("doc_id >= 600").collect()
    assert (
        np.mean([row.predicted == (row.doc_id % 5 > 0) for row in held_out_rows]) > 0.98
    )


def test_handles_edge_case_rows_and_labels(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, generate_mixed_quality_rows(50) + EDGE_CASE_ROWS)
    )
    valid_labels = [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(50)]
    edge_case_labels = [(None, 1), (3, None), (4, 0), (4, 1), (5, 7), (777, 0)]
    actual = collect_sorted_rows(
        score_quality(docs_df, create_labels_df(spark, valid_labels + edge_case_labels))
    )
    assert actual == collect_sorted_rows(
        score_quality(
            docs_df.select("doc_id", "text"), create_labels_df(spark, valid_labels)
        )
    )
    assert len(actual) == 50 + len(EDGE_CASE_ROWS)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in actual
    )
    assert len({score for doc_id, score, _ in actual if doc_id in (9001, 9002)}) == 1


def test_handles_empty_inputs(spark):
    assert (
        collect_sorted_rows(
            score_quality(
                create_documents_df(spark, []), create_labels_df(spark, [(1, 1)])
            )
        )
        == []
    )
    assert collect_sorted_rows(
        score_quality(
            create_documents_df(spark, [(1, "a")]), create_labels_df(spark, [])
        )
    ) == [(1, 0.5, 1)]
