"""Tests for benchmark contamination detection (against a brute-force reference) and removal."""

import random
import re

import pytest

from holdfast.llm.decontamination import (
    remove_benchmark_spans,
    drop_contaminated,
    find_contamination,
)
from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    prose,
    with_conflicting_columns,
)

BENCHMARK_TEXT = prose(1, 20)


def create_benchmark_df(spark, rows):
    return create_documents_df(spark, rows).withColumnRenamed("doc_id", "item_id")


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(
    text: str | None, items: list[tuple], ngram_size: int
) -> tuple:
    words = split_words(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        length = min(ngram_size, len(item_words))
        ngrams = {
            tuple(item_words[i : i + length])
            for i in range(len(item_words) - length + 1)
        } - {()}
        for i in range(len(words)):
            if tuple(words[i : i + length]) in ngrams:
                matched_positions.update(range(i, i + length))
                item_ids.add("" if item_id is None else str(item_id))
    return (
        len(words),
        len(matched_positions),
        sorted(item_ids),
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


def assert_matches_brute_force(
    docs_df, items: list[tuple], ngram_size: int = 13, **options
) -> list:
    results = find_contamination(
        docs_df, create_benchmark_df(docs_df.sparkSession, items), ngram_size, **options
    ).collect()
    assert len(results) == docs_df.count()
    for row in results:
        actual = (row.n_words, row.n_hit, row.item_ids, row.contaminated)
        assert actual == brute_force_contamination(row.text, items, ngram_size)
    return results


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 150])
def test_matches_brute_force_with_single_or_multiple_broadcasts(
    spark, max_broadcast_bytes
):
    rng = random.Random(0)

    def generate_text(n_words: int) -> str:
        words = rng.choices(["a", "A", "b", "é", "É", "7", "c9"], k=n_words)
        return "".join(word + rng.choice([" ", ", ", "_", "\n"]) for word in words)[:-1]

    items = [
        (n_words, generate_text(n_words)) for n_words in (0, 2, 3, 4, 9, 10, 25, 100)
    ]
    docs_df = create_documents_df(
        spark, [(doc_id, generate_text(doc_id % 90)) for doc_id in range(300)]
    )
    results = assert_matches_brute_force(
        docs_df, items, 4, max_broadcast_bytes=max_broadcast_bytes
    )
    assert {row.contaminated for row in results} == {True, False}


def test_hash_collision_does_not_cause_false_match(spark):
    docs_df = create_documents_df(
        spark, [(1, "beginningAtheending"), (2, "beginningBtheending")]
    )
    results = assert_matches_brute_force(docs_df, [(5, "beginningatheending")])
    assert [row.n_hit for row in results] == [1, 0]


def test_contamination_threshold_is_five_percent_of_words(spark):
    docs_df = create_documents_df(
        spark,
        [
            (n_clean_words, f"{prose(2, n_clean_words)} {BENCHMARK_TEXT}")
            for n_clean_words in (380, 381)
        ],
    )
    clean_df = drop_contaminated(
        docs_df, create_benchmark_df(spark, [(1, BENCHMARK_TEXT)])
    )
    assert collect_sorted_rows(clean_df.select("doc_id")) == [(381,)]


def test_removes_benchmark_spans_and_preserves_other_text(spark):
    rows = [
        (1, f"Ça va? {BENCHMARK_TEXT.title()}! Ñu… [{BENCHMARK_TEXT}]"),
        (2, BENCHMARK_TEXT),
        (3, "Clean é"),
        (4, None),
    ]
    benchmark_df = create_benchmark_df(
        spark, [(1, BENCHMARK_TEXT), (2, BENCHMARK_TEXT.title())]
    )
    clean_df = remove_benchmark_spans(
        create_documents_df(spark, rows), benchmark_df
    ).select("doc_id", "text")
    assert collect_sorted_rows(clean_df) == [
        (1, "Ça va? ! Ñu… []"),
        (2, ""),
        (3, "Clean é"),
        (4, None),
    ]


def test_handles_edge_case_documents_and_benchmark_items(spark):
    items = [(None, "repeated ROW"), (1, None), (2, "?!"), (3, LONG_TEXT[-300:])]
    items += [(3, "shared id")] * 2
    docs_df = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    assert_matches_brute_force(docs_df, items)
    clean_df = drop_contaminated(docs_df, create_benchmark_df(spark, items))
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df) == collect_sorted_rows(
        docs_df.filter("text is null or text not rlike 'repeated|shared'")
    )


def test_handles_empty_inputs(spark):
    assert_matches_brute_force(create_documents_df(spark, []), [(1, BENCHMARK_TEXT)])
    assert_matches_brute_force(
        create_documents_df(spark, [(1, BENCHMARK_TEXT), (2, "")]), []
    )


def test_corpus_is_scanned_once_without_shuffle(spark):
    plan = get_physical_plan(
        drop_contaminated(
            create_documents_df(spark, [(1, "a")]), create_benchmark_df(spark, [])
        )
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
