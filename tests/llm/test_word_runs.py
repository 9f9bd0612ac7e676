"""Tests for winnowing-based deduplication within lines, against a brute-force n-gram reference."""

import random
import re

import pytest

from holdfast.llm.line_dedup import remove_repeated_text
from holdfast.llm.word_runs import remove_repeated_words
from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    prose,
    with_conflicting_columns,
)


def brute_force_word_dedup(texts: list[str], min_words: int) -> list[tuple[str, int]]:
    """Remove previously seen word n-grams and return each text with its removed word count."""
    seen, results = set(), []
    for text in texts:
        words, removed_indices = list(re.finditer(r"\S+", text, re.ASCII)), set()
        for offset in range(len(words) - min_words + 1):
            ngram = tuple(word[0] for word in words[offset : offset + min_words])
            if ngram in seen:
                removed_indices.update(range(offset, offset + min_words))
            seen.add(ngram)
        for i in sorted(removed_indices, reverse=True):
            start = words[i - 1].end() if i - 1 in removed_indices else words[i].start()
            text = text[:start] + text[words[i].end() :]
        results.append((text, len(removed_indices)))
    return results


def run_word_dedup(spark, texts: list[str], **options) -> list[tuple[str, int]]:
    docs_df = create_documents_df(spark, reversed(list(enumerate(texts))))
    return [
        row[1:]
        for row in collect_sorted_rows(remove_repeated_words(docs_df, **options))
    ]


@pytest.mark.parametrize("min_words", [1, 7, 50])
def test_matches_brute_force_on_random_documents(spark, min_words):
    rng = random.Random(min_words)
    source_words = prose(0, 1500).split() + ["la"] * 80

    def sample_excerpt() -> str:
        words = source_words[rng.randrange(len(source_words)) :][
            : rng.randrange(3 * min_words)
        ]
        return "".join(word + rng.choice([" ", " ", "\n", "\t\r\n "]) for word in words)

    texts = [
        " " * (doc_id % 2) + sample_excerpt() + sample_excerpt() + "end" * (doc_id % 3)
        for doc_id in range(150)
    ]
    expected = brute_force_word_dedup(texts, min_words)
    assert run_word_dedup(spark, texts, min_words=min_words) == expected
    assert 10 < sum(n_removed > 0 for _, n_removed in expected) < len(texts)


def test_removes_inline_duplicates_of_50_words_but_not_49(spark):
    long_passage = prose(1, 50)
    short_passage = prose(2, 49)
    texts = [
        f"A {long_passage} B {short_passage} C\nx\ny\nz",
        f"D {long_passage} E {short_passage} F\nx\ny\nz",
    ]
    assert collect_sorted_rows(
        remove_repeated_text(create_documents_df(spark, enumerate(texts)))
    ) == [
        (0, texts[0], 0, 0),
        (1, f"D  E {short_passage} F", 3, 50),
    ]


def test_keeps_one_copy_of_heavily_duplicated_passage(spark, no_automatic_broadcast):
    texts = [
        f"<{doc_id} {prose(1 if doc_id % 3 == 1 else doc_id + 2, 60)} {doc_id}>"
        for doc_id in range(900)
    ]
    assert run_word_dedup(spark, texts) == brute_force_word_dedup(texts, 50)


def test_preserves_edge_case_rows_and_empties_long_single_line_duplicate(
    spark, set_option
):
    set_option("spark.sql.codegen.hugeMethodLimit", 8000)
    edge_case_df = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_ROWS + [(1, prose(1, 80))] * 2)
    )
    duplicate_df = with_conflicting_columns(
        create_documents_df(spark, [(None, LONG_TEXT.replace("\n", " "))])
    )
    result_df = remove_repeated_words(
        edge_case_df.union(duplicate_df), count_column="n"
    )
    assert result_df.columns == [*edge_case_df.columns, "n"]
    assert collect_sorted_rows(
        result_df.filter("n = 0").drop("n")
    ) == collect_sorted_rows(edge_case_df)
    assert collect_sorted_rows(
        result_df.filter("n > 0").select("doc_id", "text", "n")
    ) == [(None, "", 48_000)]
    assert "Python" not in get_physical_plan(result_df)


def test_handles_empty_input(spark):
    assert run_word_dedup(spark, []) == []
