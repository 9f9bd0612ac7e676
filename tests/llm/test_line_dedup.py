"""Tests for winnowing-based line deduplication against a brute-force reference."""

import random

import pytest

from holdfast.llm.line_dedup import remove_repeated_runs
from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    prose,
    with_conflicting_columns,
)


def brute_force_line_dedup(
    texts: list[str], min_lines: int, min_words: int
) -> list[str]:
    """Remove duplicate line runs that reach `min_lines` or `min_words`, keeping the first occurrence."""
    seen, results = set(), []
    for text in texts:
        lines = text.split("\n")
        nonblank_indices, removed_indices = [
            i for i, line in enumerate(lines) if line.strip()
        ], set()
        for first in range(len(nonblank_indices)):
            for last in range(first, len(nonblank_indices)):
                run = tuple(
                    lines[i].strip() for i in nonblank_indices[first : last + 1]
                )
                meets_threshold = (
                    len(run) >= min_lines or len(" ".join(run).split()) >= min_words
                )
                if meets_threshold and run in seen:
                    removed_indices.update(
                        range(nonblank_indices[first], nonblank_indices[last] + 1)
                    )
                seen.add(run)
        results.append(
            "\n".join(line for i, line in enumerate(lines) if i not in removed_indices)
        )
    return results


def run_line_dedup(spark, texts: list[str], **options) -> list[str]:
    docs_df = create_documents_df(spark, reversed(list(enumerate(texts))))
    return [
        row[1] for row in collect_sorted_rows(remove_repeated_runs(docs_df, **options))
    ]


@pytest.mark.parametrize(("min_lines", "min_words"), [(3, 8), (4, 100), (1, 50)])
def test_matches_brute_force_on_random_documents(spark, min_lines, min_words):
    rng = random.Random(min_lines)
    lines = [
        "",
        " ",
        "a",
        " a\r",
        "b",
        "c d",
        "e f g",
        prose(1, 5),
        prose(2, 7),
        prose(3, 8),
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(16))) for _ in range(150)]
    actual = run_line_dedup(spark, texts, min_lines=min_lines, min_words=min_words)
    assert actual == brute_force_line_dedup(texts, min_lines, min_words) != texts


def test_removes_single_duplicate_line_at_fifty_word_threshold(spark):
    long_line, short_line = prose(1, 50), prose(2, 49)
    texts = [
        f"{long_line}\none\n{short_line}",
        f"two\n{long_line}\nthree\n{short_line}",
        f"{long_line}",
    ]
    assert run_line_dedup(spark, texts) == [texts[0], f"two\nthree\n{short_line}", ""]


def test_keeps_only_first_occurrence_of_frequent_run(spark, no_automatic_broadcast):
    texts = [
        f"own {doc_id}" + "\nmenu\nlogin\nlegal" * (doc_id % 3 == 1)
        for doc_id in range(900)
    ]
    expected = [
        text if doc_id == 1 else f"own {doc_id}" for doc_id, text in enumerate(texts)
    ]
    assert run_line_dedup(spark, texts) == expected


def test_preserves_edge_case_rows_and_empties_long_duplicate(spark, set_option):
    set_option("spark.sql.codegen.hugeMethodLimit", 8000)
    edge_case_df = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    duplicate_df = with_conflicting_columns(
        create_documents_df(spark, [(None, LONG_TEXT)])
    )
    result_df = remove_repeated_runs(edge_case_df.union(duplicate_df), count_column="n")
    assert result_df.columns == [*edge_case_df.columns, "n"]
    assert collect_sorted_rows(
        result_df.filter("n = 0").drop("n")
    ) == collect_sorted_rows(edge_case_df)
    assert collect_sorted_rows(
        result_df.filter("n > 0").select("doc_id", "text", "n")
    ) == [(None, "", 4_000)]
    assert "Python" not in get_physical_plan(result_df)


def test_handles_empty_input(spark):
    assert run_line_dedup(spark, []) == []
