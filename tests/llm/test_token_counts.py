"""Tests that incremental count tree updates match a full re-encoding of the edited text."""

import random

import pytest
from pyspark.sql.functions import col, when

from holdfast.llm.encoding import SharedTokenizer, tokenizer_file
from holdfast.llm.queries import BYTE_VOCABULARY
from holdfast.llm.token_counts import CountTree, TokenCounter
from holdfast.scratch import materialize
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, prose, with_conflicting_columns

SCHEMA = "doc_id long, text string, edits array<struct<start int, length int, replacement string>>"
REPLACEMENT_TEXTS = [
    "",
    " ",
    "\n\n",
    "'s",
    ".",
    "é",
    "x",
    "\u00a0",
    "  12",
    "<|endof",
    "text|>",
]
REPLACEMENT_TEXTS += [prose(0, 400)]


@pytest.fixture(scope="module")
def counter(spark) -> TokenCounter:
    return TokenCounter(SharedTokenizer(spark, tokenizer_file(BYTE_VOCABULARY)))


def apply_text_edits(text: str | None, edits: list | None) -> str:
    text = text or ""
    for start, length, replacement in filter(None, edits or []):
        start = max(start or 0, 0)
        text = text[:start] + (replacement or "") + text[start + max(length or 0, 0) :]
    return text


def create_edits_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, SCHEMA).coalesce(2)


def test_counts_stay_exact_after_random_edits_to_materialized_trees(
    spark, counter, encode
):
    rng = random.Random(0)

    def generate_edit() -> tuple:
        return (
            rng.randrange(400),
            rng.choice([0, 0, 1, 2, 9, 300]),
            rng.choice(REPLACEMENT_TEXTS),
        )

    rows = [
        (
            doc_id,
            prose(doc_id, doc_id % 70),
            [generate_edit() for _ in range(doc_id % 9)],
        )
        for doc_id in range(600)
    ]
    edited_df = materialize(
        counter.edit(counter.count(create_edits_df(spark, rows)), col("edits"))
    )
    for row in counter.edit(edited_df, col("edits")).collect():
        _, text, edits = rows[row.doc_id]
        assert row.text == apply_text_edits(text, edits * 2)
        assert row.n_tokens == len(encode(row.text))
        tree = CountTree(row.count_tree)
        assert tree.chars[1] == len(row.text)
        internal_nodes = range(1, len(tree.tokens) // 2)
        assert all(
            tree.tokens[node] == sum(tree.tokens[2 * node : 2 * node + 2])
            for node in internal_nodes
        )


def test_edit_to_long_text_reencodes_only_surrounding_span(spark, counter, encode):
    docs_df = create_edits_df(spark, [(1, LONG_TEXT, [(100_000, 3, "new words")])])
    row = counter.edit(counter.count(docs_df), col("edits")).first()
    assert row.n_tokens == len(encode(row.text))
    assert 9 < row.n_chars_encoded < 200


def test_handles_edge_case_rows_and_edits(spark, counter, encode):
    edit_cases = [None, [], [None], [(None, None, None)]]
    edit_cases += [[(-5, -1, "a"), (10**9, 5, "z")], [(0, 10**9, "")]]
    rows = [(*row, edits) for row in EDGE_CASE_ROWS[:-1] for edits in edit_cases]
    counted_df = counter.count(with_conflicting_columns(create_edits_df(spark, rows)))
    assert [row.n_tokens for row in counted_df.collect()] == [
        len(encode(row[1])) for row in rows
    ]
    results = counter.edit(counted_df, col("edits")).collect()
    expected_texts = [apply_text_edits(text, edits) for _, text, edits in rows]
    assert [(row.text, row.n_tokens) for row in results] == [
        (text, len(encode(text))) for text in expected_texts
    ]
    assert {row["fields"] for row in results} == {"mine"}


def test_edit_counts_documents_without_existing_count_tree(spark, counter, encode):
    docs_df = create_edits_df(
        spark, [(doc_id, prose(doc_id, 30), [(9, 4, " x")]) for doc_id in range(6)]
    )
    tree_for_even_ids = when(col("doc_id") % 2 == 0, col("count_tree"))
    partially_counted_df = counter.count(docs_df).withColumn(
        "count_tree", tree_for_even_ids
    )
    actual = (
        counter.edit(partially_counted_df, col("edits"))
        .select("n_tokens_before", "n_tokens")
        .collect()
    )
    texts = [prose(doc_id, 30) for doc_id in range(6)]
    assert actual == [
        (len(encode(text)), len(encode(f"{text[:9]} x{text[13:]}"))) for text in texts
    ]


def test_handles_empty_input(spark, counter):
    assert (
        counter.edit(counter.count(create_edits_df(spark, [])), col("edits")).collect()
        == []
    )
