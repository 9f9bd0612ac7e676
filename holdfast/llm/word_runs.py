"""Word-level pass of line deduplication, for duplicate runs that start or end mid-line.

A passage inserted mid-line changes that line's hash, so the same winnowing is applied to the words
remaining after the line-level pass. A window's anchor is the minimum of its leading words, and its
fingerprint is a hash of the words starting at the anchor. Identical windows have the same anchor,
so no duplicate is missed. Only anchors with a repeated fingerprint are expanded, in both
directions, to the surrounding windows. Implemented entirely with Spark SQL expressions.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_min,
    array_position,
    array_prepend,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    flatten,
    get,
    inline,
    lit,
    regexp_extract,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from holdfast.functions.arrays import all_of
from holdfast.llm.documents import (
    row_key,
    unique_column_name,
    with_struct_fields,
    join_document_results,
)
from holdfast.llm.repeats import find_duplicate_windows, find_shared_fingerprints
from holdfast.scratch import materialize

# Comparing with a few neighbours rules out most words without computing the window minimum.
_QUICK_COMPARISONS = 8
_WORD_END_PATTERN = r"(?<=\S)(?=\s)"


def remove_repeated_words(
    docs: DataFrame, min_words: int = 50, count_column: str = "n_words_removed"
) -> DataFrame:
    """Remove every run of at least `min_words` words that occurred earlier, ignoring line breaks.

    Words are split on ASCII whitespace and compared by hash; whitespace around a removed run is
    preserved. Occurrences are ordered by `doc_id` (nulls last), then by word position. Rows with
    the same id are ordered by text hash; duplicate rows count as one document and share its result.
    `docs` is scanned three times, so it should be materialized.

    Returns:
        Every row of `docs`, with its deduplicated `text` and the number of removed words in
        `count_column`. Text may become blank; null text stays null. Empty input returns no rows.
    """
    windows = materialize(_candidate_windows(docs.select("doc_id", "text"), min_words))
    duplicate_runs = (
        find_duplicate_windows(windows, "first_word", "check")
        .groupBy("key")
        .agg(sort_array(collect_set("first_word")).alias("firsts"))
        .select("key", _merge_runs(col("firsts"), min_words).alias("verdict"))
    )
    runs_column = unique_column_name(docs, "deleted")
    runs = col(runs_column)
    lengths = zip_with(runs["firsts"], runs["ends"], lambda start, end: end - start)
    n_removed = aggregate(lengths, lit(0), lambda total, length: total + length)
    result = struct(
        when(runs.isNull(), col("text")).otherwise(_remove_runs(runs)).alias("text"),
        coalesce(n_removed, lit(0)).alias(count_column),
    )
    return with_struct_fields(
        join_document_results(docs, duplicate_runs, runs_column), result
    ).drop(runs_column)


def _candidate_windows(docs: DataFrame, min_words: int) -> DataFrame:
    """Return the `key`, `first_word` and two hashes of each window around a repeated anchor."""
    n_candidates = max(1, 2 * min_words // 3)
    candidate_ranges = (
        find_shared_fingerprints(
            materialize(_select_anchors(docs, min_words, n_candidates))
        )
        .groupBy("key")
        .agg(sort_array(collect_set("first_word")).alias("firsts"))
        .select("key", _merge_runs(col("firsts"), n_candidates).alias("verdict"))
    )
    starts = zip_with(
        "near.firsts", "near.ends", lambda start, end: sequence(start, end - 1)
    )
    candidate_docs = (
        join_document_results(docs, candidate_ranges, "near")
        .filter(col("near").isNotNull())
        .select("doc_id", "text", flatten(starts).alias("firsts"))
    )
    in_bounds = col("first_word") + min_words <= size("words")
    windows = _explode_windows(candidate_docs, col("firsts")).filter(in_bounds)
    return windows.select(
        "key",
        "first_word",
        xxhash64(_slice_words(0, min_words)).alias("content"),
        F.hash(_word_at(0), _word_at(min_words // 2), _word_at(min_words - 1)).alias(
            "check"
        ),
    )


def _select_anchors(docs: DataFrame, min_words: int, n_candidates: int) -> DataFrame:
    """Return each anchor's `fingerprint` and the first of up to `n_candidates` windows using it."""
    # The anchor changes when the minimum word leaves or enters the sliding candidate range.
    outgoing = _word_at(-1)
    incoming = _word_at(n_candidates - 1)
    overlap = _slice_words(0, n_candidates - 1)
    comparison_words = [
        _word_at(offset) for offset in range(n_candidates - 1)[:_QUICK_COMPARISONS]
    ]
    comparison_words += [array_min(overlap)] if comparison_words else []
    outgoing_is_min = all_of(outgoing <= word for word in comparison_words)
    incoming_is_min = all_of(incoming < word for word in comparison_words)
    candidates = _slice_words(0, n_candidates)
    offset = array_position(candidates, array_min(candidates)).cast("int") - 1
    last_start = size("words") - min_words
    return (
        _explode_windows(docs, when(last_start >= 0, sequence(lit(0), last_start)))
        .filter((col("first_word") == 0) | outgoing_is_min | incoming_is_min)
        .withColumn("step", offset)
        .select(
            "key",
            "first_word",
            xxhash64(_slice_words(col("step"), min_words - n_candidates + 1)).alias(
                "fingerprint"
            ),
        )
    )


def _explode_windows(docs: DataFrame, starts: Column) -> DataFrame:
    """Explode `starts` into one row per `first_word`, with the document's `key` and `words`.

    Spark's generated code shares `words` across these rows. Callers must drop that column before
    any lambda or shuffle, which would copy it for every row.
    """
    words = array_remove(split("text", r"\s"), "").alias("words")
    tokenized_df = docs.select(
        "*", inline(array(struct(row_key().alias("key"), words)))
    )
    return tokenized_df.select("key", "words", explode(starts).alias("first_word"))


def _word_at(offset: int) -> Column:
    return get("words", col("first_word") + offset)


def _slice_words(offset: Column | int, length: int) -> Column:
    return F.slice("words", col("first_word") + (offset + 1), length)


def _merge_runs(starts: Column, length: int) -> Column:
    """Merge overlapping or adjacent windows at sorted `starts` into run `firsts` and `ends`."""

    def make_gap_predicate(offset: int) -> Callable[[Column, Column], Column]:
        def has_gap(start: Column, index: Column) -> Column:
            return coalesce(
                F.abs(get(starts, index + offset) - start) > length, lit(True)
            )

        return has_gap

    ends = transform(
        F.filter(starts, make_gap_predicate(1)), lambda start: start + length
    )
    return struct(
        F.filter(starts, make_gap_predicate(-1)).alias("firsts"), ends.alias("ends")
    )


def _remove_runs(runs: Column) -> Column:
    def rebuild_text(spaced_words: Column) -> Column:
        def extract_segment(start: Column, end: Column) -> Column:
            whitespace = regexp_extract(get(spaced_words, end), r"^\s*", 0)
            return concat_ws(
                "", F.slice(spaced_words, start + 1, end - start), whitespace
            )

        ends = array_append(runs["firsts"], size(spaced_words))
        return array_join(
            zip_with(array_prepend(runs["ends"], 0), ends, extract_segment), ""
        )

    return transform(array(split("text", _WORD_END_PATTERN)), rebuild_text)[0]
