"""Deduplicate repeated runs of lines across a corpus using winnowing.

A window is a group of consecutive lines long enough to count as a run, and its fingerprint is its
minimum line hash. All copies of a run have the same windows and therefore the same fingerprints,
so joining on fingerprints alone cannot miss a duplicate.

Positions that share a fingerprint are expanded left and right to their full windows. Matching
windows are grouped, and all but the first occurrence are removed; overlapping windows together
cover the whole run. There are no pairwise comparisons, so a line shared by a third of all
documents costs no more than any other. The implementation uses only Spark SQL expressions.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    get,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from holdfast.functions.arrays import all_of, total
from holdfast.llm.documents import (
    row_key,
    unique_column_name,
    with_struct_fields,
    join_document_results,
)
from holdfast.llm.repeats import find_duplicate_windows, find_shared_fingerprints
from holdfast.llm.word_runs import remove_repeated_words
from holdfast.scratch import materialize

_WHITESPACE = " \t\r\v\f"


def remove_repeated_text(
    docs: DataFrame,
    min_lines: int = 3,
    min_words: int = 50,
    count_columns: tuple[str, str] = ("n_lines_removed", "n_words_removed"),
) -> DataFrame:
    """Remove duplicate runs of whole lines, then duplicate word runs within the remaining lines.

    `count_columns` names the output columns for the number of lines removed by the first step and
    words removed by the second. All rows are returned. See `remove_repeated_runs` and
    `remove_repeated_words` for how nulls, ties and duplicate rows are handled.
    """
    line_count_column, word_count_column = count_columns
    line_deduped_df = materialize(
        remove_repeated_runs(docs, min_lines, min_words, line_count_column)
    )
    return remove_repeated_words(line_deduped_df, min_words, word_count_column)


def remove_repeated_runs(
    docs: DataFrame,
    min_lines: int = 3,
    min_words: int = 50,
    count_column: str = "n_lines_removed",
) -> DataFrame:
    """Remove duplicate runs of `min_lines` lines, or of fewer lines with at least `min_words` words.

    The first occurrence is kept, ordered by `doc_id` (nulls last) and then line number, so
    duplicates within a document are also removed. Lines are trimmed and compared by 96 bits of
    hashes. Blank lines are ignored for matching and removed only inside a removed run. Ties on id
    are broken by text hash; duplicate rows count as one document and all get the same result.

    Returns:
        All rows of `docs`, with the deduplicated `text` and the number of removed lines in
        `count_column`. Text may become empty, null text stays null, and empty input gives no rows.
    """
    candidates_df = find_shared_fingerprints(
        materialize(_fingerprint_positions(docs, min_lines, min_words))
    )
    context = [col("context")[i] for i in range(2 * _window_radius(min_lines) + 1)]
    windows = [
        when(*window) for window in _windows_around(context, min_lines, min_words)
    ]
    exploded_windows = inline(array(*windows))
    matches_df = materialize(
        candidates_df.select("key", exploded_windows).filter(col("content").isNotNull())
    )

    duplicate_lines_df = (
        find_duplicate_windows(matches_df, "first_line")
        .select("key", explode(sequence("first_line", "last_line")).alias("line"))
        .groupBy("key")
        .agg(collect_set("line").alias("verdict"))
    )
    temp_column = unique_column_name(docs, "deleted")
    removed_lines = col(temp_column)
    result = struct(
        when(removed_lines.isNull(), col("text"))
        .otherwise(_remove_lines(removed_lines))
        .alias("text"),
        coalesce(array_size(removed_lines), lit(0)).alias(count_column),
    )
    return with_struct_fields(
        join_document_results(docs, duplicate_lines_df, temp_column), result
    ).drop(temp_column)


def _fingerprint_positions(
    docs: DataFrame, min_lines: int, min_words: int
) -> DataFrame:
    """Return each line with the minimum hash of some window, plus its surrounding context lines."""

    def trim_line(line: Column, line_number: Column) -> Column:
        return struct(
            line_number.alias("number"), btrim(line, lit(_WHITESPACE)).alias("text")
        )

    def hash_line(line: Column) -> Column:
        return struct(
            line["number"].alias("number"),
            xxhash64(line["text"]).alias("hash"),
            F.hash(line["text"]).alias("check"),
            size(split(line["text"], r"\s+", min_words)).alias("n_words"),
        )

    radius = _window_radius(min_lines)
    context = [
        get("lines", col("at") + offset) for offset in range(-radius, radius + 1)
    ]
    minimum_conditions = [
        is_minimum for is_minimum, _ in _windows_around(context, min_lines, min_words)
    ]
    non_blank_lines = F.filter(
        transform(split("text", "\n"), trim_line), lambda line: line["text"] != ""
    )
    hashed_doc = struct(
        row_key().alias("key"), transform(non_blank_lines, hash_line).alias("lines")
    )
    return (
        docs.select(inline(array(hashed_doc)))
        .select("*", posexplode("lines.hash").alias("at", "fingerprint"))
        .filter(reduce(operator.or_, minimum_conditions))
        .select("key", array(*context).alias("context"), "fingerprint")
    )


def _windows_around(
    context: list[Column], min_lines: int, min_words: int
) -> list[tuple[Column, Column]]:
    """Return an (is_minimum, match struct) pair for each window containing the center line.

    `is_minimum` is true if the window is long enough and the center line has its minimum hash.
    Ties go to the rightmost line.
    """
    center = _window_radius(min_lines)
    fingerprint = context[center]["hash"]

    def build_window(first: int, last: int) -> tuple[Column, Column]:
        lines = [context[i] for i in range(first, last + 1)]
        conditions = [context[i]["hash"] >= fingerprint for i in range(first, center)]
        conditions += [
            context[i]["hash"] > fingerprint for i in range(center + 1, last + 1)
        ]
        if len(lines) < min_lines:
            conditions.append(total(line["n_words"] for line in lines) >= min_words)
        digest = xxhash64(
            *[line[field] for line in lines for field in ("hash", "check")]
        )
        match = struct(
            concat_ws(":", F.hex(fingerprint), F.hex(digest)).alias("content"),
            lines[0]["number"].alias("first_line"),
            lines[-1]["number"].alias("last_line"),
        )
        return all_of(conditions), match

    starts = range(center + 1)
    return [
        build_window(first, last)
        for first in starts
        for last in range(center, first + center + 1)
    ]


def _window_radius(min_lines: int) -> int:
    """Return how far a window extends beyond one line. Windows must overlap to cover blank lines."""
    return max(min_lines - 1, 1)


def _remove_lines(line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    return transform(array(split("text", "\n")), join_remaining_lines)[0]
