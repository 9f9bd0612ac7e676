"""Tests that duplicate window detection is consistent for hot and rare content keys."""

from holdfast.llm.repeats import find_duplicate_windows
from tests.comparison import collect_sorted_rows


def test_flags_only_later_occurrences_with_matching_check_column(spark):
    content_expr = "if(id % 3 = 0, -1, id div 6) as content"
    windows_df = spark.range(900).selectExpr(
        "id as key", "0 as at", content_expr, "id % 2 as check"
    )
    duplicate_keys_df = (
        find_duplicate_windows(windows_df.union(windows_df), "at", "check")
        .select("key")
        .distinct()
    )
    expected = [
        key for key in range(900) if key % 6 in (4, 5) or (key % 3 == 0 and key > 3)
    ]
    assert [key for key, in collect_sorted_rows(duplicate_keys_df)] == expected
