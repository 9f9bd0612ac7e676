"""Example-based and property-based tests for column expressions."""

import csv
import io
import math
from bisect import bisect_left, bisect_right

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from holdfast.functions.arrays import count_below
from holdfast.functions.csv_text import split_fields
from holdfast.functions.numbers import (
    floor_as_double,
    min_max_scale,
    parse_integer,
    parse_number,
)
from holdfast.models.base import threshold_label
from holdfast.schema import DOUBLE, STRING, struct
from holdfast.session import create_local_df


def apply_column_function(spark, function, values, data_type=STRING) -> list:
    df = create_local_df(spark, [(value,) for value in values], struct(value=data_type))
    return [row[0] for row in df.select(function(col("value"))).collect()]


def test_parse_number_accepts_decimal_strings(spark):
    cases = {"29.85": 29.85, " -1e3\t": -1000.0, "+.5": 0.5, "5.": 5.0, "1e308": 1e308}
    assert apply_column_function(spark, parse_number, cases) == list(cases.values())


def test_parse_number_returns_null_for_invalid_input(spark):
    invalid_values = [
        None,
        "",
        " ",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        "1,5",
        "1 5",
        "１２",
        "\x011",
    ]
    assert apply_column_function(spark, parse_number, invalid_values) == [None] * len(
        invalid_values
    )


def test_parse_integer_truncates_toward_zero_within_int32_range(spark):
    cases = {
        "12.7": 12,
        "-0.9": 0,
        "2147483647.9": 2**31 - 1,
        "2147483648": None,
        "abc": None,
    }
    assert apply_column_function(spark, parse_integer, cases) == list(cases.values())


@pytest.mark.parametrize(
    ("low", "high", "expected"),
    [(0, 10, [0.7, 1.5, None]), (7, 7, [7, 15, None]), (None, None, [7, 15, None])],
)
def test_min_max_scale_does_not_clip_and_is_noop_without_range(
    spark, low, high, expected
):
    values = [7.0, 15.0, None]
    assert (
        apply_column_function(
            spark, lambda x: min_max_scale(x, low, high), values, DOUBLE
        )
        == expected
    )


def test_floor_as_double_preserves_large_values(spark):
    assert apply_column_function(
        spark, floor_as_double, [-0.5, 1e30, 2e30], DOUBLE
    ) == [-1.0, 1e30, 2e30]


def test_threshold_label_is_positive_only_above_threshold(spark):
    probabilities = [0.25, 0.5, 0.500001, None, math.nan]
    assert apply_column_function(spark, threshold_label, probabilities, DOUBLE) == [
        0,
        0,
        1,
        0,
        0,
    ]


def test_split_fields_returns_null_for_malformed_quotes(spark):
    assert (
        apply_column_function(spark, split_fields, ['a,"b', 'a"b', '"a"b', ' "a"'])
        == [None] * 4
    )


def test_split_fields_handles_very_long_fields(spark):
    field = 'say "hi", ' * 50_000
    line = '"' + field.replace('"', '""') + '",x'
    assert apply_column_function(spark, split_fields, [line]) == [[field, "x"]]


@settings(max_examples=10, deadline=None)
@given(
    st.lists(
        st.lists(st.text('a", \\é', max_size=6), min_size=1, max_size=5), min_size=20
    )
)
def test_split_fields_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert (
        apply_column_function(spark, split_fields, buffer.getvalue().splitlines())
        == records
    )


@pytest.mark.parametrize("size", [0, 1, 2, 7, 8, 9])
@pytest.mark.parametrize(
    ("inclusive", "bisect"), [(False, bisect_left), (True, bisect_right)]
)
def test_count_below_matches_bisect(spark, size, inclusive, bisect):
    boundaries = [float(i) for i in range(size)]
    values = [i / 2 for i in range(-1, 20)]
    actual = apply_column_function(
        spark, lambda x: count_below(x, boundaries, inclusive), values, DOUBLE
    )
    assert actual == [bisect(boundaries, value) for value in values]
