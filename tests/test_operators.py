"""Test skew-resistant operators against equivalent standard window functions and joins."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    lag,
    lead,
    length,
    lit,
    percentile,
    rank,
    repeat,
)

from holdfast.operators.batches import sum_over_batches
from holdfast.operators.dedup import keep_first, keep_last
from holdfast.operators.flags import pack_flags, unpack_flags
from holdfast.operators.ordering import SLICE, SlicedOrder, exact_quantiles, with_rank
from holdfast.operators.skew import (
    broadcast_if_small,
    count_heavy_hitters,
    skew_join_lookup,
)
from holdfast.operators.texts import (
    PACKED_COLUMN,
    pack_string_columns,
    unpack_string_columns,
)
from holdfast.schema import DOUBLE, LONG, STRING, struct
from holdfast.session import create_local_df
from holdfast.sources.tables import read_table
from tests.comparison import assert_same_rows, get_physical_plan

N_ROWS = 3000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where a third of the rows share a key and a third share a score."""
    rng = random.Random(0)
    rows = [
        (
            rng.choice(
                ["hot", f"key-{rng.randrange(500)}", f"key-{rng.randrange(500)}"]
            ),
            position,
            rng.choice([0.5, rng.random(), 0.25 + rng.random() * 1e-9]),
        )
        for position in rng.sample(range(10 * N_ROWS), N_ROWS)
    ]
    return create_local_df(spark, rows, struct(key=STRING, place=LONG, score=DOUBLE))


@pytest.mark.parametrize("with_text", [False, True])
@pytest.mark.parametrize(("keep", "order"), [(keep_first, asc), (keep_last, desc)])
def test_dedup_keeps_one_full_row_per_key(skewed, with_text, keep, order):
    df = skewed.replace("hot", None)
    df = df.withColumn("a.b", col("place").cast("string" if with_text else "int"))
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(order("place")))
    expected = df.withColumn("n", row_number).filter("n = 1").drop("n")
    assert_same_rows(keep(df, ["key"], "place"), expected)


@pytest.mark.parametrize("hot_only", [False, True])
def test_sliced_windows_match_standard_windows(skewed, hot_only):
    if hot_only:
        order = SlicedOrder.for_hot_keys(skewed, "key", "place", col("place"))
    else:
        order = SlicedOrder.for_all_groups(skewed, ["key"], "place")
    lag_lead_df = order.with_neighbours(
        skewed, previous=col("score"), following=col("place")
    )
    result = order.with_running_sums(lag_lead_df, so_far=col("place"))
    window = Window.partitionBy("key").orderBy("place")
    expected = skewed.select(
        "*",
        lag("score").over(window).alias("previous"),
        lead("place").over(window).alias("following"),
        F.sum("place").over(window).alias("so_far"),
    )
    assert_same_rows(result.drop(SLICE), expected)
    assert (
        result.groupBy("key", SLICE).count().agg(F.max("count")).first()[0]
        < N_ROWS / 20
    )


@pytest.mark.parametrize("column", ["score", "key"])
def test_ranks_are_exact_with_many_ties(skewed, column):
    ranked_df, n_rows = with_rank(skewed, col(column), "place", "rank")
    expected = skewed.withColumn(
        "rank", rank().over(Window.orderBy(column)).cast("bigint")
    )
    assert_same_rows(ranked_df, expected)
    assert n_rows == N_ROWS


def test_quantiles_are_exact(skewed):
    quantiles = {"least": 0.0, "third": 1 / 3, "median": 0.5, "greatest": 1.0}
    expected = skewed.groupBy("key").agg(
        *[
            percentile("score", quantile).alias(name)
            for name, quantile in quantiles.items()
        ]
    )
    assert_same_rows(exact_quantiles(skewed, "key", "score", quantiles), expected)


def test_finds_all_heavy_hitters_with_exact_counts(skewed):
    df = skewed.replace("hot", None)
    counts = Counter(row.key for row in df.collect())
    expected = {key: n for key, n in counts.items() if n >= 0.003 * N_ROWS}
    assert count_heavy_hitters(df, "key", 0.003) == (expected, N_ROWS)


def test_skew_join_matches_inner_join(skewed):
    lookup_df = skewed.filter("key <> 'key-1'").groupBy("key").count()
    joined_df = skew_join_lookup(skewed, lookup_df, "key")
    assert_same_rows(joined_df, skewed.join(lookup_df, "key"))
    assert "Union" in get_physical_plan(joined_df)


@pytest.mark.parametrize(("max_bytes", "is_broadcast"), [(1 << 20, True), (100, False)])
def test_broadcasts_only_small_tables(
    skewed, no_automatic_broadcast, max_bytes, is_broadcast
):
    joined_df = skewed.join(
        broadcast_if_small(skewed.groupBy("key").count(), max_bytes), "key"
    )
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
    assert joined_df.count() == N_ROWS


@pytest.mark.parametrize("n_partitions", [1, 5])
def test_batch_sums_do_not_depend_on_partitioning(spark, n_partitions):
    df = spark.range(0, 4, 1, n_partitions).withColumn("one", lit(1))
    assert sum_over_batches(df, lambda x: x.T @ x, (2, 2)).tolist() == [[14, 6], [6, 4]]


@pytest.mark.parametrize("n_flags", [0, 3, 70])
def test_packed_flags_round_trip_arbitrary_values(spark, n_flags):
    columns = [f"flag.{i}" for i in range(n_flags)]
    rng = random.Random(0)
    value_sets = [[0.0], [1.0], [0.0, 1.0], [1.0, None], [0.0, 2.0], [1.0, -0.5]]
    rows = [
        (key, *rng.choices(values, k=n_flags))
        for key, values in enumerate(value_sets * 5)
    ]
    wide_df = create_local_df(
        spark, rows, struct(key=LONG, **dict.fromkeys(columns, DOUBLE))
    )
    assert sorted(unpack_flags(pack_flags(wide_df, columns), columns).collect()) == rows


def test_packed_strings_stay_distinct_and_round_trip_byte_for_byte(spark):
    strings = ["", " ", "null", '"', '","', "\\", "\n", "\0", "[", "📞", "�", "/w=="]
    # The last four values are synthetic invalid UTF-8 sequences.
    values = [
        None,
        *(text.encode() for text in strings),
        b"\xff",
        b"\xfe",
        b"\xc3",
        b"\xa9",
    ]
    columns = ["a.1", "b"]
    pairs = list(product(values, repeat=2))
    df = spark.createDataFrame(pairs, "a binary, b binary")
    packed_df = pack_string_columns(
        df.select(df.a.cast(STRING), df.b.cast(STRING)).toDF(*columns), columns
    )
    assert packed_df.columns == [PACKED_COLUMN]
    assert packed_df.dropna().distinct().count() == len(pairs)
    unpacked_df = unpack_string_columns(packed_df, columns)
    assert unpacked_df.columns == columns
    actual = unpacked_df.toDF("a", "b").selectExpr("binary(a)", "binary(b)").collect()
    assert Counter(map(tuple, actual)) == Counter(pairs)


def test_very_long_packed_string_round_trips(spark):
    df = spark.range(20_000_001, 20_000_002).select(
        repeat(lit("x"), "id").alias("text")
    )
    unpacked_df = unpack_string_columns(pack_string_columns(df, ["text"]), ["text"])
    assert unpacked_df.select(length("text")).first()[0] == 20_000_001
