"""Detect duplicate customer keys within a file and duplicate deliveries of entire files."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    isnull,
    lag,
    when,
    xxhash64,
)

from holdfast.functions.arrays import names_where
from holdfast.operators.skew import broadcast_if_small, find_hot_keys, null_safe_isin
from holdfast.operators.texts import (
    PACKED_COLUMN,
    pack_string_columns,
    parse_packed_values,
    unpack_string_columns,
)
from holdfast.schema import ATTRIBUTES, CUSTOMER_COLUMNS, KEY, ROW_ID
from holdfast.scratch import materialize


def find_key_conflicts(drops_df: DataFrame) -> DataFrame:
    """Report what deduplication discards: duplicate keys per drop and their conflicting columns.

    Each record is shuffled once, with its attributes packed into one string. Most keys are
    processed with a window. Hot keys bypass the window to avoid skewing a single task.
    """
    is_hot_key = null_safe_isin(col(KEY), find_hot_keys(drops_df, KEY))
    packed_df = pack_string_columns(
        drops_df.select(KEY, "drop_ts", ROW_ID, *ATTRIBUTES), ATTRIBUTES
    )
    non_hot_conflicts_df = _find_non_hot_key_conflicts(packed_df.filter(~is_hot_key))
    return non_hot_conflicts_df.unionByName(
        _find_hot_key_conflicts(packed_df.filter(is_hot_key))
    )


def find_duplicate_drops(
    drops_df: DataFrame, row_hash: Column | None = None
) -> DataFrame:
    """Match each drop to the earliest prior drop with identical rows, ignoring row order.

    A checksum (the sum of row hashes) groups candidate duplicates without shuffling their rows.
    Only candidates are compared in full, each against the earliest drop in its group. On a hash
    collision, the mismatched drops are regrouped and compared with each other.
    """
    if row_hash is None:
        # Spark's hash skips nulls, so add null flags to distinguish which column holds a value.
        row_hash = xxhash64(*CUSTOMER_COLUMNS, *map(isnull, CUSTOMER_COLUMNS))
    checksums_df = materialize(
        drops_df.groupBy("drop_ts").agg(
            count("*").alias("n_rows"),
            F.sum(row_hash.cast("decimal(28,0)")).alias("checksum"),
        )
    )
    checksum_window = Window.partitionBy("n_rows", "checksum")
    duplicates_df = checksums_df.select(
        "drop_ts", col("drop_ts").alias("earliest")
    ).limit(0)
    pending_df = checksums_df
    while not pending_df.isEmpty():
        candidates_df = pending_df.withColumns(
            {
                "earliest": F.min("drop_ts").over(checksum_window),
                "size": count("*").over(checksum_window),
            }
        ).filter(col("size") > 1)
        compared_df = materialize(
            _compare_candidate_drops(
                drops_df, candidates_df.select("drop_ts", "earliest")
            )
        )
        duplicates_df = duplicates_df.unionByName(
            compared_df.filter("is_same").select("drop_ts", "earliest")
        )
        pending_df = checksums_df.join(
            compared_df.filter("NOT is_same"), "drop_ts", "left_semi"
        )
    return checksums_df.join(duplicates_df, "drop_ts", "left").select(
        "drop_ts", "n_rows", col("earliest").alias("same_as_drop_ts")
    )


def _find_non_hot_key_conflicts(packed_df: DataFrame) -> DataFrame:
    """Sort each key's records so exact duplicates are adjacent, then compare consecutive records.

    Most keys are unique and are filtered out early. Only records that differ are unpacked.
    """
    ordered_window = Window.partitionBy(KEY, "drop_ts").orderBy(PACKED_COLUMN)
    key_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    current = col(PACKED_COLUMN)
    previous = col("before")
    is_new_version = current != previous
    column_conflicts = {
        name: bool_or(~col("old")[i].eqNullSafe(col("new")[i])).over(key_window)
        for i, name in enumerate(ATTRIBUTES)
    }
    duplicates_df = packed_df.withColumns(
        {
            "n_rows": count("*").over(key_window),
            "before": lag(current).over(ordered_window),
        }
    ).filter(col("n_rows") > 1)
    return (
        duplicates_df.withColumn("is_first", previous.isNull())
        .withColumn("old", when(is_new_version, parse_packed_values(previous)))
        .withColumn("new", when(is_new_version, parse_packed_values(current)))
        .withColumns(
            {
                "n_versions": 1 + count_if(is_new_version).over(key_window),
                "kept_row_id": F.min(ROW_ID).over(key_window),
                "differing_columns": names_where(column_conflicts),
            }
        )
        .filter("is_first")
        .select(
            "drop_ts", KEY, "n_rows", "n_versions", "kept_row_id", "differing_columns"
        )
    )


def _find_hot_key_conflicts(packed_df: DataFrame) -> DataFrame:
    """Find conflicts for hot keys, pre-aggregating by full record to spread each key across tasks.

    A column conflicts if its min and max differ, or if it is null in only some versions.
    """

    def has_conflict(name: str) -> Column:
        is_partially_null = count(name).between(1, count("*") - 1)
        return (F.min(name) != F.max(name)) | is_partially_null

    versions_df = packed_df.groupBy(KEY, "drop_ts", PACKED_COLUMN).agg(
        count("*").alias("n_copies"), F.min(ROW_ID).alias(ROW_ID)
    )
    return (
        unpack_string_columns(versions_df, ATTRIBUTES)
        .groupBy(KEY, "drop_ts")
        .agg(
            F.sum("n_copies").alias("n_rows"),
            count("*").alias("n_versions"),
            F.min(ROW_ID).alias("kept_row_id"),
            names_where({name: has_conflict(name) for name in ATTRIBUTES}).alias(
                "differing_columns"
            ),
        )
        .filter(col("n_rows") > 1)
    )


def _compare_candidate_drops(
    drops_df: DataFrame, candidates_df: DataFrame
) -> DataFrame:
    """Check whether each row of a later drop occurs equally often in its group's earliest drop.

    Assumes both drops have the same row count.
    """
    is_earliest = col("drop_ts") == col("earliest")
    record_window = Window.partitionBy(*CUSTOMER_COLUMNS, "earliest")
    return (
        drops_df.join(broadcast_if_small(candidates_df), "drop_ts")
        .groupBy(*CUSTOMER_COLUMNS, "earliest", "drop_ts")
        .count()
        .withColumn(
            "in_earliest", F.max(when(is_earliest, col("count"))).over(record_window)
        )
        .filter(~is_earliest)
        .groupBy("drop_ts", "earliest")
        .agg(bool_and(col("count").eqNullSafe(col("in_earliest"))).alias("is_same"))
    )
