"""Skew-tolerant detection of duplicate fingerprints and text windows in a corpus."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct

from holdfast.operators.skew import broadcast_if_small, find_hot_keys


def find_shared_fingerprints(positions_df: DataFrame) -> DataFrame:
    """Return the rows of a materialized DataFrame whose `fingerprint` occurs more than once."""
    shared_fingerprints_df = (
        positions_df.groupBy("fingerprint").count().filter("count > 1").drop("count")
    )
    return positions_df.join(
        broadcast_if_small(shared_fingerprints_df), "fingerprint", "left_semi"
    )


def find_duplicate_windows(
    windows_df: DataFrame, position_column: str, *check_columns: str
) -> DataFrame:
    """Return rows whose `content` also occurs earlier, ordered by `key` and `position_column`.

    `windows_df` should be materialized. Most rows are ranked in a single shuffle. The bounded set
    of hot keys would overload a task there, so their rows are instead compared with their first
    occurrence through a broadcast join. Duplicates must also match on `check_columns`.
    """
    dedup_keys = ["content", *check_columns]
    is_hot = col("content").isin(find_hot_keys(windows_df, "content"))
    rank = F.rank().over(
        Window.partitionBy(*dedup_keys).orderBy("key", position_column)
    )
    ranked_df = windows_df.filter(~is_hot).withColumn("rank", rank)
    hot_df = windows_df.filter(is_hot)
    sort_key = struct("key", position_column)
    earliest_df = hot_df.groupBy(*dedup_keys).agg(F.min(sort_key).alias("earliest"))
    hot_duplicates_df = hot_df.join(broadcast(earliest_df), dedup_keys).filter(
        sort_key > col("earliest")
    )
    return (
        ranked_df.filter("rank > 1")
        .drop("rank")
        .unionByName(hot_duplicates_df.drop("earliest"))
    )
