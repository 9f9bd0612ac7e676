"""Hot key detection, skew-aware joins and size-checked broadcasts."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    octet_length,
    struct,
    to_json,
    when,
)

from holdfast.scratch import materialize
from holdfast.session import get_parallelism

MAX_BROADCAST_BYTES = 32 << 20

# The minimum support that Spark's frequent-items sketch accepts.
_MIN_KEY_SHARE = 1e-4


def count_heavy_hitters(df: DataFrame, key: str, support: float) -> tuple[dict, int]:
    """Return counts for keys with at least a `support` fraction of rows, and the total row count.

    A sketch with 1 / support counters finds candidates with no false negatives; a second pass
    counts them exactly. Neither pass shuffles the full key set, and at most 1 / support keys are
    returned.
    """
    keys_df = df.select(col(key).alias("key"))
    coalesced_df = keys_df.coalesce(get_parallelism(df.sparkSession))
    candidates = coalesced_df.freqItems(["key"], support).first()[0]
    is_candidate = null_safe_isin(col("key"), candidates)
    counts = (
        keys_df.groupBy(
            is_candidate.alias("listed"), when(is_candidate, col("key")).alias("key")
        )
        .agg(count("*").alias("n"))
        .collect()
    )
    n_total = sum(row.n for row in counts)
    return {
        row.key: row.n for row in counts if row.listed and row.n / n_total >= support
    }, n_total


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return up to 10,000 keys that each hold at least 1% or one task's share of the rows."""
    support = max(_MIN_KEY_SHARE, min(0.01, 1 / get_parallelism(df.sparkSession)))
    return list(count_heavy_hitters(df, key, support)[0])


def null_safe_isin(column: Column, values: list) -> Column:
    """Test membership in `values`, treating null as equal to null. The result is never null."""
    is_member = column.isin([value for value in values if value is not None])
    return (
        column.isNull() | is_member
        if None in values
        else column.isNotNull() & is_member
    )


def skew_join_lookup(df: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    """Inner-join `df` to a lookup table of any size that has one narrow row per key.

    Rows with hot keys use a broadcast join, with the broadcast size bounded by the number of hot
    keys. All other rows use a regular shuffle join. Spark's own skew join optimization does not
    apply when the lookup side comes directly from an aggregate.
    """
    hot_keys = find_hot_keys(df.filter(col(join_key).isNotNull()), join_key)
    if not hot_keys:
        return df.join(lookup, join_key)
    is_hot = col(join_key).isin(hot_keys)
    hot_joined_df = df.filter(is_hot).join(broadcast(lookup.filter(is_hot)), join_key)
    return df.filter(~is_hot).join(lookup, join_key).unionByName(hot_joined_df)


def broadcast_if_small(
    lookup: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize `lookup` and add a broadcast hint if its estimated size is within `max_bytes`.

    A larger table is returned without the hint. The join then shuffles both sides, and adaptive
    query execution splits any skewed partitions.
    """
    observation = Observation()
    n_bytes = F.sum(octet_length(to_json(struct("*")))).alias("n_bytes")
    materialized_df = materialize(lookup.observe(observation, n_bytes))
    return (
        broadcast(materialized_df)
        if (observation.get["n_bytes"] or 0) <= max_bytes
        else materialized_df
    )
