"""Deduplication operators that keep one full row per key.

These use aggregates rather than windows to benefit from map-side partial aggregation: even a hot
key shuffles only one row per task. Null keys form one group. The ordering expression must not be
null, though a struct may have null fields.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bitwise_not, max_by, min_by, struct
from pyspark.sql.types import NumericType

from holdfast.functions.text import named
from holdfast.schema import ATTRIBUTES, KEY, ROW_ID

Order = Column | str


def keep_first(
    rows: DataFrame, keys: Sequence[str], order: Order, **extra: Column
) -> DataFrame:
    """Return the row with the lowest `order` per key, plus any `extra` per-key aggregates."""
    return _keep_one_per_key(rows, keys, min_by, order, extra)


def keep_last(
    rows: DataFrame, keys: Sequence[str], order: Order, **extra: Column
) -> DataFrame:
    """Return the row with the highest `order` per key, plus any `extra` per-key aggregates."""
    return _keep_one_per_key(rows, keys, max_by, order, extra)


def deduplicate_by_customer(
    records_df: DataFrame, columns: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Keep each customer's first record in one file, pruning to `columns` before the shuffle."""
    return keep_first(records_df.select(KEY, ROW_ID, *columns), [KEY], ROW_ID)


def deduplicate_within_drops(
    drops: DataFrame, columns: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Keep each customer's first record in each drop (delivered file)."""
    return keep_first(
        drops.select("drop_ts", KEY, ROW_ID, *columns), [KEY, "drop_ts"], ROW_ID
    )


def record_recency() -> Column:
    """Return the recency sort key: `as_of`, then arrival time, with ties going to the first row."""
    return struct("as_of", "drop_ts", bitwise_not(ROW_ID))


def _keep_one_per_key(rows, keys, agg_func, order, extra) -> DataFrame:
    value_fields = [field for field in rows.schema if field.name not in (*keys, *extra)]
    columns = [named(field.name) for field in value_fields]
    extra_aggs = [aggregate.alias(name) for name, aggregate in extra.items()]
    grouped = rows.groupBy(*map(named, keys))
    if all(isinstance(field.dataType, NumericType) for field in value_fields):
        # Numeric columns allow hash aggregation; a struct would force sort-based aggregation.
        value_aggs = [
            agg_func(column, order).alias(field.name)
            for column, field in zip(columns, value_fields)
        ]
        deduped_df = grouped.agg(*value_aggs, *extra_aggs)
    else:
        struct_agg = agg_func(struct(*columns), order).alias("_kept")
        deduped_df = grouped.agg(struct_agg, *extra_aggs).select("*", "_kept.*")
    return deduped_df.select(*map(named, dict.fromkeys([*rows.columns, *extra])))
