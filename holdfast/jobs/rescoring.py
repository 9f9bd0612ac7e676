"""Rescore historical drops, either as a full backfill with a new model or incrementally."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_first, col, lag, lit, when

from holdfast.models.base import Model
from holdfast.models.scoring import score_drops, score_records
from holdfast.operators.dedup import deduplicate_within_drops
from holdfast.operators.texts import (
    PACKED_COLUMN,
    pack_string_columns,
    unpack_string_columns,
)
from holdfast.schema import ATTRIBUTES, KEY, ROW_ID
from holdfast.sinks.files import overwrite_partitions


def backfill(drops: DataFrame, model: Model, model_name: str, path: str) -> DataFrame:
    """Score every drop using the model's training ranges, and return the stored history.

    The history is partitioned by model and drop. Only partitions for `drops` are overwritten, so a
    single drop can be reprocessed and the backfill is idempotent.
    """
    scores = score_drops(drops, model).withColumn("model_name", lit(model_name))
    return overwrite_partitions(scores, path, "model_name", "drop_ts")


def find_changed_records(extract: DataFrame, drops: DataFrame) -> DataFrame:
    """Return deduplicated drop records that are 'new' or 'changed' from the customer's prior record.

    The extract is treated as the earliest drop. After deduplication a customer has at most one row
    per drop, so the window stays small even for the house account. Attributes are packed into one
    string for the shuffle and comparison, and unpacked only for the records that pass the filter.
    """
    records = drops.unionByName(extract, allowMissingColumns=True).filter(
        col(KEY).isNotNull()
    )
    attributes = col(PACKED_COLUMN)
    previous = lag(attributes).over(
        Window.partitionBy(KEY).orderBy(asc_nulls_first("drop_ts"))
    )
    reason = when(col("before").isNull(), "new").when(
        col("before") != attributes, "changed"
    )
    changed = (
        deduplicate_within_drops(
            pack_string_columns(records, ATTRIBUTES), [PACKED_COLUMN]
        )
        .withColumn("before", previous)
        .withColumn("reason", reason)
        .filter(col("drop_ts").isNotNull() & col("reason").isNotNull())
    )
    return unpack_string_columns(changed, ATTRIBUTES).select(
        "drop_ts", KEY, ROW_ID, *ATTRIBUTES, "reason"
    )


def rescore_changes(extract: DataFrame, drops: DataFrame, model: Model) -> DataFrame:
    """Score only new and changed records, filtering out the rest before inference."""
    return score_records(
        find_changed_records(extract, drops), model, ["drop_ts", KEY, "reason"]
    )
