"""Scaling ranges fitted independently per drop (delivered file), for many drops at once.

Only each customer's first record in a drop is used, matching single-file feature preparation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from holdfast.features.roles import CUSTOMER_ROLES
from holdfast.functions.arrays import explode_rows
from holdfast.operators.dedup import deduplicate_within_drops
from holdfast.operators.skew import broadcast_if_small
from holdfast.schema import MEASURES


def compute_measure_ranges(drops_df: DataFrame) -> DataFrame:
    """Compute each measure's range per drop and flag whether scaling applies (min < max)."""
    exploded_ranges = explode_rows(
        {"column_name": name, "range": _range_column(name)} for name in MEASURES
    )
    parsed_df = drops_df.withColumns(
        {name: CUSTOMER_ROLES.model_value(name) for name in MEASURES}
    )
    return (
        _aggregate_ranges_by_drop(
            deduplicate_within_drops(parsed_df, MEASURES), "drop_ts"
        )
        .select("drop_ts", exploded_ranges)
        .select("drop_ts", "column_name", "range.*")
        .withColumn(
            "is_scaled", coalesce(col("min_value") < col("max_value"), lit(False))
        )
    )


def with_drop_ranges(
    deduped_df: DataFrame, drop_key: str = "drop_ts"
) -> tuple[DataFrame, dict[str, tuple[Column, Column]]]:
    """Join per-drop ranges onto materialized, deduplicated records.

    Returns the joined DataFrame and each measure's (min, max) expressions. Joining one small row
    per drop avoids a window over the drop, which would shuffle an entire file to a single task.
    """
    bounds = {
        name: (_range_column(name).min_value, _range_column(name).max_value)
        for name in MEASURES
    }
    return (
        deduped_df.join(
            broadcast_if_small(_aggregate_ranges_by_drop(deduped_df, drop_key)),
            drop_key,
        ),
        bounds,
    )


def _range_column(measure: str) -> Column:
    return col(f"{measure}_range")


def _aggregate_ranges_by_drop(deduped_df: DataFrame, drop_key: str) -> DataFrame:
    ranges = [
        struct(
            count(name).alias("n_values"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
        ).alias(f"{name}_range")
        for name in MEASURES
    ]
    return deduped_df.groupBy(drop_key).agg(*ranges)
