"""Customer plan history (SCD Type 2), for tracing a past score to the plan active at the time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, count, max_by, struct

from holdfast.functions.times import epoch_seconds
from holdfast.operators.dedup import keep_last
from holdfast.operators.ordering import SlicedOrder
from holdfast.schema import CATEGORIES, KEY, ROW_ID
from holdfast.scratch import materialize
from holdfast.sinks.files import write_table

PLAN_COLUMNS = (*CATEGORIES, "monthlycharges")


def build_plan_versions(drops: DataFrame) -> DataFrame:
    """Return one row per export-time interval in which a customer's plan was unchanged.

    Among records with the same export time, the last to arrive is kept because it is a correction.
    The house account is a hot key, so its long history is partitioned by time range.
    """
    plans = drops.dropna(subset=[KEY, "exported_at"]).select(
        KEY, "exported_at", "drop_ts", ROW_ID, struct(*PLAN_COLUMNS).alias("plan")
    )
    export_seconds = epoch_seconds(col("exported_at")).cast("double")
    arrival_order = struct("drop_ts", bitwise_not(ROW_ID))
    records = materialize(keep_last(plans, [KEY, "exported_at"], arrival_order))
    ordering = SlicedOrder.for_hot_keys(records, KEY, "exported_at", export_seconds)
    with_lag_lead = ordering.with_neighbours(
        records, previous=col("plan"), following=col("exported_at")
    )
    is_new_version = ~col("plan").eqNullSafe(col("previous"))
    return (
        ordering.with_running_sums(with_lag_lead, version_no=is_new_version.cast("int"))
        .groupBy(
            KEY,
            col("version_no").cast("int").alias("version_no"),
            *[col("plan")[name].alias(name) for name in PLAN_COLUMNS],
        )
        .agg(
            F.min("exported_at").alias("valid_from"),
            max_by("following", "exported_at").alias("valid_to"),
            count("*").alias("n_records"),
        )
        .select(KEY, "version_no", "valid_from", "valid_to", *PLAN_COLUMNS, "n_records")
    )


def write_plan_history(drops: DataFrame, path: str) -> DataFrame:
    """Rebuild the plan history from all drops and return the stored table."""
    return write_table(build_plan_versions(drops), path)
