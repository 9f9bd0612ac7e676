"""Deduplicate a stream of customer records when records or entire files are resent."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from holdfast.functions.times import follows_within
from holdfast.schema import CUSTOMER_COLUMNS, CUSTOMER_TYPES, TIMESTAMP_NTZ, struct
from holdfast.streaming.plumbing import MAX_DELAY_DAYS, StreamRun, first_copies

RECORD_SCHEMA = struct(exported_at=TIMESTAMP_NTZ, **CUSTOMER_TYPES)


def deduplicate_resends(
    drops_df: DataFrame, records_path: str, quarantine_path: str, run: StreamRun
) -> list[StreamingQuery]:
    """Append distinct on-time records to `records_path` and quarantine rows that are not on time.

    Drops must be processed in arrival order. A row is on time if it was exported at most two weeks
    before its drop and not after it. No on-time duplicate can arrive later than that, so two weeks
    of state is enough for exact deduplication.
    """
    is_on_time = follows_within(col("drop_ts"), col("exported_at"), MAX_DELAY_DAYS)
    on_time_df = drops_df.filter(is_on_time).select("exported_at", *CUSTOMER_COLUMNS)
    deduplicated_df = first_copies(
        on_time_df, "exported_at", MAX_DELAY_DAYS, "event_time"
    ).drop("event_time")
    return [
        run.append_files(deduplicated_df, "records", records_path),
        run.append_files(drops_df.filter(~is_on_time), "set_aside", quarantine_path),
    ]
