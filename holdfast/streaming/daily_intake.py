"""Daily counts of incoming records, grouped by export date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, to_date
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType

from holdfast.functions.text import is_blank
from holdfast.functions.times import days, record_time
from holdfast.operators.dedup import keep_last
from holdfast.schema import KEY, LONG, TIMESTAMP_NTZ, struct
from holdfast.sinks.merged_table import MergedTable
from holdfast.streaming.plumbing import StreamRun

_STORED_SCHEMA = struct(
    export_date=DateType(),
    n_rows=LONG,
    n_late=LONG,
    n_no_id=LONG,
    n_blank_total=LONG,
    last_drop_ts=TIMESTAMP_NTZ,
)


def intake_counts(records_df: DataFrame) -> DataFrame:
    """Count rows per export date: total, over a day late, null ID and blank total charges."""
    total_charges = col("totalcharges")
    return records_df.groupBy(to_date(record_time()).alias("export_date")).agg(
        count("*").alias("n_rows"),
        count_if(col("drop_ts") > col("exported_at") + days(1)).alias("n_late"),
        count_if(isnull(KEY)).alias("n_no_id"),
        count_if(total_charges.isNull() | is_blank(total_charges)).alias(
            "n_blank_total"
        ),
        F.max("drop_ts").alias("last_drop_ts"),
    )


class DailyIntake:
    """A persisted table of `intake_counts` where late rows update their export date's counts.

    Late rows are always counted, so there is no watermark. The state is one row per day.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergedTable(
            spark, path, _STORED_SCHEMA, "export_date", _keep_highest_counts
        )

    def start(self, records_df: DataFrame, run: StreamRun) -> StreamingQuery:
        """Aggregate a stream into daily counts. Records may arrive out of order."""

        def upsert_batch(updated_counts_df: DataFrame, _load_id: str) -> None:
            self._table.merge(updated_counts_df)

        return run.each_batch(
            intake_counts(records_df),
            "daily_intake",
            upsert_batch,
            output_mode="update",
        )

    def read(self) -> DataFrame:
        """Return the current daily counts."""
        return self._table.read()


def _keep_highest_counts(counts: DataFrame) -> DataFrame:
    return keep_last(counts, ["export_date"], "n_rows")
