"""Maintain each customer's current churn score from a stream of records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull
from pyspark.sql.streaming import StreamingQuery

from holdfast.functions.times import record_time
from holdfast.models.base import Model
from holdfast.models.scoring import score_records
from holdfast.operators.dedup import keep_last, record_recency
from holdfast.schema import KEY, LONG, PREDICTION_TYPES, ROW_ID, TIMESTAMP_NTZ, struct
from holdfast.sinks.merged_table import MAX_CHANGES, MergedTable
from holdfast.streaming.plumbing import StreamRun

_STORED_SCHEMA = struct(
    **PREDICTION_TYPES, as_of=TIMESTAMP_NTZ, drop_ts=TIMESTAMP_NTZ, row_id=LONG
)


class CurrentRisk:
    """A persisted table with the score of each customer's latest record.

    The table is the only state. Late records are always accepted, so there is no watermark, and
    merges are idempotent. Most micro-batches write only the affected customers.
    """

    def __init__(self, spark: SparkSession, path: str, max_changes: int = MAX_CHANGES):
        self._table = MergedTable(
            spark, path, _STORED_SCHEMA, KEY, _get_latest_records, max_changes
        )

    def start(
        self, records_df: DataFrame, model: Model, run: StreamRun
    ) -> StreamingQuery:
        """Score a stream using the model's training ranges. Records may arrive out of order."""

        def upsert_batch(batch_df: DataFrame, _load_id: str) -> None:
            # Score first so that the only shuffle moves predictions rather than full records.
            timestamped_df = batch_df.filter(isnotnull(KEY)).withColumn(
                "as_of", record_time()
            )
            scored_df = score_records(
                timestamped_df, model, [KEY, "as_of", "drop_ts", ROW_ID]
            )
            self._table.merge(scored_df.to(_STORED_SCHEMA))

        return run.each_batch(records_df, "current_risk", upsert_batch)

    def read(self) -> DataFrame:
        """Return each customer's prediction with the timestamp and row ID of its source record."""
        return self._table.read().drop("drop_ts")


def _get_latest_records(rows: DataFrame) -> DataFrame:
    return keep_last(rows, [KEY], record_recency())
