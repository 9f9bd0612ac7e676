"""Alerts for customers whose churn probability has just risen above the threshold."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lag
from pyspark.sql.streaming import StreamingQuery

from holdfast import storage
from holdfast.history import current_scores, filter_valid_scores
from holdfast.schema import (
    DOUBLE,
    KEY,
    PROBABILITY,
    RISK_THRESHOLD,
    STRING,
    TIMESTAMP_NTZ,
    struct,
)
from holdfast.sinks.append_table import ParquetTable
from holdfast.sinks.merged_table import MAX_CHANGES, MergedTable
from holdfast.streaming.plumbing import StreamRun

_SCORE_TYPES = {KEY: STRING, "run_ts": TIMESTAMP_NTZ, PROBABILITY: DOUBLE}
ALERT_SCHEMA = struct(
    **_SCORE_TYPES, previous_run_ts=TIMESTAMP_NTZ, previous_probability=DOUBLE
)


def find_threshold_crossings(scores: DataFrame) -> DataFrame:
    """Return scores above the threshold where the customer's previous score was at or below it."""
    customer_window = Window.partitionBy(KEY).orderBy("run_ts")
    return (
        filter_valid_scores(scores)
        .filter(isnotnull(KEY))
        .groupBy(KEY, "run_ts")
        .agg(F.max(PROBABILITY).alias(PROBABILITY))
        .withColumns(
            {
                "previous_run_ts": lag("run_ts").over(customer_window),
                "previous_probability": lag(PROBABILITY).over(customer_window),
            }
        )
        .filter(col(PROBABILITY) > RISK_THRESHOLD)
        .filter(col("previous_probability") <= RISK_THRESHOLD)
    )


class RiskAlerts:
    """Maintains an alerts table and a state table with each customer's latest score.

    The latest score never expires, so it is stored in a table, where it stays in the JVM and can
    be queried. Python streaming state would have to be processed one customer at a time.
    """

    def __init__(self, spark: SparkSession, path: str, max_changes: int = MAX_CHANGES):
        self._alerts = ParquetTable(spark, storage.join(path, "alerts"), ALERT_SCHEMA)
        self._last_scores = MergedTable(
            spark,
            storage.join(path, "last_scores"),
            struct(**_SCORE_TYPES),
            KEY,
            current_scores,
            max_changes,
        )

    def start(self, runs: DataFrame, stream_run: StreamRun) -> StreamingQuery:
        """Start the alert query. Prediction runs must arrive complete and in timestamp order."""

        def process_batch(batch_df: DataFrame, load_id: str) -> None:
            # Write alerts first: a replay skips the completed append and can safely redo the merge.
            scores = batch_df.select(*_SCORE_TYPES)
            combined_scores = scores.unionByName(
                self._last_scores.read(keys=scores.select(KEY))
            )
            self._alerts.append(find_threshold_crossings(combined_scores), load_id)
            self._last_scores.merge(scores)

        return stream_run.each_batch(runs, "risk_alerts", process_batch)

    def read(self) -> DataFrame:
        """Return all alerts written so far."""
        return self._alerts.read()
