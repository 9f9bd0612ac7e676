"""A table of each customer's latest prediction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from holdfast.schema import (
    KEY,
    PREDICTION,
    PREDICTION_TYPES,
    PROBABILITY,
    TIMESTAMP_NTZ,
    struct,
)
from holdfast.sinks.merged_table import MAX_CHANGES, MergedTable

_STORED_SCHEMA = struct(
    **PREDICTION_TYPES, run_ts=TIMESTAMP_NTZ, first_run_ts=TIMESTAMP_NTZ
)


class LatestPredictions:
    """A persistent table with one row per customer that handles late-arriving and replayed runs.

    Keeps the prediction from the latest run, breaking ties by highest probability, then label.
    """

    def __init__(self, spark: SparkSession, path: str, max_changes: int = MAX_CHANGES):
        self._table = MergedTable(
            spark, path, _STORED_SCHEMA, KEY, _get_latest_predictions, max_changes
        )

    def merge_runs(self, runs: DataFrame) -> None:
        """Upsert predictions from `runs` by customer, creating the table if it does not exist."""
        valid_rows = runs.filter(col(KEY).isNotNull())
        self._table.merge(valid_rows.withColumn("first_run_ts", col("run_ts")))

    def read(self) -> DataFrame:
        """Return each customer's latest prediction with their latest and first run timestamps."""
        return self._table.read()


def _get_latest_predictions(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy(KEY)
        .agg(
            F.max(F.struct("run_ts", PROBABILITY, PREDICTION)).alias("winner"),
            F.min("first_run_ts").alias("first_run_ts"),
        )
        .select(KEY, "winner.*", "first_run_ts")
    )
