"""Reconcile archived predictions with those loaded into the table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, when

from holdfast.schema import PREDICTION_SCHEMA


def reconcile_predictions(archived_df: DataFrame, loaded_df: DataFrame) -> DataFrame:
    """Return predictions whose row counts differ between the archive and the table.

    The status is 'missing' (too few loaded), 'repeated' (too many) or 'unarchived' (table only).
    The table has no run column, so rows are matched by value. Counting both sides in one
    aggregation takes a single shuffle and makes the comparison null-safe.
    """
    n_archived = col("n_archived")
    n_loaded = col("n_loaded")
    status = (
        when(n_loaded < n_archived, "missing")
        .when(n_archived == 0, "unarchived")
        .otherwise("repeated")
    )
    return (
        archived_df.unionByName(loaded_df, allowMissingColumns=True)
        .groupBy(*PREDICTION_SCHEMA.names)
        .agg(
            count("run_ts").alias("n_archived"),
            count_if(isnull("run_ts")).alias("n_loaded"),
            F.min("run_ts").alias("first_run_ts"),
        )
        .filter(n_archived != n_loaded)
        .select(
            *PREDICTION_SCHEMA.names,
            n_archived,
            n_loaded,
            status.alias("status"),
            "first_run_ts"
        )
    )
