"""Build the per-customer tables from stored history."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.jobs.customer_master import CustomerMaster
from holdfast.jobs.latest_predictions import LatestPredictions
from holdfast.jobs.plan_history import write_plan_history
from holdfast.operators.loads import split_by_time
from holdfast.scratch import create_scratch_folder
from holdfast.sources.tables import read_table

N_LOADS = 2


def upsert_customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the extract, then the drops in batches, and return each customer's latest raw record."""
    master_table = CustomerMaster(
        spark, create_scratch_folder(spark, "customer-master")
    )
    master_table.merge_extract(read_table(spark, data_dir, "customer_extract"))
    for batch_df in split_by_time(
        read_table(spark, data_dir, "customer_drops"), "drop_ts", N_LOADS
    ):
        master_table.merge_drops(batch_df)
    return master_table.read()


def upsert_latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert historical runs in batches and return each customer's latest prediction."""
    predictions_table = LatestPredictions(
        spark, create_scratch_folder(spark, "latest-predictions")
    )
    for batch_df in split_by_time(
        read_table(spark, data_dir, "prediction_runs"), "run_ts", N_LOADS
    ):
        predictions_table.merge_runs(batch_df)
    return predictions_table.read()


def customer_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each customer's plan."""
    drops_df = read_table(spark, data_dir, "customer_drops")
    return write_plan_history(drops_df, create_scratch_folder(spark, "plan-history"))
