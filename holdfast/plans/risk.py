"""Reports on customer churn risk and historical prediction runs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from holdfast.plans.model_table import load_saved_model
from holdfast.reports import retention, risk, runs
from holdfast.reports.backtest import backtest
from holdfast.sources.tables import read_table

# Snapshot timestamp of the full customer extract.
EXTRACT_TIME = datetime(2025, 3, 1)


def top_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 customers most likely to churn for each contract type."""
    extract = read_table(spark, data_dir, "customer_extract")
    return risk.top_risk_by_contract(
        read_table(spark, data_dir, "prediction_runs"), extract
    )


def risk_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each scored customer a rank and decile by current churn risk."""
    return risk.risk_deciles(read_table(spark, data_dir, "prediction_runs"))


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected monthly revenue loss by internet service, contract and payment method."""
    extract = read_table(spark, data_dir, "customer_extract")
    return risk.revenue_at_risk(read_table(spark, data_dir, "prediction_runs"), extract)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's row count, predicted churn count and probability distribution."""
    return runs.run_summary(read_table(spark, data_dir, "prediction_runs"))


def approx_customers_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and cumulative distinct counts of scored customers."""
    return runs.estimate_customers_scored(
        read_table(spark, data_dir, "prediction_runs")
    )


def label_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per run by label transition: newly at risk, recovered, unchanged or new."""
    return runs.label_transitions(read_table(spark, data_dir, "prediction_runs"))


def risk_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers predicted to churn in three or more consecutive runs that scored them."""
    return runs.risk_streaks(read_table(spark, data_dir, "prediction_runs"))


def run_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each run's labels against churn observed in the following 30 days."""
    reviews = read_table(spark, data_dir, "churn_outcomes")
    return runs.run_accuracy(read_table(spark, data_dir, "prediction_runs"), reviews)


def backtest_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the network on the point-in-time customer record for each account review."""
    return backtest(
        read_table(spark, data_dir, "churn_outcomes"),
        read_table(spark, data_dir, "customer_extract"),
        EXTRACT_TIME,
        read_table(spark, data_dir, "customer_drops"),
        load_saved_model(spark, data_dir, "network"),
    )


def retention_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer retention rate by contract type and month of tenure."""
    extract = read_table(spark, data_dir, "customer_extract")
    return retention.retention_curves(
        extract, read_table(spark, data_dir, "churn_outcomes")
    )
