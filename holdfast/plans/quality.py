"""Data quality checks and profiling queries for the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.jobs.intake import quarantine_invalid
from holdfast.plans.model_table import load_saved_model, saved_models
from holdfast.quality import (
    drift,
    duplicates,
    estimates,
    model_inputs,
    profiles,
    validation,
)
from holdfast.quality.reconciliation import reconcile_predictions
from holdfast.schema import CUSTOMER_COLUMNS, KEY, ROW_ID
from holdfast.scratch import create_scratch_folder
from holdfast.sources.tables import read_table


def validate_customer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the drops and return the quarantined records with their invalid columns."""
    drops = read_table(spark, data_dir, "customer_drops")
    quarantined = quarantine_invalid(
        drops, create_scratch_folder(spark, "validation")
    ).quarantined
    return quarantined.select(ROW_ID, "drop_ts", KEY, "bad_columns")


def check_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, unknown and duplicate column names in each reseller file's header."""
    return validation.header_report(read_table(spark, data_dir, "csv_lines"))


def unmapped_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw values in the drops that the flag and gender encodings do not map."""
    return validation.find_unmapped_values(
        read_table(spark, data_dir, "customer_drops")
    )


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each customer column's data type from its string values, per drop."""
    drops = read_table(spark, data_dir, "customer_drops")
    return profiles.infer_types(drops, "drop_ts", CUSTOMER_COLUMNS)


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exact profile of each customer column across all drops."""
    return profiles.profile_columns(
        read_table(spark, data_dir, "customer_drops"), CUSTOMER_COLUMNS
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each customer column per drop."""
    drops = read_table(spark, data_dir, "customer_drops")
    return estimates.estimate_column_cardinality(drops, "drop_ts", CUSTOMER_COLUMNS)


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of tenure and charges per drop."""
    return estimates.estimate_measure_percentiles(
        read_table(spark, data_dir, "customer_drops")
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer IDs that account for at least 0.1% of all records in the drops."""
    return estimates.find_frequent_customer_ids(
        read_table(spark, data_dir, "customer_drops")
    )


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate customer IDs within a drop, and the columns with conflicting values."""
    return duplicates.find_key_conflicts(read_table(spark, data_dir, "customer_drops"))


def repeated_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each drop with the earlier drop it duplicates, if any."""
    return duplicates.find_duplicate_drops(
        read_table(spark, data_dir, "customer_drops")
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift (PSI) of each drop's categories and measures from the customer extract."""
    extract = read_table(spark, data_dir, "customer_extract")
    return drift.population_stability(
        extract, read_table(spark, data_dir, "customer_drops")
    )


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift (KS distance) in churn probabilities between consecutive runs."""
    return drift.score_drift(read_table(spark, data_dir, "prediction_runs"))


def check_feature_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing or out-of-range values and invalid one-hot groups in the feature file."""
    return model_inputs.feature_file_report(read_table(spark, data_dir, "feature_rows"))


def model_input_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the features fitted on each drop would match each saved model's inputs."""
    drops = read_table(spark, data_dir, "customer_drops")
    return model_inputs.input_coverage(drops, saved_models(spark, data_dir))


def unscorable_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers in the extract that the network cannot score, and their missing inputs."""
    extract = read_table(spark, data_dir, "customer_extract")
    return model_inputs.find_unscorable_customers(
        extract, load_saved_model(spark, data_dir, "network")
    )


def reconcile_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find predictions whose row counts differ between the archive and the loaded table."""
    archived = read_table(spark, data_dir, "prediction_runs")
    return reconcile_predictions(
        archived, read_table(spark, data_dir, "loaded_predictions")
    )
