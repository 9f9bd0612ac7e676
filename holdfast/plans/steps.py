"""Individual preprocessing and scoring steps, each run in isolation.

Use these to debug an unexpected feature or label by inspecting one step's output on stored data.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, isnull, when

from holdfast.features.fit import FeatureFit
from holdfast.features.matrix import feature_values
from holdfast.features.roles import CUSTOMER_ROLES, ColumnRoles
from holdfast.models.base import threshold_label
from holdfast.models.scoring import score_records
from holdfast.operators.dedup import deduplicate_by_customer
from holdfast.plans.model_table import load_saved_model
from holdfast.schema import ADD_ONS, FLAGS, KEY, PREDICTION, PROBABILITY, ROW_ID
from holdfast.sources.tables import read_table


def first_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the full extract, keeping the first record for each customer."""
    return deduplicate_by_customer(read_table(spark, data_dir, "customer_extract"))


def whole_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the integer columns of every record in the drops, truncating toward zero."""
    return _convert_drop_columns(
        spark, data_dir, CUSTOMER_ROLES.number, CUSTOMER_ROLES.integers
    )


def totals_without_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spaces from the raw total charges strings."""
    return _convert_drop_columns(spark, data_dir, CUSTOMER_ROLES.text, ["totalcharges"])


def total_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse total charges as numbers, yielding null for customers not yet billed."""
    return _convert_drop_columns(
        spark, data_dir, CUSTOMER_ROLES.number, ["totalcharges"]
    )


def monthly_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse monthly charges and add the float value that a single-precision model would receive."""
    charges_df = _convert_drop_columns(
        spark, data_dir, CUSTOMER_ROLES.number, ["monthlycharges"]
    )
    return charges_df.withColumn(
        "single_precision", col("monthlycharges").cast("float")
    )


def plain_phone_wording(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiple lines, with 'No phone service' turned into 'No'."""
    return _convert_drop_columns(
        spark, data_dir, CUSTOMER_ROLES.standardized, ["multiplelines"]
    )


def plain_internet_wording(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six add-ons, with 'No internet service' turned into 'No'."""
    return _convert_drop_columns(spark, data_dir, CUSTOMER_ROLES.standardized, ADD_ONS)


def encoded_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the eleven flag columns as '1' or '0', leaving unmapped values unchanged."""
    return _convert_drop_columns(spark, data_dir, CUSTOMER_ROLES.encoded_text, FLAGS)


def encoded_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode gender as '1' or '0', leaving unmapped values unchanged."""
    return _convert_drop_columns(
        spark, data_dir, CUSTOMER_ROLES.encoded_text, ["gender"]
    )


def indicator_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the deduplicated extract, using the categories found in it."""
    return _fit_transform_features(spark, data_dir, replace(CUSTOMER_ROLES, scaled=()))


def scaled_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the measures of the deduplicated extract, using ranges fitted on it."""
    features_df = _fit_transform_features(
        spark, data_dir, replace(CUSTOMER_ROLES, categories=())
    )
    return features_df.drop("indicators")


def challenger_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature row's key and input array, in the challenger model's input order."""
    features_df = read_table(spark, data_dir, "feature_rows")
    values = feature_values(
        features_df, load_saved_model(spark, data_dir, "challenger").features
    )
    return features_df.select(KEY, array(*values).alias("inputs"))


def relabelled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel historical predictions by applying the current threshold to their probabilities.

    Predictions with a null probability, such as those from label-only runs, keep their label.
    """
    runs_df = read_table(spark, data_dir, "prediction_runs")
    label = when(isnull(PROBABILITY), col(PREDICTION))
    return runs_df.withColumn(
        "label", label.otherwise(threshold_label(col(PROBABILITY)))
    )


def extract_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each extract record's key, label and probability, scaling by the training ranges."""
    extract_df = read_table(spark, data_dir, "customer_extract")
    return score_records(
        extract_df, load_saved_model(spark, data_dir, "network"), [ROW_ID, KEY]
    )


def _convert_drop_columns(
    spark: SparkSession,
    data_dir: str,
    convert: Callable[[str], Column],
    columns: Sequence[str],
) -> DataFrame:
    drops_df = read_table(spark, data_dir, "customer_drops")
    return drops_df.select(ROW_ID, *[convert(name).alias(name) for name in columns])


def _fit_transform_features(
    spark: SparkSession, data_dir: str, roles: ColumnRoles
) -> DataFrame:
    extract_df = read_table(spark, data_dir, "customer_extract")
    deduped_df = deduplicate_by_customer(extract_df, [*roles.scaled, *roles.categories])
    return FeatureFit.of(deduped_df, roles).transform_packed(deduped_df)
