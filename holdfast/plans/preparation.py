"""Queries that read, clean and encode the customer tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from holdfast import storage
from holdfast.features import matrix, vocabulary
from holdfast.features.fit import FeatureFit
from holdfast.features.group_ranges import compute_measure_ranges
from holdfast.features.roles import CUSTOMER_ROLES, ColumnRoles
from holdfast.jobs.intake import load_reseller_lines
from holdfast.operators.dedup import deduplicate_by_customer, keep_first
from holdfast.schema import CATEGORIES, CUSTOMER_COLUMNS, KEY, MEASURES, ROW_ID
from holdfast.scratch import create_scratch_folder
from holdfast.sources.tables import read_table

ORDER_ROLES = ColumnRoles(
    key="o_custkey",
    order="o_orderkey",
    codes={"o_orderstatus": {"O": 0, "F": 1}},
    categories=["o_orderpriority"],
    scaled=["o_totalprice"],
)


def read_customer_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every data line of the reseller files into customer columns and a parse status."""
    lines = read_table(spark, data_dir, "csv_lines")
    parsed, rejected = load_reseller_lines(
        lines, create_scratch_folder(spark, "raw-customers")
    )
    return parsed.unionByName(rejected.drop("line_text"), allowMissingColumns=True)


def dedup_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the drops by customer, keeping the first row and adding a row count."""
    drops = read_table(spark, data_dir, "customer_drops")
    return keep_first(drops, [KEY], ROW_ID, n_rows=count("*"))


def clean_customer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse numeric columns and encode flags and gender for every record in the drops."""
    drops = read_table(spark, data_dir, "customer_drops")
    return CUSTOMER_ROLES.clean(drops.select(ROW_ID, *CUSTOMER_COLUMNS))


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each category in the customer extract to its one-hot indicator column."""
    deduped = deduplicate_by_customer(
        read_table(spark, data_dir, "customer_extract"), CATEGORIES
    )
    return vocabulary.build_category_vocabulary(deduped, CATEGORIES)


def column_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's min-max range per drop, and flag where scaling would be skipped."""
    return compute_measure_ranges(read_table(spark, data_dir, "customer_drops"))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each row of the feature file to a key and an ordered feature vector."""
    return matrix.build_feature_matrix(read_table(spark, data_dir, "feature_rows"))


def prepare_order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and scale each customer's first order, reusing the customer feature pipeline."""
    roles = ORDER_ROLES
    orders = read_table(spark, data_dir, "orders").drop("o_orderdate")
    first_orders = keep_first(orders, [roles.key], roles.order)
    fit = FeatureFit.of(first_orders, roles)
    name_col = vocabulary.indicator_name(lit("o_orderpriority"), col("o_orderpriority"))
    features = fit.transform_packed(
        first_orders, roles.order, name_col.alias("indicator_name")
    )
    return features.select(
        roles.key,
        roles.order,
        "o_orderstatus",
        "o_totalprice",
        "indicators",
        "indicator_name",
    )


def reuse_saved_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform all drop records with a saved `FeatureFit`, fitted once on the customer extract."""
    path = storage.join(create_scratch_folder(spark, "fit"), "fit.json")
    extract = read_table(spark, data_dir, "customer_extract")
    FeatureFit.of_raw(extract, CUSTOMER_ROLES).save(spark, path)
    fit = FeatureFit.load(spark, path)
    drops = read_table(spark, data_dir, "customer_drops")
    features = fit.transform_packed(drops, ROW_ID, fit.n_unseen().alias("n_unseen"))
    return features.select(ROW_ID, *MEASURES, "indicators", "n_unseen")
