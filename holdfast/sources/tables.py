"""Read Parquet tables stored as NAME.parquet in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from holdfast import schema, storage

TABLE_SCHEMAS = {
    "customer_extract": schema.EXTRACT_SCHEMA,
    "customer_drops": schema.DROP_SCHEMA,
    "csv_lines": schema.LINE_SCHEMA,
    "feature_rows": schema.FEATURE_SCHEMA,
    "prediction_runs": schema.RUN_SCHEMA,
    "loaded_predictions": schema.PREDICTION_SCHEMA,
    "churn_outcomes": schema.OUTCOME_SCHEMA,
    "saved_models": schema.MODEL_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir`. Known tables use a declared schema to skip inference."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(storage.join(data_dir, f"{name}.parquet"))
