"""Read CSV files with headers, resolving columns by name."""

from collections.abc import Sequence
from pathlib import PurePosixPath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, struct
from pyspark.sql.types import StructField, StructType

from holdfast import storage
from holdfast.errors import MissingInputError, require_columns
from holdfast.schema import CUSTOMER_COLUMNS, EXTRACT_SCHEMA, ROW_ID, STRING
from holdfast.sources.byte_ranges import is_continuation

# RFC 4180: embedded quotes are doubled, backslashes are literal and surrounding spaces are kept.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

Paths = str | Sequence[str]

# Sidecar stored next to the part files. Spark skips names that start with an underscore.
_SCHEMA_FILE = "_schema.json"


def store_schema(spark: SparkSession, path: str, schema: StructType) -> None:
    """Write a schema sidecar for Spark CSV output, since CSV does not store column types."""
    storage.write_json(spark, storage.join(path, _SCHEMA_FILE), schema.jsonValue())


def read_stored_schema(spark: SparkSession, path: str) -> StructType | None:
    """Return the schema saved by `store_schema`, or None if there is no sidecar."""
    schema_path = storage.join(path, _SCHEMA_FILE)
    if storage.is_folder(spark, path) and storage.exists(spark, schema_path):
        return StructType.fromJson(storage.read_json(spark, schema_path)).toNullable()
    return None


def read_header(spark: SparkSession, paths: Paths) -> list[str]:
    """Return the column names of files that share a header, preserving their case."""
    return _load_csv(
        spark, [path for path in _as_path_list(paths) if not is_continuation(path)]
    ).columns


def read_csv(
    spark: SparkSession,
    paths: Paths,
    known_schema: StructType,
    preserve_case: bool = False,
    **options,
) -> DataFrame:
    """Read files that share a header, matching columns regardless of order and case.

    Columns in `known_schema` use its types and, unless `preserve_case` is set, its casing. Other
    columns are read as strings without inference, so an ID such as 007 keeps its leading zeros.
    """
    fields_by_name = {field.name.lower(): field for field in known_schema}
    header = read_header(spark, paths)
    fields = [
        fields_by_name.get(name.lower(), StructField(name, STRING)) for name in header
    ]
    df = read_csv_as(spark, paths, StructType(fields), **options)
    return df.toDF(*header) if preserve_case else df


def read_csv_as(
    spark: SparkSession, paths: Paths, schema: StructType, **options
) -> DataFrame:
    """Read files with an exact schema. A header mismatch fails instead of misaligning columns."""
    return _load_csv(spark, paths, schema=schema, enforceSchema=False, **options)


def read_csv_inferred(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read files with schema inference, which takes an extra pass. Intended for exploration."""
    return _load_csv(spark, paths, inferSchema=True, enforceSchema=False)


def read_customer_file(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read a raw customer file as string columns, with a `row_id` that increases in file order.

    If the file has no `row_id`, it is derived from each row's position in its split at no extra
    cost. `paths` may include the headerless continuation files created when landing a large file.
    """
    continuation_paths = [
        path for path in _as_path_list(paths) if is_continuation(path)
    ]
    header_paths = [path for path in _as_path_list(paths) if not is_continuation(path)]
    records_df = read_csv(spark, header_paths, EXTRACT_SCHEMA)
    require_columns(records_df.columns, CUSTOMER_COLUMNS, "the customer file")
    if not continuation_paths:
        return _with_row_id(records_df)
    continuation_df = _load_csv(
        spark, continuation_paths, schema=records_df.schema, header=False
    )
    return _with_row_id(records_df).union(_with_row_id(continuation_df))


def _with_row_id(df: DataFrame) -> DataFrame:
    if ROW_ID in df.columns:
        return df
    row_position = struct(
        "_metadata.file_name",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    return df.withColumn(ROW_ID, row_position)


def _as_path_list(paths: Paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def _load_csv(spark: SparkSession, paths: Paths, **options) -> DataFrame:
    path_list = _as_path_list(paths)
    hidden_paths = [
        path for path in path_list if PurePosixPath(path).name.startswith("_")
    ]
    if hidden_paths:
        raise MissingInputError(
            f"Spark would skip {hidden_paths[0]}, as its name starts with an underscore"
        )
    try:
        return spark.read.csv(path_list, **(CSV_DIALECT | options))
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise MissingInputError(f"no CSV file at {paths}") from error
        raise
