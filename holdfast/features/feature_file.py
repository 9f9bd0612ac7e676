"""Read and write the feature CSV with minimal overhead per one-hot indicator.

Indicators come last on each line and take two bytes each. They are written as a single string and
read by offset, which avoids adding thousands of columns to the query plan.
"""

import csv
import io
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    from_csv,
    length,
    lit,
    repeat,
    split,
    substring,
    to_csv,
)

from holdfast import storage
from holdfast.features.fit import FeatureFit
from holdfast.schema import DOUBLE, FEATURES, STRING, struct
from holdfast.sinks.files import write_lines
from holdfast.sources.csv_files import (
    CSV_DIALECT,
    read_csv,
    store_schema,
    read_stored_schema,
)

# Sidecar stored next to the part files. Spark ignores file names that start with an underscore.
_FIT_FILE = "_fit.json"

# Read flags as doubles because other tools write 1.0 in columns that contain nulls.
_STANDARD_SCHEMA = struct(customerid=STRING, **dict.fromkeys(FEATURES, DOUBLE))


def write_feature_file(deduped_df: DataFrame, fit: FeatureFit, path: str) -> int:
    """Featurize raw records, overwrite `path` as a CSV with a header, and return the row count."""
    spark = deduped_df.sparkSession
    plain_cols = fit.plain_features()
    indicator_csv = fit.indicator_cells(lambda n: repeat(lit(",0"), n), lit(",1"))
    line = concat(to_csv(F.struct(*plain_cols), CSV_DIALECT), indicator_csv)
    n_rows = write_lines(
        fit.with_category_numbers(deduped_df).select(line), _format_header(fit), path
    )
    store_schema(spark, path, deduped_df.select(*plain_cols).schema)
    fit.save(spark, storage.join(path, _FIT_FILE))
    return n_rows


def load_feature_fit(spark: SparkSession, path: str) -> FeatureFit | None:
    """Load the fit saved with a feature file, or return None for an externally produced file."""
    fit_path = storage.join(path, _FIT_FILE)
    has_fit = storage.is_folder(spark, path) and storage.exists(spark, fit_path)
    return FeatureFit.load(spark, fit_path) if has_fit else None


def read_feature_file(
    spark: SparkSession,
    path: str,
    selected_indicators: Collection[str] | None = None,
    keep_spelling: bool = False,
) -> tuple[DataFrame, FeatureFit | None]:
    """Read a feature CSV and return the typed DataFrame and its fit.

    If `selected_indicators` is given, all other indicators are skipped. Externally produced files
    are read by column name with the standard feature schema; `keep_spelling` preserves the case
    of their headers.
    """
    fit = load_feature_fit(spark, path)
    if fit is None:
        return read_csv(spark, path, _STANDARD_SCHEMA, keep_spelling), None
    indicator_cols = [
        substring("cells", 2 * position, 1)
        .cast("string")
        .cast("int")
        .alias(indicator.name)
        for position, indicator in enumerate(fit.indicators, start=1)
        if selected_indicators is None or indicator.name in selected_indicators
    ]
    return _read_feature_csv(spark, path, fit, indicator_cols), fit


def read_packed_features(spark: SparkSession, path: str) -> DataFrame:
    """Read `write_feature_file` output, packing all indicators into an `indicators` array."""
    fit = load_feature_fit(spark, path)
    indicator_values = F.slice(
        split(col("cells").cast("string"), ","), 2, len(fit.indicators)
    )
    return _read_feature_csv(
        spark, path, fit, [indicator_values.cast("array<int>").alias("indicators")]
    )


def _read_feature_csv(
    spark: SparkSession, path: str, fit: FeatureFit, indicator_cols: list[Column]
) -> DataFrame:
    schema = read_stored_schema(spark, path)
    line = col("value").cast("binary")
    n_indicator_bytes = 2 * len(fit.indicators)
    plain_csv = line.substr(lit(1), length(line) - n_indicator_bytes).cast("string")
    return (
        spark.read.text(path)
        .filter(col("value") != _format_header(fit))
        .select(
            from_csv(
                plain_csv, schema.toDDL(), CSV_DIALECT | {"mode": "FAILFAST"}
            ).alias("plain"),
            substring(line, -n_indicator_bytes, n_indicator_bytes).alias("cells"),
        )
        .select("plain.*", *indicator_cols)
    )


def _format_header(fit: FeatureFit) -> str:
    with io.StringIO() as buffer:
        names = [fit.spelled(fit.roles.key), *fit.feature_names]
        csv.writer(buffer, lineterminator="").writerow(names)
        return buffer.getvalue()
