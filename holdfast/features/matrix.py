"""Convert a prepared feature table to numeric model inputs. Missing values are null."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, isnotnull
from pyspark.sql.types import FractionalType

from holdfast.errors import require_columns
from holdfast.functions.arrays import all_of, total
from holdfast.functions.numbers import finite_or_null, parse_number
from holdfast.functions.text import named, recode
from holdfast.schema import KEY, STRING


def feature_names(features_df: DataFrame) -> list[str]:
    """Return all non-key column names in table order. Raise if the key column is missing."""
    require_columns(features_df.columns, [KEY], "the feature table")
    return [name for name in features_df.columns if name.lower() != KEY]


def feature_values(features_df: DataFrame, names: Sequence[str]) -> list[Column]:
    """Cast the named columns to double. Null, non-finite and non-numeric values yield null."""
    require_columns(features_df.columns, names, "the feature table")
    types = {field.name.lower(): field.dataType for field in features_df.schema}

    def to_double(name: str) -> Column:
        column = named(name)
        data_type = types[name.lower()]
        if data_type == STRING:
            return recode(column, {"0": 0.0, "1": 1.0}, parse_number(column))
        double_col = column.cast("double")
        return (
            finite_or_null(double_col)
            if isinstance(data_type, FractionalType)
            else double_col
        )

    return [to_double(name) for name in names]


def build_feature_matrix(features_df: DataFrame) -> DataFrame:
    """Return the key, a `features` array of all other columns, and its missing-value count."""
    values = feature_values(features_df, feature_names(features_df))
    return features_df.select(
        KEY,
        array(*values).alias("features"),
        total(value.isNull().cast("int") for value in values).alias("n_missing"),
    )


def filter_complete_rows(features_df: DataFrame) -> DataFrame:
    """Keep rows with no missing features and parse string features as numbers."""
    names = feature_names(features_df)
    values = dict(zip(names, feature_values(features_df, names)))
    parsed_cols = {
        name: values[name]
        for name in names
        if features_df.schema[name].dataType == STRING
    }
    return features_df.filter(all_of(map(isnotnull, values.values()))).withColumns(
        parsed_cols
    )


def compute_feature_means(complete_df: DataFrame, names: Sequence[str]) -> list[float]:
    """Return the mean of each named feature, or zeros if the DataFrame is empty."""
    means = complete_df.agg(*[avg(named(name)) for name in names]).first()
    return [mean or 0.0 for mean in means]
