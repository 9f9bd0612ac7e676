"""Exact profiling of raw string columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    struct,
    when,
)

from holdfast.functions.numbers import DECIMAL_PATTERN, is_finite
from holdfast.functions.text import is_blank
from holdfast.operators.padding import fill_missing_groups

# Ordered from narrowest to widest. A column gets the widest type required by any of its values.
CANDIDATE_TYPES = ("int", "bigint", "double", "string")


def infer_types(df: DataFrame, group_column: str, columns: Sequence[str]) -> DataFrame:
    """Infer the narrowest type that fits all values of each column per group.

    `n_not_numeric` reveals when a few invalid values cause a numeric column to be typed as string.
    """
    value, type_rank = col("value"), col("width")
    int_rank, bigint_rank, double_rank, string_rank = range(len(CANDIDATE_TYPES))
    bigint_value = when(value.rlike(r"^[+-]?[0-9]+\z"), value.try_cast("bigint"))
    required_rank = (
        when(value.isNull(), None)
        # Signs, decimal points and digits sort before ":", so alphabetic values skip the regex.
        .when((value >= ":") | ~value.rlike(rf"^{DECIMAL_PATTERN}\z"), string_rank)
        .when(bigint_value.try_cast("int").isNotNull(), int_rank)
        .when(bigint_value.isNotNull(), bigint_rank)
        .when(is_finite(value.try_cast("double")), double_rank)
        .otherwise(string_rank)
    )
    return (
        df.unpivot(group_column, list(columns), "column_name", "value")
        .withColumn("width", required_rank)
        .groupBy(group_column, "column_name")
        .agg(
            lit(list(CANDIDATE_TYPES))[
                coalesce(F.max(type_rank), lit(string_rank))
            ].alias("inferred_type"),
            count(type_rank).alias("n_values"),
            count_if(type_rank == string_rank).alias("n_not_numeric"),
        )
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's null, blank and distinct counts, maximum length and mode.

    All statistics are derived from one table of value counts, so the input is scanned once.
    """
    value, frequency = col("value"), col("count")
    most_frequent = F.min(
        when(value.isNotNull(), struct((-frequency).alias("rarity"), value))
    )
    profiles_df = (
        df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(
            F.sum(when(value.isNull(), frequency)).alias("n_null"),
            F.sum(when(is_blank(value), frequency)).alias("n_blank"),
            count(value).alias("n_distinct"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            (-most_frequent["rarity"]).alias("top_count"),
        )
    )
    count_columns = ["n_null", "n_blank", "n_distinct", "top_count"]
    return fill_missing_groups(profiles_df, "column_name", columns, zero=count_columns)
