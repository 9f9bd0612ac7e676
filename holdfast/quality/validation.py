"""Validate raw values and headers against the schema expected from billing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    sort_array,
    when,
)

from holdfast.features.roles import CUSTOMER_ROLES
from holdfast.functions.arrays import names_where
from holdfast.functions.numbers import parse_number
from holdfast.functions.text import is_blank
from holdfast.schema import CUSTOMER_COLUMNS, EXPECTED_CATEGORIES, KEY
from holdfast.sources.csv_lines import file_headers


def validity_rules() -> dict[str, Column]:
    """Return the validation predicate for each customer column. A null result counts as invalid."""
    tenure = parse_number(col("tenure"))
    total_charges = CUSTOMER_ROLES.text("totalcharges")
    return {
        KEY: ~is_blank(col(KEY)),
        "seniorcitizen": col("seniorcitizen").isin("0", "1"),
        **{name: ~CUSTOMER_ROLES.is_unmapped(name) for name in CUSTOMER_ROLES.codes},
        **{
            name: col(name).isin(*values)
            for name, values in EXPECTED_CATEGORIES.items()
        },
        "tenure": (tenure >= 0) & (tenure < 2**31),
        "monthlycharges": parse_number(col("monthlycharges")) >= 0,
        "totalcharges": total_charges.isNull()
        | (total_charges == "")
        | (parse_number(total_charges) >= 0),
    }


def bad_columns() -> Column:
    """Return an array of the columns that fail validation for a record, in schema order."""
    rules = validity_rules()
    return names_where(
        {name: ~rules[name].eqNullSafe(True) for name in CUSTOMER_COLUMNS}
    )


def find_unmapped_values(drops_df: DataFrame) -> DataFrame:
    """Report each unmapped flag or gender value with its row count, customer count and first drop."""
    encoded_columns = list(CUSTOMER_ROLES.codes)
    unmapped_values = {
        name: when(CUSTOMER_ROLES.is_unmapped(name), col(name))
        for name in encoded_columns
    }
    return (
        drops_df.withColumns(unmapped_values)
        .filter(coalesce(*encoded_columns).isNotNull())
        .unpivot([KEY, "drop_ts"], encoded_columns, "column_name", "raw_value")
        .filter(col("raw_value").isNotNull())
        .groupBy("column_name", "raw_value")
        .agg(
            count("*").alias("n_rows"),
            count_distinct(KEY).alias("n_customers"),
            F.min("drop_ts").alias("first_drop_ts"),
        )
    )


def header_report(lines_df: DataFrame) -> DataFrame:
    """Report how each file's header differs from the expected customer columns."""
    names = col("names")
    expected = lit(list(CUSTOMER_COLUMNS))
    duplicate_names = F.filter(
        names, lambda name, index: array_position(names, name) <= index
    )
    return file_headers(lines_df).select(
        "file_name",
        array_except(expected, names).alias("missing_columns"),
        sort_array(array_except(names, expected)).alias("unknown_columns"),
        sort_array(array_distinct(duplicate_names)).alias("repeated_columns"),
        array_contains(names, KEY).alias("has_key"),
        (names == expected).alias("is_standard"),
        (col("n_lines") - 1).alias("n_later_lines"),
    )
