"""Report a table's categories and the one-hot indicator columns they would produce."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    count,
    format_string,
    lit,
    translate,
)

from holdfast.functions.text import ascii_lower
from holdfast.operators.ordering import with_rank
from holdfast.scratch import materialize


def indicator_name(column_name: Column, category: Column) -> Column:
    """Build the column_value indicator name, replacing spaces in the value with underscores.

    Name collisions are not resolved here. Null input yields null.
    """
    return concat(column_name, lit("_"), translate(category, " ", "_"))


def build_category_vocabulary(
    deduped_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each category with its count, indicator index and name, and a name collision flag.

    Unlike `FeatureFit`, the result stays distributed, so it can also profile high-cardinality
    columns with millions of values.
    """
    counts_df = materialize(
        deduped_df.unpivot([], list(columns), "column_name", "category")
        .filter(col("category").isNotNull())
        .groupBy("column_name", "category")
        .agg(count("*").alias("n_customers"))
    )
    column_position = array_position(lit(list(columns)), col("column_name"))
    sort_key = format_string("%06d%s", column_position, "category")
    ranked_df, _ = with_rank(counts_df, sort_key, "category", "rank")
    name = indicator_name(col("column_name"), col("category"))
    return ranked_df.select(
        "column_name",
        "category",
        (col("rank") - 1).cast("int").alias("indicator_no"),
        name.alias("indicator_name"),
        (count("*").over(Window.partitionBy(ascii_lower(name))) > 1).alias(
            "name_clash"
        ),
        "n_customers",
    )
