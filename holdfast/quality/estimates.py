"""Approximate profiling with fixed-size sketches, which keep shuffle volume minimal."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hll_sketch_estimate, percentile_approx

from holdfast.features.roles import CUSTOMER_ROLES
from holdfast.functions.arrays import explode_rows
from holdfast.functions.sketches import distinct_sketch
from holdfast.operators.skew import count_heavy_hitters
from holdfast.schema import KEY, LONG, MEASURES, STRING, struct
from holdfast.session import create_local_df

# Columns with more distinct values than this should not be one-hot encoded.
HIGH_CARDINALITY_THRESHOLD = 100

PERCENTILES = (1, 25, 50, 75, 99)

# Limits a percentile's rank error to 1/2000 of the row count.
PERCENTILE_ACCURACY = 2000


def estimate_column_cardinality(
    df: DataFrame, group_column: str, columns: Sequence[str]
) -> DataFrame:
    """Estimate each column's distinct count per group and flag high-cardinality columns."""
    agg_exprs = [
        F.struct(
            count(name).alias("n_values"),
            hll_sketch_estimate(distinct_sketch(col(name))).alias("approx_distinct"),
        ).alias(name)
        for name in columns
    ]
    return (
        df.groupBy(group_column)
        .agg(*agg_exprs)
        .unpivot(group_column, list(columns), "column_name", "figures")
        .select(group_column, "column_name", "figures.*")
        .withColumn("too_wide", col("approx_distinct") > HIGH_CARDINALITY_THRESHOLD)
    )


def estimate_measure_percentiles(
    drops_df: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of each measure per drop to reveal outliers before scaling."""
    quantiles = [pct / 100 for pct in percentiles]
    agg_exprs = [
        F.struct(
            count(name).alias("n"),
            percentile_approx(name, quantiles, PERCENTILE_ACCURACY).alias("found"),
        ).alias(name)
        for name in MEASURES
    ]
    exploded_percentiles = explode_rows(
        {
            "column_name": name,
            "pct": pct,
            "n_values": col(name)["n"],
            "approx_value": col(name)["found"][position],
        }
        for name in MEASURES
        for position, pct in enumerate(percentiles)
    )
    return (
        drops_df.withColumns(
            {name: CUSTOMER_ROLES.model_value(name) for name in MEASURES}
        )
        .groupBy("drop_ts")
        .agg(*agg_exprs)
        .select("drop_ts", exploded_percentiles)
    )


def find_frequent_customer_ids(
    records_df: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Find IDs, including null, in at least `min_share` of all records. Most are placeholders."""
    counts, n_total = count_heavy_hitters(records_df, KEY, min_share)
    rows = [(customer_id, n_rows, n_total) for customer_id, n_rows in counts.items()]
    schema = struct(customerid=STRING, approx_rows=LONG, n_total=LONG)
    return create_local_df(records_df.sparkSession, rows, schema)
