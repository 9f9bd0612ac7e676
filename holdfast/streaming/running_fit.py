"""Incremental fitting of scaling ranges and category lists as new files arrive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    explode_outer,
    isnotnull,
    lit,
    sort_array,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from holdfast.features.roles import CUSTOMER_ROLES
from holdfast.functions.arrays import explode_rows
from holdfast.operators.dedup import deduplicate_within_drops, keep_last
from holdfast.schema import CATEGORIES, DOUBLE, MEASURES, STRING, TIMESTAMP_NTZ, struct
from holdfast.scratch import materialize
from holdfast.sinks.append_table import ParquetTable
from holdfast.streaming.plumbing import StreamRun

FIT_SCHEMA = struct(
    drop_ts=TIMESTAMP_NTZ,
    column_name=STRING,
    min_value=DOUBLE,
    max_value=DOUBLE,
    categories=ArrayType(STRING),
)
_BOUND_AGGREGATES = {"min_value": F.min, "max_value": F.max}


class RunningFit:
    """Persists the cumulative fit as of each drop, with one row per drop and column."""

    def __init__(self, spark: SparkSession, path: str):
        self._history = ParquetTable(spark, path, FIT_SCHEMA)

    def start(self, drops: DataFrame, stream_run: StreamRun) -> StreamingQuery:
        """Update the latest stored fit from a stream of complete drops, in arrival order."""

        def process_batch(batch_df: DataFrame, load_id: str) -> None:
            self._history.append(extend_fit(self.latest(), batch_df), load_id)

        return stream_run.each_batch(drops, "running_fit", process_batch)

    def read(self) -> DataFrame:
        """Return the fit history for all processed drops."""
        return self._history.read()

    def latest(self) -> DataFrame:
        """Return the latest fit for each column."""
        return keep_last(self.read(), ["column_name"], "drop_ts")


def extend_fit(fit: DataFrame, drops: DataFrame) -> DataFrame:
    """Return the cumulative fit as of each drop, extending `fit` without rereading earlier drops.

    Each drop is aggregated to one row per column before computing the running min and max. Each
    category is collected once with its first-seen timestamp, however many drops contain it.
    """
    null_number = lit(None).cast("double")
    null_category = lit(None).cast("string")
    unpivot_rows = [
        {
            "column_name": name,
            "number": CUSTOMER_ROLES.model_value(name),
            "category": null_category,
        }
        for name in MEASURES
    ] + [
        {"column_name": name, "number": null_number, "category": col(name)}
        for name in CATEGORIES
    ]
    previous_stats = fit.select(
        "column_name", explode_outer("categories").alias("category"), *_BOUND_AGGREGATES
    )
    stats = materialize(
        deduplicate_within_drops(drops, [*MEASURES, *CATEGORIES])
        .select("drop_ts", explode_rows(unpivot_rows))
        .groupBy("drop_ts", "column_name", "category")
        .agg(F.min("number").alias("min_value"), F.max("number").alias("max_value"))
        .unionByName(previous_stats, allowMissingColumns=True)
    )
    # Rows from the previous fit have a null drop_ts, which sorts first when wrapped in a struct.
    arrival_key = F.struct("drop_ts")
    first_seen = (
        stats.dropna(subset="category")
        .groupBy("column_name", "category")
        .agg(F.min(arrival_key).alias("since"))
        .groupBy("column_name")
        .agg(sort_array(collect_list(F.struct("category", "since"))).alias("firsts"))
    )
    seen_categories = coalesce(
        F.filter("firsts", lambda x: x.since <= arrival_key).category, array()
    )
    running_window = Window.partitionBy("column_name").orderBy(
        asc_nulls_first("drop_ts")
    )
    return (
        stats.groupBy("drop_ts", "column_name")
        .agg(
            *[
                agg_fn(agg_fn(name)).over(running_window).alias(name)
                for name, agg_fn in _BOUND_AGGREGATES.items()
            ]
        )
        .filter(isnotnull("drop_ts"))
        .join(first_seen, "column_name", "left")
        .withColumn(
            "categories", when(col("column_name").isin(*CATEGORIES), seen_categories)
        )
        .select(*FIT_SCHEMA.names)
    )
