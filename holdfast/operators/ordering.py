"""Exact ranks, running sums, lag/lead and quantiles over groups too large for one task.

A window sorts each group in a single task. These operators first range-partition the ordering
column into slices of roughly equal size. Windows run within each slice, and a summary with one
row per slice carries state across slice boundaries. The boundaries only affect load balancing,
not the result.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    exists,
    floor,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from holdfast.functions.arrays import count_below
from holdfast.operators.skew import broadcast_if_small, find_hot_keys
from holdfast.session import get_parallelism

SLICE = "_slice"

# Slices are hash-partitioned across tasks, so several per task are needed to balance the load.
SLICES_PER_TASK = 4


def compute_slice_boundaries(
    df: DataFrame, value: Column, slices_per_task: int = SLICES_PER_TASK
) -> list:
    """Return ascending boundaries that split `df` by `value` into slices of roughly equal size."""
    n_slices = slices_per_task * get_parallelism(df.sparkSession)
    values_df = df.select(value.alias("value")).dropna()
    if isinstance(values_df.schema[0].dataType, NumericType):
        probabilities = [i / n_slices for i in range(1, n_slices)]
        return sorted(
            set(values_df.approxQuantile("value", probabilities, 0.25 / n_slices))
        )
    partitions = values_df.repartitionByRange(n_slices, "value").groupBy(
        spark_partition_id()
    )
    return sorted(
        row.cut for row in partitions.agg(F.max("value").alias("cut")).collect()
    )


@dataclass(frozen=True)
class SlicedOrder:
    """Window operations over groups sorted ascending by one column and split across tasks.

    Attributes:
        group: The grouping columns. They must not contain nulls.
        order: The ordering column. It must be unique within a group.
        slice_no: A row's slice index. It must be non-decreasing in `order` within a group.
        is_split: A predicate for groups that may span multiple slices, or None if none do.
    """

    group: Sequence[str]
    order: str
    slice_no: Column
    is_split: Column | None

    @classmethod
    def for_all_groups(
        cls, df: DataFrame, group: Sequence[str], order: str
    ) -> "SlicedOrder":
        """Slice every group using boundaries computed from `df`. Best for a few large groups."""
        value = col(order)
        return cls(
            group,
            order,
            count_below(value, compute_slice_boundaries(df, value)),
            lit(True),
        )

    @classmethod
    def for_hot_keys(
        cls, df: DataFrame, key: str, order: str, slice_by: Column
    ) -> "SlicedOrder":
        """Slice only the hot keys in `df`. `slice_by` is a number that increases with `order`."""
        hot_keys = find_hot_keys(df, key)
        if not hot_keys:
            return cls([key], order, lit(0), None)
        is_hot = col(key).isin(hot_keys)
        boundaries = compute_slice_boundaries(df.filter(is_hot), slice_by)
        return cls(
            [key],
            order,
            when(is_hot, count_below(slice_by, boundaries)).otherwise(0),
            is_hot,
        )

    def with_running_sums(self, df: DataFrame, **exprs: Column) -> DataFrame:
        """Add a per-group running sum of each named expression, including the current row."""
        running_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        prior_slices = self._across_slices().rowsBetween(Window.unboundedPreceding, -1)
        return self._stitch(
            df,
            local={
                name: F.sum(expr).over(running_window) for name, expr in exprs.items()
            },
            carried={
                name: F.sum(F.sum(expr)).over(prior_slices)
                for name, expr in exprs.items()
            },
            combine=lambda local, carried: local + coalesce(carried, lit(0)),
        )

    def with_neighbours(
        self, df: DataFrame, previous: Column, following: Column
    ) -> DataFrame:
        """Add `previous` (lag) and `following` (lead) columns within each group.

        Neither expression may be null, since null marks the start or end of a group.
        """
        within_slice = self._within_slice()
        across_slices = self._across_slices()
        return self._stitch(
            df,
            local={
                "previous": lag(previous).over(within_slice),
                "following": lead(following).over(within_slice),
            },
            carried={
                "previous": lag(max_by(previous, self.order)).over(across_slices),
                "following": lead(min_by(following, self.order)).over(across_slices),
            },
            combine=coalesce,
        )

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.group, SLICE).orderBy(self.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.group).orderBy(SLICE)

    def _stitch(
        self,
        df: DataFrame,
        local: dict[str, Column],
        carried: dict[str, Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        # Keep the slice column in the result so that a subsequent step can reuse the shuffle.
        if SLICE not in df.columns:
            df = df.withColumn(SLICE, self.slice_no)
        if self.is_split is None:
            return df.withColumns(local)
        join_keys = [*self.group, SLICE]
        summary_df = (
            df.filter(self.is_split)
            .groupBy(*join_keys)
            .agg(*[expr.alias(name) for name, expr in carried.items()])
            .select(*join_keys, struct(*carried).alias("_carried"))
        )
        combined_columns = {
            name: combine(col(name), col("_carried")[name]) for name in local
        }
        joined_df = df.withColumns(local).join(
            broadcast_if_small(summary_df), join_keys, "left"
        )
        return joined_df.withColumns(combined_columns).drop("_carried")


def with_rank(
    df: DataFrame, value: Column, salt_col: str, output_col: str
) -> tuple[DataFrame, int]:
    """Return `df` with a global ascending SQL RANK by `value`, along with the total row count.

    `df` is scanned three times, so it should be materialized, and `value` must not be null.
    A heavily tied value always becomes a boundary. Its rows get a dedicated slice and, since they
    share a rank, are salted by `salt_col` to avoid skew.
    """
    boundaries = compute_slice_boundaries(df, value)
    sliced_df = df.withColumn(
        SLICE, 2 * count_below(value, boundaries) + value.isin(boundaries).cast("int")
    )
    slice_sizes = dict(sliced_df.groupBy(SLICE).count().collect())
    offsets = list(
        accumulate(
            (slice_sizes.get(i, 0) for i in range(2 * len(boundaries) + 1)), initial=0
        )
    )
    salt = when(col(SLICE) % 2 == 1, F.hash(salt_col))
    rank_in_slice = F.rank().over(Window.partitionBy(SLICE, salt).orderBy(value))
    rank = lit(offsets).cast("array<bigint>")[col(SLICE)] + rank_in_slice
    return sliced_df.withColumn(output_col, rank).drop(SLICE), offsets[-1]


def exact_quantiles(
    df: DataFrame, group_col: str, value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per group with the named, linearly interpolated quantiles of `value_col`.

    `value_col` must not contain nulls. Per-slice counts identify the slices containing the quantile
    positions. Only those are shuffled and sorted, with ties pre-aggregated; Spark's `percentile`
    would hold an entire group in memory.
    """
    value = col(value_col)
    sliced_df = df.select(
        group_col,
        value_col,
        count_below(value, compute_slice_boundaries(df, value)).alias(SLICE),
    )
    group_window = Window.partitionBy(group_col)
    positions = {
        name: quantile * (col("n_group") - 1) for name, quantile in quantiles.items()
    }
    target_positions = array(
        *[round_func(pos) for pos in positions.values() for round_func in (floor, ceil)]
    )

    def contains_position(position: Column) -> Column:
        return (col("start") <= position) & (position < col("start") + col("count"))

    target_slices_df = (
        sliced_df.groupBy(group_col, SLICE)
        .count()
        .withColumn("n_group", F.sum("count").over(group_window))
        .withColumn(
            "start", F.sum("count").over(group_window.orderBy(SLICE)) - col("count")
        )
        .filter(exists(target_positions, contains_position))
        .select(group_col, SLICE, "n_group", col("start").alias("slice_start"))
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(group_col, SLICE).orderBy(value_col)
    )
    value_counts_df = (
        sliced_df.join(broadcast_if_small(target_slices_df), [group_col, SLICE])
        .groupBy(group_col, SLICE, "n_group", "slice_start", value_col)
        .count()
        .withColumn("start", col("slice_start") + cumulative_count - col("count"))
    )

    def interpolate(position: Column) -> Column:
        lower = F.max(when(contains_position(floor(position)), value))
        upper = F.max(when(contains_position(ceil(position)), value))
        return lower + (upper - lower) * F.max(position - floor(position))

    return value_counts_df.groupBy(group_col).agg(
        *[interpolate(position).alias(name) for name, position in positions.items()]
    )
