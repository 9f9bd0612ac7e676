"""Reports on past scoring runs: summary statistics, label transitions and accuracy."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lag,
    lead,
    posexplode,
    struct,
    to_date,
    try_divide,
    unix_date,
    when,
)

from holdfast.functions.sketches import distinct_sketch
from holdfast.functions.times import days
from holdfast.history import (
    HORIZON_DAYS,
    get_labels_per_run,
    filter_valid_reviews,
    filter_valid_scores,
)
from holdfast.operators.ordering import exact_quantiles
from holdfast.schema import KEY, PREDICTION, PROBABILITY


def run_summary(runs: DataFrame) -> DataFrame:
    """Compute row, customer and predicted churn counts and exact probability statistics per run."""
    valid_score = when(col(PROBABILITY).between(0, 1), col(PROBABILITY))
    totals_df = runs.groupBy("run_ts").agg(
        count("*").alias("n_rows"),
        count_distinct(KEY).alias("n_customers"),
        count_if(col(PREDICTION) == 1).alias("n_churn"),
        count(valid_score).alias("n_scored"),
        avg(valid_score).alias("mean_probability"),
    )
    quantile_levels = {"median_probability": 0.5, "p90_probability": 0.9}
    quantiles_df = exact_quantiles(
        filter_valid_scores(runs), "run_ts", PROBABILITY, quantile_levels
    )
    return totals_df.join(quantiles_df, "run_ts", "left")


def estimate_customers_scored(runs: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct counts of scored customers.

    One HyperLogLog sketch is built per day, so the windows only merge one row per day.
    """
    date_window = Window.orderBy(unix_date("run_date"))

    def estimate_distinct(start_offset: int) -> Column:
        merged_sketch = hll_union_agg("customers").over(
            date_window.rangeBetween(start_offset, 0)
        )
        return hll_sketch_estimate(merged_sketch)

    return (
        runs.groupBy("run_ts")
        .agg(distinct_sketch(col(KEY)).alias("customers"))
        .groupBy(to_date("run_ts").alias("run_date"))
        .agg(
            count("*").cast("int").alias("n_runs"),
            hll_union_agg("customers").alias("customers"),
        )
        .select(
            "run_date",
            "n_runs",
            hll_sketch_estimate("customers").alias("approx_day"),
            estimate_distinct(-6).alias("approx_week"),
            estimate_distinct(Window.unboundedPreceding).alias("approx_total"),
        )
    )


def label_transitions(runs: DataFrame) -> DataFrame:
    """Count label transitions per run, relative to each customer's previous label."""
    previous_label = lag("label").over(Window.partitionBy(KEY).orderBy("run_ts"))

    def count_transitions(from_label: int, to_label: int) -> Column:
        return count_if((col("previous") == from_label) & (col("label") == to_label))

    return (
        get_labels_per_run(runs)
        .withColumn("previous", previous_label)
        .groupBy("run_ts")
        .agg(
            count_if(isnull("previous")).alias("n_first"),
            count_transitions(0, 1).alias("n_became_risky"),
            count_transitions(1, 0).alias("n_recovered"),
            count_transitions(1, 1).alias("n_still_risky"),
            count_transitions(0, 0).alias("n_still_safe"),
        )
    )


def risk_streaks(runs: DataFrame, min_runs: int = 3) -> DataFrame:
    """Find streaks of at least `min_runs` consecutive 1 labels within each customer's own runs.

    Uses gaps and islands: the running count of 0 labels is constant within a streak, so it serves
    as the streak ID.
    """
    customer_window = Window.partitionBy(KEY)
    ordered_window = customer_window.orderBy("run_ts")
    return (
        get_labels_per_run(runs)
        .withColumns(
            {
                "streak": F.sum(1 - col("label")).over(ordered_window),
                "is_latest": lead("run_ts").over(ordered_window).isNull(),
            }
        )
        .filter(col("label") == 1)
        .groupBy(KEY, "streak")
        .agg(
            F.min("run_ts").alias("first_run_ts"),
            F.max("run_ts").alias("last_run_ts"),
            count("*").cast("int").alias("n_runs"),
            bool_or("is_latest").alias("is_ongoing"),
        )
        .filter(col("n_runs") >= min_runs)
        .drop("streak")
    )


def run_accuracy(
    runs: DataFrame, reviews: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Evaluate each run's labels against the outcomes observed within the horizon after the run.

    To avoid a range join between runs and reviews, time is bucketed into periods of `horizon_days`.
    A horizon then spans the end of the run's period and the start of the next. It contains a review
    if and only if it contains the last review of the run's period or the first of the next.
    """

    def to_period(timestamp_col: str) -> Column:
        return floor(unix_date(to_date(timestamp_col)) / horizon_days)

    def get_review_bounds(churned: int) -> Column:
        observed_at = when(col("churned") == churned, col("observed_at"))
        return struct(
            F.max(when(col("periods_ahead") == 0, observed_at)).alias("last_here"),
            F.min(when(col("periods_ahead") == 1, observed_at)).alias("first_next"),
        )

    def within_horizon(bounds: Column) -> Column:
        run_ts = col("run_ts")
        return (bounds["last_here"] > run_ts) | (
            bounds["first_next"] <= run_ts + days(horizon_days)
        )

    def count_outcomes(label: int, outcome: int) -> Column:
        return count_if((col("label") == label) & (col("outcome") == outcome))

    periods = array(to_period("observed_at"), to_period("observed_at") - 1)
    review_bounds_df = (
        filter_valid_reviews(reviews)
        .filter(isnotnull("observed_at"))
        .select("*", posexplode(periods).alias("periods_ahead", "period"))
        .groupBy(KEY, "period")
        .agg(get_review_bounds(1).alias("gone"), get_review_bounds(0).alias("stayed"))
    )
    outcome = when(within_horizon(col("gone")), 1).when(
        within_horizon(col("stayed")), 0
    )
    tp = count_outcomes(1, 1)
    fp = count_outcomes(1, 0)
    fn = count_outcomes(0, 1)
    return (
        get_labels_per_run(runs)
        .withColumn("period", to_period("run_ts"))
        .join(review_bounds_df, [KEY, "period"], "left")
        .withColumn("outcome", outcome)
        .groupBy("run_ts")
        .agg(
            tp.alias("tp"),
            fp.alias("fp"),
            fn.alias("fn"),
            count_outcomes(0, 0).alias("tn"),
            count_if(isnull("outcome")).alias("n_unknown"),
            try_divide(tp, tp + fp).alias("precision_rate"),
            try_divide(tp, tp + fn).alias("recall_rate"),
        )
    )
