"""Drift metrics for model inputs and scores."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    log,
    posexplode,
    struct,
    zeroifnull,
)

from holdfast.features.roles import CUSTOMER_ROLES
from holdfast.functions.numbers import floor_as_double
from holdfast.history import filter_valid_scores
from holdfast.operators.dedup import deduplicate_within_drops
from holdfast.operators.ordering import SlicedOrder
from holdfast.operators.skew import broadcast_if_small
from holdfast.schema import CATEGORIES, PROBABILITY
from holdfast.scratch import materialize

BIN_WIDTHS = {"tenure": 6, "monthlycharges": 10, "totalcharges": 500}

# Lower bound on a bin's share, to avoid log(0).
MIN_BIN_SHARE = 0.0001


def population_stability(extract_df: DataFrame, drops_df: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) of each category and measure column per drop.

    The extract is the baseline. To avoid cross joining drops with baseline bins, start from the
    PSI of a drop with none of those bins, then correct for the bins that the drop does have.
    """
    counts_df = materialize(
        _bin_counts(drops_df.unionByName(extract_df, allowMissingColumns=True))
    )
    totals_df = counts_df.groupBy("source", "column_name").agg(
        F.sum("count").alias("total")
    )
    share = greatest(col("count") / col("total"), lit(MIN_BIN_SHARE))
    shares_df = counts_df.join(
        broadcast_if_small(totals_df), ["source", "column_name"]
    ).select("source.drop_ts", "column_name", "bin", share.alias("p"))
    baseline_df = shares_df.filter(isnull("drop_ts")).select(
        "column_name", "bin", col("p").alias("q")
    )

    def psi_term(p: Column, q: Column) -> Column:
        return (p - q) * log(p / q)

    q = coalesce("q", lit(MIN_BIN_SHARE))
    min_share = lit(MIN_BIN_SHARE)
    initial_psi_df = baseline_df.groupBy("column_name").agg(
        count("*").alias("n_base_bins"), F.sum(psi_term(min_share, q)).alias("start")
    )
    return (
        shares_df.filter(isnotnull("drop_ts"))
        .join(baseline_df, ["column_name", "bin"], "left")
        .groupBy("drop_ts", "column_name")
        .agg(
            count_if(isnull("q")).alias("n_new_bins"),
            F.sum(psi_term(col("p"), q) - psi_term(min_share, q)).alias("correction"),
        )
        .join(initial_psi_df, "column_name", "left")
        .select(
            "drop_ts",
            "column_name",
            (zeroifnull("n_base_bins") + col("n_new_bins")).cast("int").alias("n_bins"),
            greatest(zeroifnull("start") + col("correction"), lit(0.0)).alias("psi"),
        )
    )


def score_drift(runs_df: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between consecutive scored runs.

    Each score is counted once for its own run and once as the baseline for the next run.
    Cumulative counts over the combined scores then give both empirical CDFs at every score.
    """
    scores_df = filter_valid_scores(runs_df).select("run_ts", PROBABILITY)
    # An unpartitioned window is safe here because its input has only one row per run.
    run_window = Window.orderBy("run_ts")
    run_stats_df = broadcast_if_small(
        scores_df.groupBy("run_ts")
        .agg(count("*").alias("n_scores"))
        .withColumns(
            {
                "previous_run_ts": lag("run_ts").over(run_window),
                "n_previous": lag("n_scores").over(run_window),
                "next_run_ts": lead("run_ts").over(run_window),
            }
        )
    )
    score_counts_df = (
        scores_df.join(run_stats_df, "run_ts")
        .select(
            PROBABILITY,
            posexplode(array("run_ts", "next_run_ts")).alias("role", "run_ts"),
        )
        .filter(isnotnull("run_ts"))
        .groupBy("run_ts", PROBABILITY)
        .agg(count_if(col("role") == 0).alias("n_now"), F.sum("role").alias("n_before"))
    )
    cumulative_df = SlicedOrder.for_all_groups(
        scores_df, ["run_ts"], PROBABILITY
    ).with_running_sums(score_counts_df, now=col("n_now"), before=col("n_before"))
    cdf_diff = F.abs(col("now") / col("n_scores") - col("before") / col("n_previous"))
    return (
        cumulative_df.join(run_stats_df, "run_ts")
        .filter(isnotnull("previous_run_ts"))
        .groupBy("run_ts", "previous_run_ts", "n_scores", "n_previous")
        .agg(F.max(cdf_diff).alias("ks_distance"))
    )


def _bin_counts(records_df: DataFrame) -> DataFrame:
    """Count deduplicated rows per source, column and bin.

    `source` and `bin` are structs so that joins on them are null-safe.
    """
    bin_positions = {
        name: CUSTOMER_ROLES.number(name) / width for name, width in BIN_WIDTHS.items()
    }
    bin_structs = {
        **{name: struct(name, lit(None)) for name in CATEGORIES},
        **{name: struct(lit(None), floor_as_double(col(name))) for name in BIN_WIDTHS},
    }
    bins = {
        name: expr.cast("struct<category:string,step:double>")
        for name, expr in bin_structs.items()
    }
    return (
        deduplicate_within_drops(records_df, list(bins))
        .withColumns(bin_positions)
        .withColumns(bins)
        .unpivot("drop_ts", list(bins), "column_name", "bin")
        .groupBy("drop_ts", "column_name", "bin.category", "bin.step")
        .count()
        .select(
            struct("drop_ts").alias("source"),
            "column_name",
            struct("category", "step").alias("bin"),
            "count",
        )
    )
