"""Model evaluation against observed churn, and comparisons between models."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log,
    posexplode,
    rint,
    struct,
    try_divide,
)

from holdfast.features.group_ranges import with_drop_ranges
from holdfast.features.matrix import feature_values
from holdfast.history import with_outcome
from holdfast.models.base import OutputKind
from holdfast.models.layered import LayeredModel
from holdfast.models.scoring import (
    Ranges,
    materialize_deduplicated_inputs,
    stored_inputs,
)
from holdfast.operators.ordering import SlicedOrder
from holdfast.operators.padding import fill_missing_groups
from holdfast.schema import KEY, PROBABILITY, RISK_THRESHOLD
from holdfast.scratch import materialize

# Clip probabilities to [epsilon, 1 - epsilon] to keep the log loss finite.
LOG_LOSS_EPSILON = 1e-15


def score_with_outcomes(
    features: DataFrame, reviews: DataFrame, models: Sequence[LayeredModel]
) -> DataFrame:
    """Return model_name, churn_probability and outcome for each model and input row.

    Label-only models and rows missing a probability or outcome are excluded. Rows are scored
    before the join, so it shuffles a few probabilities per row instead of all features.
    """
    probability_models = [model for model in models if model.kind != OutputKind.LABEL]
    outputs = array(*[_output(features, model) for model in probability_models])
    model_names = lit([model.name for model in probability_models])
    return (
        with_outcome(features.select(KEY, outputs.alias("outputs")), reviews)
        .select(posexplode("outputs").alias("model_no", PROBABILITY), "outcome")
        .filter(isnotnull(PROBABILITY))
        .select(
            model_names[col("model_no")].alias("model_name"), PROBABILITY, "outcome"
        )
    )


def model_quality(scored_df: DataFrame, model_names: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC, log loss and Brier score for each named model.

    `scored_df` has the schema returned by `score_with_outcomes`. For AUC, each positive (churned)
    row outranks all negatives with a lower score and half of those with the same score. A running
    count gives this without a pairwise join.
    """
    p = col(PROBABILITY)
    n_pos = col("gone")
    n_neg = col("stayed")
    counts_df = materialize(
        scored_df.groupBy("model_name", PROBABILITY).agg(
            F.sum("outcome").alias("gone"), F.sum(1 - col("outcome")).alias("stayed")
        )
    )
    score_order = SlicedOrder.for_all_groups(counts_df, ["model_name"], PROBABILITY)
    clipped = greatest(least(p, lit(1 - LOG_LOSS_EPSILON)), lit(LOG_LOSS_EPSILON))
    n_rows = F.sum(n_pos + n_neg)
    metrics_df = (
        score_order.with_running_sums(counts_df, stayed_so_far=n_neg)
        .groupBy("model_name")
        .agg(
            n_rows.alias("n_rows"),
            F.sum(n_pos).alias("n_churned"),
            try_divide(
                F.sum(n_pos * (col("stayed_so_far") - n_neg / 2)),
                F.sum(n_pos).cast("double") * F.sum(n_neg),
            ).alias("auc"),
            (-F.sum(n_pos * log(clipped) + n_neg * log(1 - clipped)) / n_rows).alias(
                "log_loss"
            ),
            (F.sum(n_pos * (1 - p) * (1 - p) + n_neg * p * p) / n_rows).alias("brier"),
        )
    )
    return fill_missing_groups(
        metrics_df, "model_name", model_names, zero=["n_rows", "n_churned"]
    )


def threshold_sweep(scored_df: DataFrame) -> DataFrame:
    """Compute the confusion matrix and F1 at every whole-percent threshold.

    `scored_df` is the output of `score_with_outcomes` for one model. Each row is bucketed once, by
    the lowest threshold at which it is predicted negative. Running sums over the bucket counts
    give all the confusion matrices.
    """
    nearest_pct = rint(col(PROBABILITY) * 100)
    bucket = nearest_pct + (col(PROBABILITY) > nearest_pct / 100).cast("int")
    df = scored_df.select(
        greatest(least(bucket, lit(101)), lit(0)).alias("id"), "outcome"
    )
    threshold_window = Window.orderBy("threshold_pct")
    negative_window = threshold_window.rowsBetween(Window.unboundedPreceding, 0)
    positive_window = threshold_window.rowsBetween(1, Window.unboundedFollowing)
    tp, fp, fn = col("tp"), col("fp"), col("fn")
    return (
        df.unionByName(
            scored_df.sparkSession.range(0, 102, 1, 1), allowMissingColumns=True
        )
        .groupBy(col("id").cast("int").alias("threshold_pct"))
        .agg(
            count_if(col("outcome") == 1).alias("gone"),
            count_if(col("outcome") == 0).alias("stayed"),
        )
        .select(
            "threshold_pct",
            F.sum("gone").over(positive_window).alias("tp"),
            F.sum("stayed").over(positive_window).alias("fp"),
            F.sum("gone").over(negative_window).alias("fn"),
            F.sum("stayed").over(negative_window).alias("tn"),
        )
        .filter(col("threshold_pct") <= 100)
        .withColumn("f1", try_divide(2 * tp, 2 * tp + fp + fn))
    )


def calibration_gains(scored_df: DataFrame) -> DataFrame:
    """Compare predicted and observed churn per model in ten equal-width probability bands.

    `scored_df` is the output of `score_with_outcomes`. `captured_share` is the cumulative gain:
    the share of all churned customers in this band or a higher one.
    """
    band = least(floor(col(PROBABILITY) * 10), lit(9)).cast("int")
    model_window = Window.partitionBy("model_name")
    n_captured = F.sum("gone").over(model_window.orderBy(desc("band")))
    return (
        scored_df.groupBy("model_name", band.alias("band"))
        .agg(
            count("*").alias("n_rows"),
            avg(PROBABILITY).alias("mean_probability"),
            avg("outcome").alias("churn_rate"),
            F.sum("outcome").alias("gone"),
        )
        .withColumn(
            "captured_share", try_divide(n_captured, F.sum("gone").over(model_window))
        )
        .drop("gone")
    )


def model_agreement(features: DataFrame, models: Sequence[LayeredModel]) -> DataFrame:
    """Compute pairwise model agreement in a single pass, over the rows both models can score."""
    outputs = {model.name: col(f"output_{i}") for i, model in enumerate(models)}

    def compute_agreement(a: LayeredModel, b: LayeredModel) -> Column:
        abs_diff = F.abs(outputs[a.name] - outputs[b.name])
        label_a, label_b = (
            (outputs[model.name] > model.cutoff).cast("int") for model in (a, b)
        )
        label_bits = 2 * label_a + label_b
        is_comparable = OutputKind.LABEL not in (a.kind, b.kind)
        return struct(
            lit(a.name).alias("model_a"),
            lit(b.name).alias("model_b"),
            count(label_bits).alias("n_rows"),
            count_if(label_bits == 0b11).alias("n_both"),
            count_if(label_bits == 0b10).alias("n_only_a"),
            count_if(label_bits == 0b01).alias("n_only_b"),
            count_if(label_bits == 0b00).alias("n_neither"),
            (avg(abs_diff) if is_comparable else lit(None).cast("double")).alias(
                "mean_gap"
            ),
        )

    pairs = combinations(sorted(models, key=lambda model: model.name), 2)
    return (
        features.select(
            *[
                _output(features, model).alias(f"output_{i}")
                for i, model in enumerate(models)
            ]
        )
        .agg(array(*[compute_agreement(a, b) for a, b in pairs]).alias("pairs"))
        .select(inline("pairs"))
    )


def refit_shift(drops: DataFrame, model: LayeredModel) -> DataFrame:
    """Measure each drop's score shift when scaled by its own ranges instead of training ranges."""
    inputs_df, drop_ranges = with_drop_ranges(
        materialize_deduplicated_inputs(drops, model)
    )

    def score(ranges: Ranges | None) -> Column:
        return model.output(list(stored_inputs(model, ranges).values()))

    refitted = col("refitted")
    trained = col("trained")
    shift = F.abs(refitted - trained)
    return (
        inputs_df.withColumns({"refitted": score(drop_ranges), "trained": score(None)})
        .groupBy("drop_ts")
        .agg(
            count(shift).alias("n_scored"),
            count_if((refitted > RISK_THRESHOLD) != (trained > RISK_THRESHOLD)).alias(
                "n_flips"
            ),
            avg(shift).alias("mean_shift"),
            F.max(shift).alias("max_shift"),
        )
    )


def _output(features: DataFrame, model: LayeredModel) -> Column:
    return model.output(feature_values(features, model.features))
