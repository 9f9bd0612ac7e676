"""Pre-scoring checks that the data provides the inputs each model requires."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    size,
    when,
)

from holdfast.features.matrix import feature_values
from holdfast.functions.arrays import explode_rows, names_where, total
from holdfast.models.base import Model
from holdfast.models.layered import LayeredModel
from holdfast.models.scoring import raw_input
from holdfast.operators.dedup import deduplicate_within_drops, keep_first
from holdfast.operators.padding import fill_missing_groups
from holdfast.schema import (
    CATEGORIES,
    FEATURES,
    INDICATOR_FEATURES,
    KEY,
    PLAIN_FEATURES,
    ROW_ID,
)


def feature_file_report(features_df: DataFrame) -> DataFrame:
    """Report missing values, out-of-range values and invalid one-hot groups for each feature.

    A row's one-hot group is invalid if all its indicators are non-null and do not sum to 1.
    """
    values = dict(zip(FEATURES, feature_values(features_df, FEATURES)))
    group_sums = {
        group: total(
            values[name]
            for name, (column, _) in INDICATOR_FEATURES.items()
            if column == group
        )
        for group in CATEGORIES
    }
    group_sum = coalesce(
        *[
            when(col("feature").startswith(f"{group}_"), col(group))
            for group in CATEGORIES
        ]
    )
    value = col("value")
    report_df = (
        features_df.withColumns(values | group_sums)
        .unpivot(list(CATEGORIES), list(FEATURES), "feature", "value")
        .groupBy("feature")
        .agg(
            count_if(value.isNull()).alias("n_missing"),
            count_if(~value.between(0, 1)).alias("n_out_of_range"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            avg(value).alias("mean_value"),
            count_if(group_sum != 1).alias("n_bad_group"),
        )
    )
    is_indicator = col("feature").isin(*INDICATOR_FEATURES)
    return fill_missing_groups(
        report_df,
        "feature",
        FEATURES,
        zero=["n_missing", "n_out_of_range", "n_bad_group"],
    ).withColumn("n_bad_group", when(is_indicator, col("n_bad_group")))


def input_coverage(drops_df: DataFrame, models: Sequence[LayeredModel]) -> DataFrame:
    """Compare each model's inputs with the features that fitting on each drop would produce.

    A model with positional inputs can safely score a drop only if `fits_by_position` is true.
    """
    sources = [
        (spec.source_column, spec.category) for model in models for spec in model.inputs
    ]
    levels = sorted({source for source in sources if source[1] is not None})
    flag_columns = {level: f"has_{i}" for i, level in enumerate(levels)}

    def has_feature(column: str, category: str | None) -> Column:
        if category is None:
            return lit(column in PLAIN_FEATURES)
        return col(flag_columns[column, category])

    def contains_category(column: str, category: str) -> Column:
        return bool_or((col("column") == column) & col("category").eqNullSafe(category))

    def build_coverage_row(model: LayeredModel) -> dict[str, Column | str]:
        required = [(spec.source_column, spec.category) for spec in model.inputs]
        n_matched = total(
            has_feature(*source).cast("int") for source in dict.fromkeys(required)
        )
        is_exact_match = (n_matched == len(required)) & (
            col("n_features") == len(required)
        )
        return {
            "model_name": model.name,
            "n_features": col("n_features"),
            "n_unused": col("n_features") - n_matched,
            "missing_inputs": names_where(
                {
                    name: ~has_feature(*source)
                    for name, source in zip(model.features, required)
                }
            ),
            "fits_by_position": is_exact_match
            & lit(required == _sort_in_fitted_order(required)),
        }

    return (
        deduplicate_within_drops(drops_df, CATEGORIES)
        .unpivot("drop_ts", list(CATEGORIES), "column", "category")
        .distinct()
        .groupBy("drop_ts")
        .agg(
            (len(PLAIN_FEATURES) + count("category")).cast("int").alias("n_features"),
            *[
                contains_category(*level).alias(flag)
                for level, flag in flag_columns.items()
            ],
        )
        .select("drop_ts", explode_rows(map(build_coverage_row, models)))
    )


def find_unscorable_customers(records_df: DataFrame, model: Model) -> DataFrame:
    """Find customers whose first record lacks a model input and would get label 0 with no score.

    The check runs before deduplication so that only its narrow result is shuffled.
    """
    missing_inputs = names_where(
        {spec.feature: raw_input(spec).isNull() for spec in model.inputs}
    )
    checked_df = records_df.select(KEY, ROW_ID, missing_inputs.alias("missing_inputs"))
    return keep_first(checked_df, [KEY], ROW_ID).filter(size("missing_inputs") > 0)


def _sort_in_fitted_order(sources: list[tuple]) -> list[tuple]:
    plain_sources = [(name, None) for name in PLAIN_FEATURES if (name, None) in sources]
    levels = sorted(source for source in sources if source[1] is not None)
    return plain_sources + [
        level for name in CATEGORIES for level in levels if level[0] == name
    ]
