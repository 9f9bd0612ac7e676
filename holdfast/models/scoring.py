"""Model scoring for prepared features and raw records.

Scoring is a projection that preserves the key columns, so predictions need no join to the input.
"""

import logging
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, replace

from holdfast.errors import ModelError, require_columns
from holdfast.features.fit import FeatureFit
from holdfast.features.group_ranges import with_drop_ranges
from holdfast.features.matrix import feature_names, feature_values
from holdfast.features.roles import CUSTOMER_ROLES
from holdfast.functions.numbers import Bound, min_max_scale
from holdfast.functions.text import indicator, named
from holdfast.models.base import Model, ModelInput
from holdfast.operators.dedup import keep_first
from holdfast.operators.flags import pack_flags, unpack_flags
from holdfast.schema import KEY, MEASURES, ROW_ID
from holdfast.scratch import materialize
from holdfast.session import CODEGEN_SETTINGS, default_settings

log = logging.getLogger(__name__)

Ranges = Mapping[str, Sequence[Bound]]


def score_features(
    features: DataFrame,
    model: Model,
    fit: FeatureFit | None = None,
    keep: Sequence[str] = (KEY,),
) -> DataFrame:
    """Score each row of a feature table. Missing columns raise an error before any job starts.

    Inputs are matched by name. If the `fit` that produced the table is given, it is used to resolve
    indicator columns. Indicators for categories absent from the table default to 0 with a warning.
    """
    require_columns(features.columns, keep, "the feature table")
    if model.inputs is None:
        columns = {name: name for name in feature_names(features) if name not in keep}
    else:
        columns = resolve_input_columns(model.inputs, fit)
    if missing := [feature for feature, name in columns.items() if name is None]:
        log.warning(
            "No row has the category of these inputs, which are 0: %s",
            ", ".join(missing),
        )
    resolved_columns = [name for name in columns.values() if name is not None]
    column_exprs = dict(
        zip(resolved_columns, feature_values(features, resolved_columns))
    )
    feature_exprs = {
        feature: column_exprs.get(name, lit(0.0)) for feature, name in columns.items()
    }
    return model.predict(features, feature_exprs, keep)


def resolve_input_columns(
    inputs: Sequence[ModelInput], fit: FeatureFit | None
) -> dict[str, str | None]:
    """Map each input to its feature table column, or to None if its category is absent."""
    if fit is None:
        return {spec.feature: spec.feature for spec in inputs}
    by_category = {
        (column, category): name for column, category, name in fit.indicators
    }
    by_suffix = {
        (column, name[len(column) :]): name for column, _, name in fit.indicators
    }

    def resolve_column(spec: ModelInput) -> str | None:
        source = spec.source_column
        if spec.category is None:
            return source
        name_match = (
            by_suffix.get((source, spec.feature[len(source) :]))
            if spec.is_guess
            else None
        )
        return name_match or by_category.get((source, spec.category))

    return {spec.feature: resolve_column(spec) for spec in inputs}


def score_records(
    records_df: DataFrame,
    model: Model,
    keep: Sequence[str] = (KEY,),
    ranges: Ranges | None = None,
) -> DataFrame:
    """Score each raw customer record, scaling by `ranges` or, by default, the training ranges."""
    return model.predict(records_df, record_inputs(model, ranges), keep)


def score_drops(
    drops: DataFrame, model: Model, ranges: Ranges | None = None
) -> DataFrame:
    """Return the prediction for each customer's first record in each drop.

    Scoring runs before deduplication. A few duplicates are scored unnecessarily, but the shuffle
    then carries two numeric columns instead of twenty string columns.
    """
    keys = ["drop_ts", KEY]
    scored_df = score_records(drops, model, [*keys, ROW_ID], ranges)
    return keep_first(scored_df, keys, ROW_ID).drop(ROW_ID)


def score_drops_independently(
    drops: DataFrame, model: Model, drop_key: str = "drop_ts", keep: Sequence[str] = ()
) -> DataFrame:
    """Score like `score_drops`, but scale each drop by its own ranges, as in a standalone run.

    The `drop_key` column identifies the drop. The `keep` columns are passed through to the output.
    """
    deduped_df, drop_ranges = with_drop_ranges(
        materialize_deduplicated_inputs(drops, model, drop_key, keep), drop_key
    )
    return model.predict(
        deduped_df, stored_inputs(model, drop_ranges), [drop_key, KEY, *keep]
    )


def materialize_deduplicated_inputs(
    drops: DataFrame, model: Model, drop_key: str = "drop_ts", keep: Sequence[str] = ()
) -> DataFrame:
    """Materialize the unscaled inputs of each customer's first record in each drop.

    Records are parsed once, before the shuffle, so inputs are shuffled as numbers. The three
    measures keep their names, and the other inputs are named by position. Nearly all of those are
    0 or 1, so they are bit-packed during deduplication.
    """
    exprs = {name: CUSTOMER_ROLES.model_value(name) for name in MEASURES}
    exprs |= {name: raw_input(spec) for name, spec in _inputs_by_stored_name(model)}
    parsed_df = drops.select(
        drop_key, KEY, ROW_ID, *keep, *[x.alias(name) for name, x in exprs.items()]
    )
    flag_columns = [name for name in exprs if name not in MEASURES]
    deduped_df = keep_first(
        pack_flags(parsed_df, flag_columns), [drop_key, KEY], ROW_ID
    ).drop(ROW_ID)
    with default_settings(drops.sparkSession, CODEGEN_SETTINGS):
        return unpack_flags(materialize(deduped_df), flag_columns)


def stored_inputs(model: Model, ranges: Ranges | None = None) -> dict[str, Column]:
    """Build the model's input expressions over the output of `materialize_deduplicated_inputs`."""
    stored_specs = _inputs_by_stored_name(model)
    return {
        spec.feature: _scale_input(col(name), spec, ranges)
        for name, spec in stored_specs
    }


def record_inputs(model: Model, ranges: Ranges | None = None) -> dict[str, Column]:
    """Build the model's input expressions over the raw customer columns."""
    return {
        spec.feature: _scale_input(raw_input(spec), spec, ranges)
        for spec in _require_named_inputs(model)
    }


def raw_input(spec: ModelInput) -> Column:
    """Derive one unscaled input from the raw customer columns; null if the input is missing."""
    if spec.category is None:
        return CUSTOMER_ROLES.model_value(spec.source_column)
    source = named(spec.source_column)
    category = spec.category
    if spec.is_guess:
        if re.search(r"__\d+$", spec.feature):
            raise ModelError(
                f"only a fit tells the category of {spec.feature}; prepare the file"
            )
        source = replace(source, lit(" "), lit("_"))
        category = category.replace(" ", "_")
    return indicator(source, category).cast("double")


def _require_named_inputs(model: Model) -> Sequence[ModelInput]:
    if model.inputs is None:
        raise ModelError(
            "a model without named inputs can only score a prepared feature file"
        )
    return model.inputs


def _inputs_by_stored_name(model: Model) -> list[tuple[str, ModelInput]]:
    return [
        (
            spec.source_column if spec.source_column in MEASURES else f"input_{index}",
            spec,
        )
        for index, spec in enumerate(_require_named_inputs(model))
    ]


def _scale_input(value: Column, spec: ModelInput, ranges: Ranges | None) -> Column:
    if ranges is not None and spec.category is None and spec.source_column in ranges:
        return min_max_scale(value, *ranges[spec.source_column])
    if spec.low is not None:
        return min_max_scale(value, spec.low, spec.high)
    if spec.source_column in MEASURES:
        raise ModelError(
            f"the model has no training range for {spec.feature}; pass ranges"
        )
    return value
