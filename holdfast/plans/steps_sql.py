"""DuckDB SQL equivalents of the individual preprocessing and scoring steps."""

from holdfast.plans.sql_parts import (
    DEDUPED_EXTRACT,
    PREDICTION_SELECT_LIST,
    numeric_sql,
    format_each,
    feature_inputs,
    indicators,
    integer_sql,
    prepared,
    scored_records,
)
from holdfast.schema import ADD_ONS, ATTRIBUTES, CATEGORIES, FLAGS, MEASURES


def _select_from_drops(select_list: str) -> str:
    return f"SELECT row_id, {select_list} FROM customer_drops"


FIRST_RECORDS = f"SELECT customerid, row_id, {format_each('{0}', ATTRIBUTES)} FROM {DEDUPED_EXTRACT}"

INTEGER_CASTS = _select_from_drops(
    f"{integer_sql('seniorcitizen')} AS seniorcitizen, {integer_sql('tenure')} AS tenure"
)

TOTALS_WITHOUT_SPACES = _select_from_drops(
    "replace(totalcharges, ' ', '') AS totalcharges"
)

TOTAL_CHARGES = _select_from_drops(f"{numeric_sql('totalcharges')} AS totalcharges")

MONTHLY_CHARGES = f"""
SELECT *, coalesce(TRY_CAST(monthlycharges AS FLOAT), sign(monthlycharges) * 'inf'::FLOAT)
          AS single_precision
FROM ({_select_from_drops(f"{numeric_sql('monthlycharges')} AS monthlycharges")})
"""

NORMALIZED_PHONE_VALUES = _select_from_drops(
    "if(multiplelines = 'No phone service', 'No', multiplelines) AS multiplelines"
)

NORMALIZED_INTERNET_VALUES = _select_from_drops(
    format_each("if({0} = 'No internet service', 'No', {0}) AS {0}", ADD_ONS)
)

ENCODED_FLAGS = _select_from_drops(format_each(prepared, FLAGS))

ENCODED_GENDER = _select_from_drops(prepared("gender"))

INDICATOR_ARRAYS = f"""
SELECT customerid, {indicators(CATEGORIES, DEDUPED_EXTRACT)} AS indicators FROM {DEDUPED_EXTRACT}
"""

SCALED_MEASURES = (
    f"SELECT customerid, {format_each(prepared, MEASURES)} FROM {DEDUPED_EXTRACT}"
)

CHALLENGER_INPUTS = f"""
SELECT customerid, x AS inputs FROM {feature_inputs("feature_rows", "model_name = 'challenger'")}
"""

RELABELLED_RUNS = """
SELECT *, coalesce((churn_probability > 0.5)::INTEGER, prediction) AS label FROM prediction_runs
"""

EXTRACT_PREDICTIONS = f"""
SELECT row_id, customerid, {PREDICTION_SELECT_LIST} FROM {scored_records("customer_extract", "network")}
"""
