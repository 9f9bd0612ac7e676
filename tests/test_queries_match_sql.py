"""Test each query that has an exact result against its reference SQL."""

import pyarrow as pa
import pytest

from holdfast.plans import (
    evaluation,
    evaluation_sql,
    preparation,
    preparation_sql,
    quality,
    quality_sql,
    risk,
    risk_sql,
    scoring,
    scoring_sql,
    steps,
    steps_sql,
    upkeep,
    upkeep_sql,
)
from tests.comparison import assert_same_rows, run_sql

EQUIVALENT_SQL = {
    preparation.read_customer_csv: preparation_sql.PARSED_RESELLER_LINES,
    preparation.dedup_customers: preparation_sql.FIRST_ROW_PER_CUSTOMER,
    preparation.clean_customer_rows: preparation_sql.CLEANED_ROWS,
    preparation.category_vocabulary: preparation_sql.CATEGORY_VOCABULARY,
    preparation.column_min_max: preparation_sql.MEASURE_RANGES,
    preparation.feature_matrix: preparation_sql.FEATURE_MATRIX,
    preparation.prepare_order_features: preparation_sql.ORDER_FEATURES,
    preparation.reuse_saved_fit: preparation_sql.DROPS_UNDER_EXTRACT_FIT,
    scoring.score_classifier: scoring_sql.CLASSIFIER_PREDICTIONS,
    scoring.score_label_only: scoring_sql.SCORECARD_LABELS,
    scoring.backfill_scores: scoring_sql.BACKFILLED_SCORES,
    scoring.rescore_changed_customers: scoring_sql.CHANGED_CUSTOMER_SCORES,
    upkeep.upsert_customer_master: upkeep_sql.CUSTOMER_MASTER,
    upkeep.upsert_latest_predictions: upkeep_sql.LATEST_PREDICTIONS,
    upkeep.customer_change_history: upkeep_sql.PLAN_VERSIONS,
    quality.validate_customer_rows: quality_sql.QUARANTINED_ROWS,
    quality.check_file_headers: quality_sql.HEADER_REPORT,
    quality.unmapped_values: quality_sql.UNMAPPED_VALUES,
    quality.infer_column_types: quality_sql.INFERRED_TYPES,
    quality.profile_raw_columns: quality_sql.COLUMN_PROFILES,
    quality.duplicate_key_conflicts: quality_sql.KEY_CONFLICTS,
    quality.repeated_drops: quality_sql.REPEATED_DROPS,
    quality.feature_drift: quality_sql.POPULATION_STABILITY,
    quality.score_drift: quality_sql.SCORE_DISTANCES,
    quality.check_feature_file: quality_sql.FEATURE_FILE_REPORT,
    quality.model_input_check: quality_sql.INPUT_COVERAGE,
    quality.unscorable_customers: quality_sql.UNSCORABLE_CUSTOMERS,
    quality.reconcile_sinks: quality_sql.SINK_DIFFERENCES,
    risk.top_risk_customers: risk_sql.TOP_RISK_CUSTOMERS,
    risk.risk_deciles: risk_sql.RISK_DECILES,
    risk.revenue_at_risk: risk_sql.REVENUE_AT_RISK,
    risk.run_summary: risk_sql.RUN_SUMMARY,
    risk.label_transitions: risk_sql.LABEL_TRANSITIONS,
    risk.risk_streaks: risk_sql.RISK_STREAKS,
    risk.run_accuracy: risk_sql.RUN_ACCURACY,
    risk.backtest_point_in_time: risk_sql.SCORES_BEFORE_REVIEWS,
    risk.retention_curves: risk_sql.RETENTION_CURVES,
    evaluation.compare_models: evaluation_sql.MODEL_AGREEMENT,
    evaluation.evaluate_models: evaluation_sql.MODEL_QUALITY,
    evaluation.threshold_sweep: evaluation_sql.THRESHOLD_SWEEP,
    evaluation.calibration_gains: evaluation_sql.CALIBRATION_GAINS,
    evaluation.refit_score_shift: evaluation_sql.REFIT_SHIFT,
    evaluation.score_reasons: evaluation_sql.TOP_REASONS,
    evaluation.what_if_contract: evaluation_sql.CONTRACT_OFFERS,
    evaluation.feature_importance: evaluation_sql.FEATURE_IMPORTANCE,
    steps.first_records: steps_sql.FIRST_RECORDS,
    steps.whole_numbers: steps_sql.INTEGER_CASTS,
    steps.totals_without_spaces: steps_sql.TOTALS_WITHOUT_SPACES,
    steps.total_charges: steps_sql.TOTAL_CHARGES,
    steps.monthly_charges: steps_sql.MONTHLY_CHARGES,
    steps.plain_phone_wording: steps_sql.NORMALIZED_PHONE_VALUES,
    steps.plain_internet_wording: steps_sql.NORMALIZED_INTERNET_VALUES,
    steps.encoded_flags: steps_sql.ENCODED_FLAGS,
    steps.encoded_gender: steps_sql.ENCODED_GENDER,
    steps.indicator_arrays: steps_sql.INDICATOR_ARRAYS,
    steps.scaled_measures: steps_sql.SCALED_MEASURES,
    steps.challenger_inputs: steps_sql.CHALLENGER_INPUTS,
    steps.relabelled_runs: steps_sql.RELABELLED_RUNS,
    steps.extract_predictions: steps_sql.EXTRACT_PREDICTIONS,
}


@pytest.mark.parametrize("query", EQUIVALENT_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_same_rows(query(spark, data_dir), run_sql(EQUIVALENT_SQL[query], data_dir))


@pytest.mark.parametrize(
    "other",
    [
        {"x": [1.0, 2.0]},
        {"x": [1.0, 2.0, 2.0]},
        {"x": [1.0, 1.0, 2.000001]},
        {"x": [1, 1, 2]},
    ],
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table({"x": [1.0, 1.0, 2.0]}), pa.table(other))
