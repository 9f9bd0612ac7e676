"""Hand-computed test cases for ties, nulls and boundary values in the exact queries.

These catch logic errors present in both a query and its reference SQL.
"""

import math
from dataclasses import replace
from datetime import datetime, timedelta

import numpy as np
import pytest
from pytest import approx

from holdfast.models.base import ModelInput, OutputKind
from holdfast.models.layered import LayeredModel
from holdfast.models.layers import Layer
from holdfast.plans import (
    evaluation,
    preparation,
    quality,
    risk,
    scoring,
    steps,
    upkeep,
)
from holdfast.schema import CUSTOMER_COLUMNS, FEATURES, LINE_SCHEMA, RUN_SCHEMA
from tests.awkward_data import ONE_MICROSECOND, make_customer, write_tables
from tests.comparison import collect_sorted_rows
from tests.samples import create_tenure_model

DAYS = [datetime(2025, 3, 1) + timedelta(days=offset) for offset in range(40)]


@pytest.fixture
def ask(spark, small_dir, tmp_path):
    """Return a function that runs a query against only the given rows."""
    return lambda query, **tables: query(
        spark, write_tables(tmp_path, small_dir, **tables)
    )


def runs(*rows: tuple) -> list[dict]:
    """Build prediction run rows from (day, customer ID, label, probability) tuples."""
    return [dict(zip(RUN_SCHEMA.names, (DAYS[day], *rest))) for day, *rest in rows]


def reviews(*rows: tuple) -> list[dict]:
    """Build churn outcome rows from (customer ID, observation time, churn flag) tuples."""
    columns = ("customerid", "observed_at", "churned")
    return [dict(zip(columns, row), reported_at=DAYS[39]) for row in rows]


def make_customer_records(*rows: tuple) -> list[dict]:
    """Apply each (day, customer ID, overrides) tuple to a valid record, with row IDs from 0."""
    return [
        make_customer(
            row_id=row_id, drop_ts=DAYS[day], customerid=customer_id, **overrides
        )
        for row_id, (day, customer_id, overrides) in enumerate(rows)
    ]


def features(*rows: tuple) -> list[dict]:
    """Build feature rows from (customer ID, values) tuples, defaulting other features to 0."""
    return [
        dict.fromkeys(FEATURES, 0) | values | {"customerid": cid}
        for cid, values in rows
    ]


def make_linear_model(
    name: str, kind: str = "score", cutoff: float = 0.5, **weights: float
) -> dict:
    """Return a serialized model that outputs a weighted sum of its inputs."""
    layer = Layer("linear", np.array([list(weights.values())], float), np.zeros(1))
    inputs = list(map(ModelInput.called, weights))
    return LayeredModel(name, OutputKind(kind), cutoff, inputs, [layer]).to_dict()


TENURE_NETWORK = [replace(create_tenure_model(), name="network").to_dict()]

# Churned customers a and b score 1 and 0.5; retained c and d score 0.5 and 0.25; e has no score.
EVALUATION_TABLES = {
    "saved_models": [
        make_linear_model("network", tenure=1),
        make_linear_model("card", "label", tenure=1),
    ],
    "feature_rows": features(
        *[
            (cid, {"tenure": x})
            for cid, x in zip("abcdef", [1, 0.5, 0.5, 0.25, math.nan, 1])
        ]
    ),
    "churn_outcomes": reviews(
        *[(cid, None, y) for cid, y in zip("aabcdef", [0, 1, 1, 0, 0, 1, 2])]
    ),
}


def test_relabelling_preserves_label_when_probability_is_null(ask):
    rows = runs(
        (1, "a", 1, None), (1, "b", 1, 0.5), (1, "c", 0, 0.51), (1, "d", None, None)
    )
    actual = collect_sorted_rows(ask(steps.relabelled_runs, prediction_runs=rows))
    assert [row[-1] for row in actual] == [1, 0, 1, None]


def test_indicator_arrays_use_first_record_per_customer(ask):
    contracts = [("a", "b"), ("a", "discarded"), ("b", "B"), (None, None)]
    rows = make_customer_records(
        *[(1, cid, {"contract": contract}) for cid, contract in contracts]
    )
    assert collect_sorted_rows(ask(steps.indicator_arrays, customer_extract=rows)) == [
        (None, [1, 0, 0, 1]),
        ("a", [1, 0, 1, 1]),
        ("b", [1, 1, 0, 1]),
    ]


def test_min_max_ignores_duplicates_and_leaves_constant_columns_unscaled(ask):
    tenures = zip("aab", ["2.9", "99", "6"])
    rows = make_customer_records(
        *[(1, cid, {"tenure": x, "totalcharges": " "}) for cid, x in tenures]
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            ask(preparation.column_min_max, customer_drops=rows)
        )
    ] == [
        ("monthlycharges", 2, 50.0, 50.0, False),
        ("tenure", 2, 2.0, 6.0, True),
        ("totalcharges", 0, None, None, False),
    ]


def test_top_risk_customers_are_ranked_by_latest_valid_score_then_id(ask):
    scores = runs(
        (1, "a", 1, 0.9), (2, "a", 0, 0.2), (2, "a", 0, 0.4), (3, "a", 1, 1.5)
    )
    scores += runs(
        (1, "B", 0, 0.4), (1, "c", 1, 1.0), (1, "unknown", 1, 1.0), (1, None, 1, 1.0)
    )
    extract = make_customer_records(
        (0, "a", {}), (0, "B", {}), (0, "c", {"contract": None}), (0, "c", {})
    )
    result_df = ask(
        risk.top_risk_customers, prediction_runs=scores, customer_extract=extract
    )
    assert collect_sorted_rows(result_df) == [
        (None, 1, "c", 1.0, DAYS[1]),
        ("One year", 1, "B", 0.4, DAYS[1]),
        ("One year", 2, "a", 0.4, DAYS[2]),
    ]


def test_tied_scores_share_rank_and_decile(ask):
    scores = runs(
        *[(1, cid, 0, p) for cid, p in zip("abcde", [1.0, 0.5, 0.5, 0.0, -0.1])]
    )
    actual = collect_sorted_rows(ask(risk.risk_deciles, prediction_runs=scores))
    assert actual == [
        ("a", 1.0, 1, 1),
        ("b", 0.5, 2, 3),
        ("c", 0.5, 2, 3),
        ("d", 0.0, 4, 8),
    ]


def test_revenue_at_risk_skips_unparseable_charges_and_unscored_customers(ask):
    invalid_charges = {"monthlycharges": "$9"}
    extract = make_customer_records(
        (0, "a", {}), (0, "b", invalid_charges), (0, "c", {"contract": None})
    )
    scores = runs((1, "a", 0, 0.5), (1, "b", 1, 1.0))
    result_df = ask(
        risk.revenue_at_risk, prediction_runs=scores, customer_extract=extract
    )
    assert collect_sorted_rows(result_df.filter("rolled_up in (5, 7)")) == [
        (5, None, None, None, 1, 0, None, None),
        (5, None, "One year", None, 2, 2, 0.75, 25.0),
        (7, None, None, None, 3, 2, 0.75, 25.0),
    ]


def test_run_quantiles_are_interpolated_and_null_without_scores(ask):
    scores = runs(
        *[(1, cid, 1, p) for cid, p in zip("aabcc", [0.0, 0.0, 0.5, 1.0, 2.0])]
    )
    result_df = ask(risk.run_summary, prediction_runs=scores + runs((2, None, 0, None)))
    assert collect_sorted_rows(result_df) == [
        (DAYS[1], 5, 3, 5, 4, 0.375, 0.25, approx(0.85)),
        (DAYS[2], 1, 0, 0, 0, None, None, None),
    ]


def test_label_transitions_carry_previous_label_across_nulls(ask):
    labels = runs(
        (1, "a", 0), (1, "b", 0), (1, "b", 1), (2, "a", None), (2, "b", 1), (3, "a", 1)
    )
    result_df = ask(
        risk.label_transitions, prediction_runs=labels + runs((3, "b", 0), (4, None, 1))
    )
    counts = [row[1:] for row in collect_sorted_rows(result_df)]
    assert counts == [(2, 0, 0, 0, 0), (0, 0, 0, 1, 0), (0, 1, 1, 0, 0)]


def test_risk_streak_ends_only_on_zero_label(ask):
    labels = zip(
        [1, 2, 9, 10, 11, 12, 13, 14, 15, 16, 16], [1, 1, 1, 0, 1, 1, 0, 1, 1, 1, 0]
    )
    result_df = ask(
        risk.risk_streaks, prediction_runs=runs(*[(day, "a", y) for day, y in labels])
    )
    assert collect_sorted_rows(result_df) == [
        ("a", DAYS[1], DAYS[9], 3, False),
        ("a", DAYS[14], DAYS[16], 3, True),
    ]


def test_accuracy_counts_outcomes_within_thirty_days_after_run(ask):
    labels = runs((1, "a", 1), (1, "b", 1), (1, "c", 1), (1, "d", 0), (35, "a", 0))
    outcomes = reviews(
        ("a", DAYS[31], 1),
        ("b", DAYS[31] + ONE_MICROSECOND, 1),
        ("c", DAYS[1], 1),
        ("d", DAYS[2], 1),
    )
    actual = collect_sorted_rows(
        ask(risk.run_accuracy, prediction_runs=labels, churn_outcomes=outcomes)
    )
    assert actual == [
        (DAYS[1], 1, 0, 1, 0, 2, 1.0, 0.5),
        (DAYS[35], 0, 0, 0, 0, 1, None, None),
    ]


def test_backtest_uses_point_in_time_records(ask):
    extract = make_customer_records(
        (0, "a", {"tenure": "10"}), (0, "a", {"tenure": "99"})
    )
    drops = make_customer_records(
        (3, "a", {"tenure": "60"}), (3, "a", {}), (5, "a", {"exported_at": DAYS[2]})
    )
    outcomes = reviews(
        ("a", DAYS[0], 0), ("a", DAYS[3], 0), ("a", DAYS[6], 0), ("a", DAYS[6], 1)
    )
    tables = {
        "customer_extract": extract,
        "customer_drops": drops,
        "churn_outcomes": outcomes,
    }
    assert collect_sorted_rows(
        ask(risk.backtest_point_in_time, saved_models=TENURE_NETWORK, **tables)
    ) == [
        ("a", DAYS[3], 0, 0, None, 0, 0.1),
        ("a", DAYS[6], 1, 0, DAYS[3], 1, 0.6),
    ]


def test_retention_curves_account_for_censored_customers(ask):
    tenures = zip("abcde", ["1", "1.9", "2", "3", "-1"])
    extract = make_customer_records(
        *[(0, cid, {"tenure": months}) for cid, months in tenures]
    )
    outcomes = reviews(*[(cid, None, y) for cid, y in zip("abcde", [1, 0, 0, 1, 1])])
    actual = collect_sorted_rows(
        ask(risk.retention_curves, customer_extract=extract, churn_outcomes=outcomes)
    )
    assert [row[1:] for row in actual] == [
        (1, 4, 1, 1, 0.75),
        (2, 2, 0, 1, 0.75),
        (3, 1, 1, 0, 0),
    ]


def test_score_drift_groups_ties_and_skips_label_only_runs(ask):
    scores = [(1, 0.5), (1, 0.5), (2, None), (3, 0.5), (3, 0.5), (3, 0.5), (3, 1.0)]
    result_df = ask(
        quality.score_drift, prediction_runs=runs(*[(d, None, 0, p) for d, p in scores])
    )
    assert collect_sorted_rows(result_df) == [(DAYS[3], DAYS[1], 4, 2, 0.25)]


def test_feature_drift_bins_nulls_and_applies_floor_to_empty_bins(ask):
    extract = make_customer_records(
        (0, "a", {"tenure": "6"}), (0, "b", {"tenure": "11"})
    )
    drops = make_customer_records(
        (1, "a", {"tenure": "11.9"}), (1, "b", {"tenure": "?"})
    )
    result_df = ask(
        quality.feature_drift, customer_extract=extract, customer_drops=drops
    )
    psi = -0.5 * math.log(0.5) + 0.4999 * math.log(5000)
    assert collect_sorted_rows(result_df.filter("psi != 0")) == [
        (DAYS[1], "tenure", 2, approx(psi))
    ]


def test_auc_counts_tied_scores_as_half(ask):
    log_loss = -(2 * math.log(0.5) + math.log(0.75)) / 4
    actual = collect_sorted_rows(ask(evaluation.evaluate_models, **EVALUATION_TABLES))
    assert actual == [("network", 4, 2, 0.875, approx(log_loss), 0.140625)]


def test_score_equal_to_threshold_is_not_flagged(ask):
    actual = collect_sorted_rows(ask(evaluation.threshold_sweep, **EVALUATION_TABLES))
    assert [actual[percent] for percent in (49, 50, 100)] == [
        (49, 2, 1, 0, 1, 0.8),
        (50, 1, 0, 1, 2, 2 / 3),
        (100, 0, 0, 2, 2, 0.0),
    ]


def test_score_of_one_falls_in_top_calibration_bin(ask):
    actual = [
        row[1:]
        for row in collect_sorted_rows(
            ask(evaluation.calibration_gains, **EVALUATION_TABLES)
        )
    ]
    assert actual == [
        (2, 1, 0.25, 0.0, 1.0),
        (5, 2, 0.5, 0.5, 1.0),
        (9, 1, 1.0, 1.0, 0.5),
    ]


def test_model_comparison_uses_per_model_cutoffs(ask):
    models = [
        make_linear_model("a", tenure=1),
        make_linear_model("b", tenure=2),
        make_linear_model("c", "label", 0.2, tenure=1),
    ]
    assert collect_sorted_rows(
        ask(evaluation.compare_models, **EVALUATION_TABLES | {"saved_models": models})
    ) == [
        ("a", "b", 5, 2, 0, 2, 1, 0.65),
        ("a", "c", 5, 2, 0, 3, 0, None),
        ("b", "c", 5, 4, 0, 1, 0, None),
    ]


def test_refit_scales_only_deduplicated_rows(ask):
    tenures = zip("aabc", ["10", "90", "30", None])
    drops = make_customer_records(
        *[(1, cid, {"tenure": months}) for cid, months in tenures]
    )
    result_df = ask(
        evaluation.refit_score_shift, customer_drops=drops, saved_models=TENURE_NETWORK
    )
    assert collect_sorted_rows(result_df) == [(DAYS[1], 2, 1, approx(0.4), approx(0.7))]


def test_score_reasons_break_ties_by_model_input_order(ask):
    model = make_linear_model(
        "logistic", "proba", partner=0.25, gender=0.25, tenure=0.5, dependents=-0.25
    )
    rows = features(
        ("a", {"partner": 1, "gender": 1, "tenure": 1, "dependents": 1}), ("b", {})
    )
    result_df = ask(evaluation.score_reasons, saved_models=[model], feature_rows=rows)
    assert collect_sorted_rows(result_df) == [
        ("a", 0.75, 1, "tenure", 0.25),
        ("a", 0.75, 2, "partner", 0.125),
        ("a", 0.75, 3, "gender", 0.125),
    ]


def test_what_if_prefers_shorter_contract_on_tie(ask):
    weights = {
        "contract_month_to_month": 0.5,
        "contract_one_year": 0.25,
        "contract_two_year": 0.25,
    }
    rows = features(("a", {}), ("b", {"gender": None}))
    model = make_linear_model("network", **weights)
    result_df = ask(
        evaluation.what_if_contract, saved_models=[model], feature_rows=rows
    )
    assert collect_sorted_rows(result_df) == [("a", 0.0, 0.5, 0.25, 0.25, "One year")]


def test_feature_importance_uses_mean_substitution(ask):
    rows = features(("a", {"tenure": 1}), ("b", {}), ("c", {"tenure": math.inf}))
    model = make_linear_model("network", tenure=1, gender=9)
    result_df = ask(
        evaluation.feature_importance, saved_models=[model], feature_rows=rows
    )
    assert collect_sorted_rows(result_df) == [
        ("gender", 2, 0.0, 0),
        ("tenure", 2, 0.5, 1),
    ]


def test_row_validation_handles_boundary_values(ask):
    drops = make_customer_records(
        (
            1,
            "a",
            {"tenure": "2147483647.5", "totalcharges": " ", "monthlycharges": "0"},
        ),
        (
            1,
            " ",
            {"tenure": "2147483648", "partner": "No phone service", "contract": None},
        ),
    )
    actual = collect_sorted_rows(
        ask(quality.validate_customer_rows, customer_drops=drops)
    )
    assert actual == [
        (1, DAYS[1], " ", ["customerid", "partner", "tenure", "contract"])
    ]


def test_headers_are_unquoted_and_lower_cased_but_not_trimmed(ask):
    other_columns = ",".join(CUSTOMER_COLUMNS[1:])
    lines = [("a.csv", 5, f'\ufeff"CustomerID",{other_columns}'), ("a.csv", 6, "")]
    lines += [("b.csv", 1, f" customerid,{other_columns},TENURE")]
    rows = [dict(zip(LINE_SCHEMA.names, line)) for line in lines]
    assert collect_sorted_rows(ask(quality.check_file_headers, csv_lines=rows)) == [
        ("a.csv", [], [], [], True, True, 1),
        ("b.csv", ["customerid"], [" customerid"], ["tenure"], False, False, 0),
    ]


def test_value_mappings_are_column_specific(ask):
    overrides = dict.fromkeys(["multiplelines", "partner"], "No phone service") | {
        "gender": None
    }
    drops = make_customer_records(
        (2, "a", overrides), (1, "a", overrides), (3, None, overrides)
    )
    actual = collect_sorted_rows(ask(quality.unmapped_values, customer_drops=drops))
    assert actual == [("partner", "No phone service", 3, 1, DAYS[1])]


def test_type_inference_handles_boundary_values(ask):
    values = ["002147483647", "2147483648", "9223372036854775808", " 1", None]
    drops = make_customer_records(
        *[(day, "a", {"tenure": value}) for day, value in enumerate(values)]
    )
    result_df = ask(quality.infer_column_types, customer_drops=drops).filter(
        "column_name = 'tenure'"
    )
    assert [row[2] for row in collect_sorted_rows(result_df)] == [
        "int",
        "bigint",
        "double",
        "string",
        "string",
    ]


def test_column_profile_uses_code_points_for_length_and_tie_breaking(ask):
    customer_ids = [None, " ", "📞📞📞", "b", "b", "B", "B"]
    drops = make_customer_records(*[(1, cid, {"gender": None}) for cid in customer_ids])
    profiles = collect_sorted_rows(
        ask(quality.profile_raw_columns, customer_drops=drops)
    )
    stats_by_column = {row[0]: row[1:] for row in profiles}
    assert stats_by_column["customerid"] == (1, 1, 4, 3, "B", 2)
    assert stats_by_column["gender"] == (7, 0, 0, None, None, 0)


def test_null_conflicts_with_non_null_among_duplicates(ask):
    drops = make_customer_records(
        (1, None, {}), (1, None, {"gender": None}), (1, None, {}), (2, None, {})
    )
    actual = collect_sorted_rows(
        ask(quality.duplicate_key_conflicts, customer_drops=drops)
    )
    assert actual == [(DAYS[1], None, 3, 2, 0, ["gender"])]


@pytest.mark.parametrize("n_others", [0, 1000], ids=["hot ids", "rare ids"])
def test_duplicate_conflicts_are_unaffected_by_key_skew(ask, n_others):
    drops = make_customer_records(
        *[(1, None, {"contract": contract}) for contract in (None, "", None, "null")],
        (2, None, {}),
        (1, "a", {"gender": "x", "seniorcitizen": None}),
        (1, "a", {"gender": None, "seniorcitizen": "x"}),
        (1, "b", {"tenure": None}),
        *[(1, f"other-{i}", {}) for i in range(n_others)],
    )
    actual = collect_sorted_rows(
        ask(quality.duplicate_key_conflicts, customer_drops=[*drops, drops[7]])
    )
    assert actual == [
        (DAYS[1], None, 4, 3, 0, ["contract"]),
        (DAYS[1], "a", 2, 2, 5, ["gender", "seniorcitizen"]),
        (DAYS[1], "b", 2, 1, 7, []),
    ]


def test_one_hot_check_skips_groups_with_null_indicator(ask):
    rows = features(
        ("a", {"tenure": 1.5, "contract_one_year": 1}),
        ("b", {"tenure": math.inf, "contract_two_year": None}),
        ("c", {"tenure": 1.0}),
    )
    stats_by_feature = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            ask(quality.check_feature_file, feature_rows=rows)
        )
    }
    assert stats_by_feature["tenure"] == (1, 1, 1.0, 1.5, 1.25, None)
    assert stats_by_feature["contract_one_year"] == (0, 0, 0.0, 1.0, approx(1 / 3), 1)


def test_model_input_check_requires_exact_category_match(ask):
    drops = make_customer_records((1, "a", {"contract": "one year"}), (1, "a", {}))
    models = [make_linear_model("network", tenure=1, contract_one_year=1)]
    result_df = ask(
        quality.model_input_check, customer_drops=drops, saved_models=models
    )
    assert collect_sorted_rows(result_df) == [
        (DAYS[1], "network", 19, 18, ["contract_one_year"], False)
    ]


def test_numeric_flag_and_null_category_are_scorable(ask):
    extract = make_customer_records(
        (0, "a", {"partner": "0.5", "contract": None}),
        (0, "b", {"partner": "yes", "totalcharges": " "}),
        (0, "b", {}),
    )
    actual = collect_sorted_rows(
        ask(quality.unscorable_customers, customer_extract=extract)
    )
    assert actual == [("b", 1, ["partner", "totalcharges"])]


def test_sink_reconciliation_compares_counts_with_null_safe_equality(ask):
    archived = runs(
        (1, None, 1, None), (2, "a", 0, 0.5), (1, "a", 0, 0.5), (1, "b", 0, 0.5)
    )
    loaded = runs((0, None, 1, None), *[(0, cid, 0, 0.5) for cid in "abbc"])
    result_df = ask(
        quality.reconcile_sinks, prediction_runs=archived, loaded_predictions=loaded
    )
    assert collect_sorted_rows(result_df) == [
        ("a", 0, 0.5, 2, 1, "missing", DAYS[1]),
        ("b", 0, 0.5, 1, 2, "repeated", DAYS[1]),
        ("c", 0, 0.5, 0, 1, "unarchived", None),
    ]


def test_only_new_and_changed_records_are_rescored(ask):
    overrides = {"gender": None}
    drops = make_customer_records(
        (1, "a", {}), (1, "b", {}), (2, "a", overrides), (3, "a", {}), (3, "b", {})
    )
    tables = {
        "customer_extract": make_customer_records((0, "a", {})),
        "customer_drops": drops,
    }
    result_df = ask(
        scoring.rescore_changed_customers, saved_models=TENURE_NETWORK, **tables
    )
    assert collect_sorted_rows(result_df.select("drop_ts", "customerid", "reason")) == [
        (DAYS[1], "b", "new"),
        (DAYS[2], "a", "changed"),
        (DAYS[3], "a", "changed"),
    ]


def test_change_detection_compares_raw_text_of_first_records_with_non_null_id(ask):
    drops = make_customer_records(
        (1, None, {}),
        (1, "a", {"contract": None}),
        (1, "a", {"tenure": "99"}),
        (2, "a", {"contract": ""}),
        (3, "a", {"contract": "null"}),
        (4, "a", {"contract": "null", "tenure": "12.0"}),
        (1, "b", {"gender": "x", "seniorcitizen": None, "tenure": None}),
        (2, "b", {"gender": None, "seniorcitizen": "x", "tenure": None}),
    )
    extract = make_customer_records(
        (0, "a", {"contract": None}), (0, "a", {}), (0, None, {})
    )
    tables = {"customer_extract": extract, "customer_drops": drops * 2}
    result_df = ask(
        scoring.rescore_changed_customers, saved_models=TENURE_NETWORK, **tables
    )
    assert collect_sorted_rows(result_df) == [
        (DAYS[1], "b", 0, None, "new"),
        (DAYS[2], "a", 0, 0.12, "changed"),
        (DAYS[2], "b", 0, None, "changed"),
        (DAYS[3], "a", 0, 0.12, "changed"),
        (DAYS[4], "a", 0, 0.12, "changed"),
    ]


def test_upsert_does_not_overwrite_newer_record_with_late_arrival(ask):
    extract = make_customer_records((0, "a", {}), (0, "b", {}))
    drops = make_customer_records(
        (2, "a", {"tenure": "2"}), (3, "a", {"exported_at": DAYS[1]}), (3, "c", {})
    )
    result_df = ask(
        upkeep.upsert_customer_master, customer_extract=extract, customer_drops=drops
    )
    assert collect_sorted_rows(
        result_df.select("customerid", "tenure", "as_of", "status")
    ) == [
        ("a", "2", DAYS[2], "updated"),
        ("b", "12", None, "kept"),
        ("c", "12", DAYS[3], "inserted"),
    ]


def test_correction_replaces_plan_with_same_export_timestamp(ask):
    plans = [(1, 1, "A"), (2, 2, "wrong"), (3, 2, "A"), (4, 4, None), (5, 5, "A")]
    drops = make_customer_records(
        *[
            (day, "a", {"exported_at": DAYS[export_day], "contract": x})
            for day, export_day, x in plans
        ]
    )
    result_df = ask(upkeep.customer_change_history, customer_drops=drops)
    versions_df = result_df.select(
        "version_no", "valid_from", "valid_to", "contract", "n_records"
    )
    assert collect_sorted_rows(versions_df) == [
        (1, DAYS[1], DAYS[4], "A", 2),
        (2, DAYS[4], DAYS[5], None, 1),
        (3, DAYS[5], None, "A", 1),
    ]
