"""Test the physical plan properties that keep queries efficient at scale."""

import re

import pytest

from holdfast.models import scoring
from holdfast.models.scoring import score_drops, score_features
from holdfast.plans import evaluation, preparation, quality, risk
from holdfast.plans.model_table import load_saved_model
from holdfast.plans.scoring import rescore_changed_customers
from holdfast.schema import ATTRIBUTES, KEY
from holdfast.sources.tables import read_table
from tests.comparison import get_physical_plan

pytestmark = pytest.mark.usefixtures("no_automatic_broadcast")


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange\b", plan))


def get_shuffled_columns(formatted_plan: str) -> list[set[str]]:
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", formatted_plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (preparation.clean_customer_rows, 0),
        (preparation.feature_matrix, 0),
        (preparation.reuse_saved_fit, 0),
        (evaluation.score_reasons, 0),
        (preparation.dedup_customers, 1),
        (preparation.prepare_order_features, 1),
        (quality.reconcile_sinks, 1),
        (quality.infer_column_types, 1),
        (risk.risk_deciles, 1),
        (risk.risk_streaks, 2),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_plan_has_expected_shuffles_and_no_python_udfs(
    spark, small_dir, query, expected
):
    plan = get_physical_plan(query(spark, small_dir))
    assert count_shuffles(plan) == expected
    assert "Python" not in plan and "SinglePartition" not in plan


@pytest.mark.parametrize(("name", "n_python_steps"), [("logistic", 0), ("network", 1)])
def test_scoring_does_not_shuffle(spark, small_dir, name, n_python_steps):
    features = read_table(spark, small_dir, "feature_rows")
    plan = get_physical_plan(
        score_features(features, load_saved_model(spark, small_dir, name))
    )
    assert (count_shuffles(plan), plan.count("ArrowEvalPython")) == (0, n_python_steps)


def test_scoring_prunes_unused_columns(spark, small_dir):
    features = read_table(spark, small_dir, "feature_rows")
    scorecard = load_saved_model(spark, small_dir, "scorecard")
    plan = get_physical_plan(score_features(features, scorecard), "formatted")
    scanned_columns = re.findall(r"(\w+):", re.search(r"ReadSchema: (.*)", plan)[1])
    assert set(scanned_columns) == {"customerid", *scorecard.features}


def test_drops_are_deduplicated_as_narrow_rows_without_sorting(spark, small_dir):
    drops = read_table(spark, small_dir, "customer_drops")
    plan = get_physical_plan(
        score_drops(drops, load_saved_model(spark, small_dir, "network"))
    )
    assert (count_shuffles(plan), plan.count("ArrowEvalPython")) == (1, 1)
    assert "partial_min_by" in plan and "Sort" not in plan


def test_refit_score_shift_deduplicates_narrow_rows(spark, small_dir, monkeypatch):
    keep_first, column_counts = scoring.keep_first, []

    def keep_first_spy(df, keys, order):
        column_counts.append(len(df.columns))
        return keep_first(df, keys, order)

    monkeypatch.setattr(scoring, "keep_first", keep_first_spy)
    evaluation.refit_score_shift(spark, small_dir)
    assert column_counts == [8]


def test_change_detection_shuffles_narrow_rows_and_scans_each_table_once(
    spark, small_dir
):
    plan = get_physical_plan(rescore_changed_customers(spark, small_dir), "formatted")
    assert [columns & {KEY, *ATTRIBUTES} for columns in get_shuffled_columns(plan)] == [
        {KEY}
    ] * 2
    assert plan.count(") Scan parquet") == 2


def test_conflict_detection_shuffles_each_record_once_as_narrow_row(spark, small_dir):
    conflicts = quality.duplicate_key_conflicts(spark, small_dir)
    shuffled_columns = get_shuffled_columns(get_physical_plan(conflicts, "formatted"))
    assert [columns & {KEY, *ATTRIBUTES} for columns in shuffled_columns] == [{KEY}] * 3
    after_window, window, _ = get_physical_plan(conflicts).partition("Window")
    assert window and count_shuffles(after_window) == 0


def test_top_risk_customers_applies_limit_before_shuffle(spark, small_dir):
    plan = get_physical_plan(risk.top_risk_customers(spark, small_dir), "formatted")
    assert re.search(r"row_number\(\), 100, Partial", plan)
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(churn_probability,1.0\)", plan)
