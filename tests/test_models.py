"""Tests for scoring with layered models, third-party models and file inputs."""

import math
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from holdfast.errors import MissingColumnsError, MissingInputError, ModelError
from holdfast.jobs.prepare import TableShape, prepare_file
from holdfast.jobs.score import read_predictions, score_file
from holdfast.models.artifacts import get_all_models, load_model, save_model
from holdfast.models.base import OutputKind
from holdfast.models.layers import Layer, forward
from holdfast.models.scoring import score_features, score_records
from holdfast.models.supplied import SuppliedModel
from holdfast.plans.model_table import load_saved_model
from holdfast.schema import DOUBLE, EXTRACT_SCHEMA, MODEL_SCHEMA, STRING, struct
from holdfast.session import create_local_df
from holdfast.sources.tables import read_table
from tests.awkward_data import make_customer
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.samples import CUSTOMERS, table, create_tenure_model, write_csv_file


@pytest.fixture
def features(spark):
    rows = [("a", 0.25, 1.0), ("b", 0.5, 2.0), ("c", 0.75, 3.0), ("d", math.nan, 4.0)]
    return create_local_df(spark, rows, struct(customerid=STRING, x=DOUBLE, y=DOUBLE))


def predict_with_stub_model(features_df, options=None, **attributes) -> list[tuple]:
    """Return predictions from a stub model that has only the given attributes."""
    spark = features_df.sparkSession
    model = SuppliedModel.from_object(
        spark, SimpleNamespace(**attributes), **(options or {})
    )
    return [row[1:] for row in collect_sorted_rows(score_features(features_df, model))]


@pytest.mark.parametrize("dtype", [np.float32, np.float64])
def test_float_output_is_treated_as_probability(features, dtype):
    predictions = predict_with_stub_model(
        features, predict=lambda pdf: pdf[["x"]].to_numpy(dtype)
    )
    assert predictions == [(0, 0.25), (0, 0.5), (1, 0.75), (0, None)]


def test_classifier_label_comes_from_predict(features):
    predictions = predict_with_stub_model(
        features,
        predict=lambda pdf: pdf.x < 0.3,
        predict_proba=lambda pdf: np.column_stack([1 - pdf.x, pdf.x]),
    )
    assert predictions == [(1, 0.25), (0, 0.5), (0, 0.75), (None, None)]


def test_non_float_outputs_pass_through_as_labels(features):
    predictions = predict_with_stub_model(
        features, predict=lambda pdf: np.where(pdf.x > 0.3, "Yes", "No")
    )
    assert predictions == [("No",), ("Yes",), ("Yes",), (None,)]


def test_output_kind_can_be_set_explicitly(features):
    predictions = predict_with_stub_model(
        features, {"kind": OutputKind.LABEL}, predict=lambda pdf: pdf.y
    )
    assert predictions == [(1.0,), (2.0,), (3.0,), (None,)]


def test_incomplete_rows_are_scored_when_model_accepts_missing_values(features):
    options = {"accepts_missing": True}
    assert predict_with_stub_model(
        features, options, predict=lambda pdf: pdf.x.fillna(1)
    )[-1] == (1, 1)


def test_named_features_are_passed_in_model_order(features):
    predictions = predict_with_stub_model(
        features, feature_names_in_=["Y"], predict=lambda pdf: pdf.Y.to_numpy() / 4
    )
    assert predictions == [(0, 0.25), (0, 0.5), (1, 0.75), (1, 1.0)]


def test_missing_columns_are_reported_before_scoring(features):
    with pytest.raises(MissingColumnsError, match="age, income"):
        predict_with_stub_model(
            features, feature_names_in_=["x", "age", "income"], predict=len
        )
    with pytest.raises(MissingColumnsError, match="customerid"):
        predict_with_stub_model(features.drop("customerid"), predict=len)


def test_rejects_multiple_outputs_per_row(features):
    with pytest.raises(ModelError, match="one value for each"):
        predict_with_stub_model(features, predict=lambda pdf: pdf.to_numpy())


def test_runtime_scoring_error_lists_input_columns(features):
    with pytest.raises(PythonException, match="Columns supplied: x, y"):
        predict_with_stub_model(
            features, predict=lambda pdf: np.zeros(1)[pdf.y.astype(int)]
        )


def test_model_format_is_detected_from_file_content(spark, features, tmp_path):
    save_model(spark, create_tenure_model(), str(tmp_path / "weights.pkl"))
    assert load_model(spark, str(tmp_path / "weights.pkl")).features == ["tenure"]
    path = tmp_path / "pickle.json"
    path.write_bytes(cloudpickle.dumps(SimpleNamespace(predict=lambda pdf: pdf.x)))
    assert collect_sorted_rows(score_features(features, load_model(spark, str(path))))[
        2
    ] == ("c", 1, 0.75)


def test_saved_layered_model_allows_threshold_but_rejects_accepts_missing_option(
    spark, tmp_path
):
    path = str(tmp_path / "model.json")
    save_model(spark, create_tenure_model(), path)
    assert load_model(spark, path, threshold=0.2).cutoff == 0.2
    with pytest.raises(ModelError, match="accepts_missing cannot be set"):
        load_model(spark, path, accepts_missing=True)


def test_model_trained_on_feature_file_columns_scores_raw_records(spark, tmp_path):
    estimator = SimpleNamespace(
        feature_names_in_=[
            "Contract_Two_year",
            "Contract_Month-to-month",
            "SeniorCitizen",
        ],
        predict=lambda pdf: pdf.sum(axis=1),
    )
    model = SuppliedModel.from_object(spark, estimator)
    raw_path = write_csv_file(tmp_path / "raw.csv", CUSTOMERS[:2])
    output_path = str(tmp_path / "predictions.csv")
    score_file(
        spark,
        prepare_file(spark, raw_path, str(tmp_path / "features")).path,
        model,
        output_path,
    )
    expected = [("007", 0, 0.0), ("7", 1, 1.0)]
    assert collect_sorted_rows(read_predictions(spark, output_path)) == expected
    assert (
        collect_sorted_rows(
            score_records(table(spark, EXTRACT_SCHEMA, CUSTOMERS[:2]), model)
        )
        == expected
    )


def create_identity_model(spark, feature: str) -> SuppliedModel:
    """Create a model that returns its only input feature as the probability."""
    estimator = SimpleNamespace(
        feature_names_in_=[feature], predict=lambda pdf: pdf[feature]
    )
    return SuppliedModel.from_object(spark, estimator)


def test_one_hot_feature_names_resolve_to_correct_categories(spark, tmp_path, caplog):
    payment_methods = {
        "auto": "Credit card (automatic)",
        "upper": "CREDIT CARD",
        "plain": "Credit card",
    }
    records = [
        make_customer(customerid=customer_id, paymentmethod=method)
        for customer_id, method in payment_methods.items()
    ]
    raw_path = write_csv_file(tmp_path / "raw.csv", records)
    output_path = str(tmp_path / "out.csv")
    features_path = prepare_file(spark, raw_path, str(tmp_path / "features")).path

    def get_positive_ids(predictions_df) -> list[str]:
        return [
            row[0]
            for row in collect_sorted_rows(predictions_df.filter("prediction = 1"))
        ]

    def get_positives_from_file(feature: str) -> list[str]:
        score_file(
            spark, features_path, create_identity_model(spark, feature), output_path
        )
        return get_positive_ids(read_predictions(spark, output_path))

    def get_positives_from_records(feature: str) -> list[str]:
        extract_df = table(spark, EXTRACT_SCHEMA, records)
        return get_positive_ids(
            score_records(extract_df, create_identity_model(spark, feature))
        )

    autopay_feature = "PaymentMethod_Credit_card_(automatic)"
    assert (
        get_positives_from_file(autopay_feature)
        == get_positives_from_records(autopay_feature)
        == ["auto"]
    )
    assert get_positives_from_file("paymentmethod_CREDIT_CARD") == ["upper"]
    assert get_positives_from_file("paymentmethod_Credit_card__2") == ["plain"]
    with pytest.raises(ModelError, match="only a fit"):
        get_positives_from_records("paymentmethod_Credit_card__2")
    assert "which are 0" not in caplog.text
    assert get_positives_from_file("PaymentMethod_Cash") == []
    assert "which are 0: PaymentMethod_Cash" in caplog.text


def test_model_table_supports_many_models(spark):
    rows = [
        replace(create_tenure_model(), name=f"{i:03d}").to_dict() for i in range(150)
    ]
    assert len(get_all_models(table(spark, MODEL_SCHEMA, rows))) == 150


def test_expression_and_matrix_scoring_agree(spark, awkward_dir):
    features_df = read_table(spark, awkward_dir, "feature_rows")
    logistic = load_saved_model(spark, awkward_dir, "logistic")
    identity_layer = Layer("linear", np.ones((1, 1)), np.zeros(1))
    network = replace(logistic, layers=[*logistic.layers, identity_layer])
    assert_same_rows(
        score_features(features_df, logistic), score_features(features_df, network)
    )


def test_batched_forward_pass_exactly_matches_per_row_outputs(spark, small_dir):
    layers = load_saved_model(spark, small_dir, "network").layers
    rows = np.random.default_rng(0).random((101, 26))
    per_row_outputs = [forward(layers, row[None, :])[0] for row in rows]
    assert forward(layers, rows).tolist() == per_row_outputs


def test_scores_are_independent_of_batch_size_and_partitioning(
    spark, small_dir, set_option
):
    features_df = read_table(spark, small_dir, "feature_rows")
    network = load_saved_model(spark, small_dir, "network")
    expected = collect_sorted_rows(score_features(features_df, network))
    set_option("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    assert (
        collect_sorted_rows(
            score_features(features_df.repartition(5, col("tenure")), network)
        )
        == expected
    )


def test_rejects_mismatched_layer_shapes():
    with pytest.raises(ModelError, match="layer 1"):
        replace(
            create_tenure_model(),
            layers=[Layer("linear", np.ones((1, 2)), np.zeros(1))],
        )


def test_score_file_overwrites_existing_predictions(spark, tmp_path):
    model_path = str(tmp_path / "model.json")
    output_path = str(tmp_path / "new" / "predictions.csv")
    save_model(spark, create_tenure_model(), model_path)
    for tenure in ("0.1", "0.9"):
        features_path = write_csv_file(
            tmp_path / "features.csv", [{"tenure": tenure, "customerID": "007"}]
        )
        assert score_file(spark, features_path, model_path, output_path) == TableShape(
            1, 3
        )
    assert collect_sorted_rows(read_predictions(spark, output_path)) == [
        ("007", 1, 0.9)
    ]


def test_score_file_validates_inputs_before_writing(spark, tmp_path):
    features_path = write_csv_file(
        tmp_path / "features.csv", [{"customerid": "1", "age": "3"}]
    )
    output_path = tmp_path / "predictions.csv"
    with pytest.raises(MissingInputError, match="absent.csv"):
        score_file(
            spark, str(tmp_path / "absent.csv"), create_tenure_model(), str(output_path)
        )
    with pytest.raises(MissingInputError, match="absent.json"):
        score_file(
            spark, features_path, str(tmp_path / "absent.json"), str(output_path)
        )
    with pytest.raises(ModelError, match="unreadable"):
        score_file(spark, features_path, features_path, str(output_path))
    with pytest.raises(MissingColumnsError, match="tenure"):
        score_file(spark, features_path, create_tenure_model(), str(output_path))
    assert not output_path.exists()
