"""Tests for data cleaning, feature fitting and feature file preparation."""

import codecs
import csv
import gzip
import re
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from holdfast.errors import MissingColumnsError, MissingInputError
from holdfast.features import fit as fit_module
from holdfast.features.feature_file import read_feature_file, read_packed_features
from holdfast.features.fit import FeatureFit
from holdfast.features.matrix import build_feature_matrix
from holdfast.features.roles import CUSTOMER_ROLES, ColumnRoles
from holdfast.jobs.prepare import TableShape, prepare_file
from holdfast.schema import CUSTOMER_COLUMNS, DOUBLE, STRING, struct
from holdfast.session import create_local_df
from tests.awkward_data import EDGE_CASE_IDS, EDGE_CASE_CATEGORIES, make_customer
from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.samples import CUSTOMERS, write_csv_file

ROLES = ColumnRoles(key="id", order="place", categories=["c"], scaled=["x"])


def create_input_df(spark, *rows):
    return create_local_df(spark, rows, struct(id=STRING, c=STRING, x=DOUBLE))


def create_flags_df(spark, *values):
    return create_local_df(
        spark, [(value,) for value in values], struct(multiplelines=STRING)
    )


@pytest.mark.parametrize(
    ("unknown", "expected"),
    [
        ("number", [1, 0, 0, None, 1, None, None]),
        ("keep", ["1", "0", "0", "No internet service", "1", "yes", None]),
    ],
)
def test_clean_applies_unknown_value_policy(spark, unknown, expected):
    raw_df = create_flags_df(
        spark, "Yes", "No", "No phone service", "No internet service", "1", "yes", None
    )
    assert [
        row[0] for row in CUSTOMER_ROLES.clean(raw_df, unknown).collect()
    ] == expected


def test_unknown_values_raise_in_error_mode(spark):
    assert collect_sorted_rows(
        CUSTOMER_ROLES.clean(create_flags_df(spark, "Yes", None), "error")
    ) == [(None,), (1,)]
    with pytest.raises(
        SparkRuntimeException, match="unknown value in multiplelines: yes"
    ):
        CUSTOMER_ROLES.clean(create_flags_df(spark, "yes"), "error").collect()


def test_one_hot_columns_are_sorted_and_null_encodes_as_zeros(spark):
    input_df = create_input_df(
        spark, ("a", "v1.2", 0.0), ("b", "Card (auto)", 5.0), ("c", None, 10.0)
    )
    features_df = FeatureFit.of(input_df, ROLES).transform(input_df)
    assert features_df.columns == ["id", "x", "c_Card_(auto)", "c_v1.2"]
    assert collect_sorted_rows(features_df) == [
        ("a", 0.0, 0, 1),
        ("b", 0.5, 1, 0),
        ("c", 1.0, 0, 0),
    ]


def test_colliding_one_hot_column_names_get_suffixes(spark):
    input_df = create_input_df(
        spark, *[("a", category, 0.0) for category in ("a b", "a_b", "A B", "a_b__2")]
    )
    names = FeatureFit.of(input_df, ROLES).feature_names
    assert names == ["x", "c_A_B", "c_a_b__2", "c_a_b__3", "c_a_b__2__2"]


def test_reloaded_fit_produces_same_feature_columns_on_new_data(spark, tmp_path):
    path = str(tmp_path / "fit.json")
    FeatureFit.of(
        create_input_df(spark, ("a", "a", 0.0), ("b", "b", 10.0)), ROLES
    ).save(spark, path)
    fit = FeatureFit.load(spark, path)
    features_df = fit.transform(
        create_input_df(spark, ("n", "new", 15.0)), fit.n_unseen()
    )
    assert features_df.columns[:4] == ["id", "x", "c_a", "c_b"]
    assert collect_sorted_rows(features_df) == [("n", 1.5, 0, 0, 1)]


def test_high_cardinality_categories_are_not_inlined_in_plan(spark):
    input_df = spark.range(25_000).selectExpr(
        "string(id) id", "lpad(id, 5, '0') c", "0d x"
    )
    features_df = FeatureFit.of(input_df, ROLES).transform_packed(
        input_df.filter("id in ('0', '24999')")
    )
    assert [row[2] for row in collect_sorted_rows(features_df)] == [
        [1] + [0] * 24_999,
        [0] * 24_999 + [1],
    ]
    assert "12345" not in re.sub(r"#\d+|id=\d+", "", get_physical_plan(features_df))


def test_categories_above_broadcast_limit_use_shuffle_join(
    spark, monkeypatch, no_automatic_broadcast
):
    monkeypatch.setattr(fit_module, "MAX_BROADCAST_BYTES", 0)
    input_df = create_input_df(
        spark, ("a", "y", 0.0), ("b", "x", 0.0), ("c", None, 0.0)
    )
    features_df = FeatureFit.of(input_df, ROLES).transform_packed(input_df)
    assert "Broadcast" not in get_physical_plan(features_df)
    assert [row[2] for row in collect_sorted_rows(features_df)] == [
        [0, 1],
        [1, 0],
        [0, 0],
    ]


def test_feature_file_is_consistent_across_csv_readers(spark, tmp_path, set_option):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", False)
    records = [
        make_customer(customerid=customer_id, contract=category, remark=category)
        for customer_id, category in zip(EDGE_CASE_IDS, EDGE_CASE_CATEGORIES * 2)
    ]
    path = prepare_file(
        spark, write_csv_file(tmp_path / "raw.csv", records), f"{tmp_path}/f"
    ).path
    parts = [
        part.read_text(encoding="utf-8").splitlines()
        for part in Path(path).glob("part-*")
    ]
    csv_rows = [row for lines in parts for row in csv.DictReader(lines)]
    features_df, fit = read_feature_file(spark, path)
    spark_rows = [
        {
            name: "" if value is None else str(value)
            for name, value in row.asDict().items()
        }
        for row in features_df.collect()
    ]
    assert len(parts) > 1 and sorted(csv_rows, key=repr) == sorted(spark_rows, key=repr)
    packed_rows = read_packed_features(spark, path).collect()
    assert {row.customerid: (row.remark, row.indicators) for row in packed_rows} == {
        row["customerid"]: (
            row["remark"],
            [row[column] == value for column, value, _ in fit.indicators],
        )
        for row in records
    }


def test_feature_matrix_requires_key_column(spark):
    with pytest.raises(MissingColumnsError, match="customerid"):
        build_feature_matrix(create_input_df(spark))


def test_prepare_file_writes_expected_features(spark, tmp_path):
    reordered_rows = [
        {name.upper(): row[name] for name in reversed(row)} for row in CUSTOMERS
    ]
    raw_path = write_csv_file(tmp_path / "raw.csv", reordered_rows)
    result = prepare_file(spark, raw_path, str(tmp_path / "new" / "features"))
    features_df, fit = read_feature_file(spark, result.path)
    assert result.path.endswith("new/features.csv")
    assert (result.raw, result.features) == (TableShape(5, 20), TableShape(4, 21))
    assert features_df.columns == ["customerid", *fit.feature_names]
    selected_df = features_df.select(
        "customerid", "tenure", "monthlycharges", "contract_Two_year"
    )
    assert collect_sorted_rows(selected_df) == [
        (None, None, 50.0, 0),
        (" x ", 1.0, 50.0, 0),
        ("007", 0.0, 50.0, 0),
        ("7", 0.5, 50.0, 1),
    ]


def test_deduplication_keeps_first_record_across_file_splits(
    spark, tmp_path, set_option
):
    set_option("spark.sql.files.maxPartitionBytes", 2000)
    records = [
        make_customer(customerid=str(i % 7), seniorcitizen=str(i)) for i in range(300)
    ]
    raw_path = write_csv_file(tmp_path / "raw.csv", records)
    features_df, _ = read_feature_file(
        spark, prepare_file(spark, raw_path, str(tmp_path / "out")).path
    )
    assert collect_sorted_rows(features_df.select("seniorcitizen")) == [
        (i,) for i in range(7)
    ]


def test_saved_fit_preserves_schema_when_category_is_missing(spark, tmp_path):
    output_path = str(tmp_path / "features.csv")
    first_result = prepare_file(
        spark, write_csv_file(tmp_path / "first.csv", CUSTOMERS), output_path
    )
    later_path = write_csv_file(tmp_path / "later.csv", [make_customer(tenure="50")])
    assert prepare_file(
        spark, later_path, output_path, first_result.fit
    ).features == TableShape(1, 21)
    assert collect_sorted_rows(
        read_feature_file(spark, output_path)[0].select("tenure")
    ) == [(2.0,)]


@pytest.mark.parametrize(
    ("name", "pack"), [("raw.csv", bytes), ("raw.csv.gz", gzip.compress)]
)
def test_prepare_file_handles_byte_order_mark_and_compression(
    spark, tmp_path, name, pack
):
    content = Path(write_csv_file(tmp_path / "plain.csv", CUSTOMERS)).read_bytes()
    (tmp_path / name).write_bytes(pack(codecs.BOM_UTF8 + content))
    assert prepare_file(
        spark, str(tmp_path / name), str(tmp_path / "out")
    ).features == TableShape(4, 21)


def test_prepare_file_handles_header_only_input(spark, tmp_path):
    (tmp_path / "raw.csv").write_text(",".join(CUSTOMER_COLUMNS) + "\n")
    result = prepare_file(spark, str(tmp_path / "raw.csv"), str(tmp_path / "features"))
    assert result.features == TableShape(0, 17)


def test_prepare_file_reports_missing_file_or_column(spark, tmp_path):
    with pytest.raises(MissingInputError, match="absent.csv"):
        prepare_file(spark, str(tmp_path / "absent.csv"), str(tmp_path / "features"))
    partial_path = write_csv_file(tmp_path / "partial.csv", [{"customerID": "1"}])
    with pytest.raises(MissingColumnsError, match="gender"):
        prepare_file(spark, partial_path, str(tmp_path / "features"))
