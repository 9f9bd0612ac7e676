"""Test the CSV, archive and table sinks, and publishing to multiple sinks."""

from datetime import timedelta

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id, when

from holdfast import storage
from holdfast.jobs.archive_upkeep import compact_archive, correct_run
from holdfast.jobs.score import read_predictions
from holdfast.schema import PREDICTION_SCHEMA, RUN_SCHEMA, struct
from holdfast.session import create_local_df
from holdfast.sinks.archive import PredictionArchive
from holdfast.sinks.files import repartition_for_write, write_csv
from holdfast.sources.tables import read_table
from tests.comparison import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.samples import PREDICTIONS, RUN_TS, write_csv_file

NEXT_DAY = RUN_TS + timedelta(days=1)


@pytest.fixture
def predictions(spark):
    return create_local_df(spark, PREDICTIONS, PREDICTION_SCHEMA)


@pytest.fixture
def breaking_off(spark):
    """Return a predictions DataFrame where one task fails and the others succeed."""
    label = when(col("id") < 3, 1).otherwise(raise_error("executor lost"))
    df = spark.range(0, 4, 1, 4)
    return df.select(
        col("id").cast("string").alias("customerid"), label.alias("prediction")
    )


@settings(max_examples=8, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.none() | st.text("0a ,\"\\#\t'é📞\ufeff ", min_size=1, max_size=6),
            st.none() | st.integers(0, 1),
            st.none() | st.floats(allow_nan=False),
        ),
        min_size=30,
    )
)
@example([('a"\x00"', 1, 0.5), ('\\"', None, None), (None, None, None)])
def test_csv_round_trip_preserves_values(spark, tmp_path_factory, rows):
    path = str(tmp_path_factory.mktemp("csv") / "predictions.csv")
    assert write_csv(create_local_df(spark, rows, PREDICTION_SCHEMA), path) == len(rows)
    actual = read_predictions(spark, path).collect()
    assert sorted(repr(tuple(row)) for row in actual) == sorted(map(repr, rows))


def test_archive_round_trip_preserves_runs(spark, awkward_dir, tmp_path):
    runs = read_table(spark, awkward_dir, "prediction_runs")
    archive = PredictionArchive(spark, str(tmp_path))
    for _ in range(2):
        assert archive.put_runs(runs) == runs.count()
    assert_same_rows(archive.read().select(*RUN_SCHEMA.names), runs)


def test_run_filename_includes_timestamp(spark, predictions, tmp_path):
    PredictionArchive(spark, str(tmp_path)).put(predictions, RUN_TS)
    names = [path.name for path in (tmp_path / "predictions").iterdir()]
    assert names == ["predictions_20250309_023005.csv"]


def test_correct_run_leaves_other_runs_unchanged(spark, predictions, tmp_path):
    archive = PredictionArchive(spark, str(tmp_path))
    for run_ts in (RUN_TS, NEXT_DAY):
        archive.put(predictions.union(predictions), run_ts)
    other_run_files = set(tmp_path.glob("predictions/*0309*/*"))
    for _ in range(2):
        assert correct_run(archive, NEXT_DAY) == 3
    assert collect_sorted_rows(archive.read_run(NEXT_DAY)) == PREDICTIONS[1:]
    assert archive.read_run(RUN_TS).count() == 8
    assert set(tmp_path.glob("predictions/*0309*/*")) == other_run_files


def test_correct_run_supports_single_external_file(spark, tmp_path):
    row = {"customerID": "007", "prediction": "Yes"}
    write_csv_file(
        tmp_path / "predictions" / "predictions_20250309_023005.csv", [row, row]
    )
    archive = PredictionArchive(spark, str(tmp_path))
    assert correct_run(archive, RUN_TS) == 1
    assert collect_sorted_rows(archive.read()) == [(RUN_TS, "007", "Yes", None, True)]


def test_failed_overwrite_preserves_existing_run(
    spark, predictions, breaking_off, tmp_path
):
    archive = PredictionArchive(spark, str(tmp_path))
    archive.put(predictions, RUN_TS)
    with pytest.raises(SparkRuntimeException):
        archive.put(breaking_off, RUN_TS)
    assert (
        collect_sorted_rows(archive.read().select(*PREDICTION_SCHEMA.names))
        == PREDICTIONS
    )


@pytest.mark.parametrize("step", ["write_json", "rename"])
def test_interrupted_commit_keeps_existing_runs(
    spark, predictions, tmp_path, monkeypatch, step
):
    archive = PredictionArchive(spark, str(tmp_path))
    archive.put(predictions, RUN_TS)

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    for run_ts in (RUN_TS, NEXT_DAY):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(storage, step, raise_interrupt)
            archive.put(predictions.limit(1), run_ts)
    assert (
        collect_sorted_rows(archive.read().select(*PREDICTION_SCHEMA.names))
        == PREDICTIONS
    )
    assert archive.put(predictions.limit(1), RUN_TS) == archive.read().count() == 1


def test_put_runs_commits_once_and_read_planning_opens_no_run_files(
    spark, awkward_dir, tmp_path, monkeypatch
):
    rename, rename_calls = storage.rename, []
    monkeypatch.setattr(
        storage, "rename", lambda *args: rename_calls.append(rename(*args))
    )
    monkeypatch.delattr(storage, "first_line")
    archive = PredictionArchive(spark, str(tmp_path))
    n_rows = archive.put_runs(read_table(spark, awkward_dir, "prediction_runs"))
    assert (archive.read().count(), len(archive.run_times()), len(rename_calls)) == (
        n_rows,
        8,
        1,
    )


def test_archive_reads_runs_with_mixed_label_types(spark, predictions, tmp_path):
    archive = PredictionArchive(spark, str(tmp_path))
    archive.put(predictions, RUN_TS)
    archive.put(predictions.withColumn("prediction", lit("Yes")), NEXT_DAY)
    assert collect_sorted_rows(archive.read().select("prediction").distinct()) == [
        ("0",),
        ("1",),
        ("Yes",),
    ]


@pytest.mark.parametrize("labels", [[1, -2], [1.0, 2.5], ["1", "007"], ["No", "1"]])
def test_read_predictions_preserves_label_type_of_external_file(
    spark, tmp_path, labels
):
    rows = [{"customerID": "a", "prediction": label} for label in labels]
    path = write_csv_file(tmp_path / "a.csv", rows)
    assert repr(
        [row.prediction for row in read_predictions(spark, path).collect()]
    ) == repr(labels)


def test_repartition_for_write_distributes_identical_rows_without_sampling(spark):
    df = repartition_for_write(
        spark.range(0, 640, 1, 64).select(lit(1).alias("run")), "run"
    )
    assert "rangepartitioning" not in get_physical_plan(df)
    assert df.select(spark_partition_id()).distinct().count() > 3


def test_compaction_reads_single_files_with_either_schema(spark, tmp_path):
    folder = tmp_path / "predictions"
    label_only_row = {"customerID": "007", "prediction": 1}
    write_csv_file(
        folder / "predictions_20250309_023005.csv", [label_only_row, label_only_row]
    )
    null_score_row = label_only_row | {"churn_probability": None}
    write_csv_file(folder / "predictions_20250310_023005.csv", [null_score_row])
    history = compact_archive(
        PredictionArchive(spark, str(tmp_path)), str(tmp_path / "history")
    )
    assert collect_sorted_rows(history) == [
        (RUN_TS, RUN_TS.date(), "007", 1, None, True, 2),
        (NEXT_DAY, NEXT_DAY.date(), "007", 1, None, False, 1),
    ]
    assert (tmp_path / "history" / "run_date=2025-03-10").is_dir()
