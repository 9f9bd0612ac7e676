"""End-to-end CLI tests, from argument parsing to persisted output."""

import shutil

import pyarrow.parquet as pq
import pytest

from holdfast import cli
from holdfast.jobs.customer_master import CustomerMaster
from holdfast.jobs.latest_predictions import LatestPredictions
from holdfast.models.artifacts import load_model, save_model
from holdfast.plans import risk_sql, upkeep_sql
from holdfast.session import DEFAULT_SETTINGS
from tests.comparison import assert_same_rows, run_sql
from tests.samples import CUSTOMERS, create_tenure_model, write_csv_file


@pytest.fixture
def holdfast(spark, small_dir, tmp_path, monkeypatch):
    """Return a CLI runner that expands @ to the test's temp directory and % to the data directory."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    write_csv_file(tmp_path / "inbox" / "customers.csv", CUSTOMERS)
    save_model(spark, create_tenure_model(), str(tmp_path / "model.json"))

    def run_cli(line: str, status: int = 0) -> None:
        argv = [
            arg.replace("@", str(tmp_path)).replace("%", small_dir)
            for arg in line.split()
        ]
        assert cli.main(argv) == status

    return run_cli


@pytest.mark.parametrize(
    "line",
    [
        "read-resellers --files @/inbox",
        "validate --drops %/customer_drops.parquet",
        "plan-history --drops %/customer_drops.parquet",
        "backfill --drops %/customer_drops.parquet --model @/model.json --model-name tenure",
    ],
)
def test_batch_commands_write_output_table(spark, holdfast, tmp_path, line):
    holdfast(f"{line} --output @/table")
    assert not spark.read.parquet(str(tmp_path / "table")).isEmpty()


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("current-risk --model @/model.json", "customer_drops"),
        ("remove-resends --set-aside @/late", "customer_drops"),
        ("daily-intake", "customer_drops"),
        ("running-fit", "customer_drops"),
        ("risk-alerts", "prediction_runs"),
        ("match-outcomes --reviews @/churn_outcomes", "prediction_runs"),
    ],
)
def test_streaming_jobs_run_with_cli_default_state_store(
    spark, holdfast, small_dir, tmp_path, set_option, job, table
):
    for name, value in DEFAULT_SETTINGS.items():
        if spark.conf.isModifiable(name):
            set_option(name, value)
    for name in (table, "churn_outcomes"):
        (tmp_path / name).mkdir()
        shutil.copy(f"{small_dir}/{name}.parquet", tmp_path / name)
    holdfast(f"stream {job} --inbox @/{table} --checkpoint @/progress --output @/table")
    part_metadata = map(pq.read_metadata, (tmp_path / "table").rglob("part-*.parquet"))
    assert sum(metadata.num_rows for metadata in part_metadata) > 0


def test_merge_commands_match_reference_sql(spark, holdfast, small_dir, tmp_path):
    input_args = "--extract %/customer_extract.parquet --drops %/customer_drops.parquet"
    holdfast(f"merge-master {input_args} --output @/master")
    holdfast("merge-latest --runs %/prediction_runs.parquet --output @/latest")
    master_df = CustomerMaster(spark, str(tmp_path / "master")).read()
    latest_df = LatestPredictions(spark, str(tmp_path / "latest")).read()
    assert_same_rows(master_df, run_sql(upkeep_sql.CUSTOMER_MASTER, small_dir))
    assert_same_rows(latest_df, run_sql(upkeep_sql.LATEST_PREDICTIONS, small_dir))


def test_train_command_saves_model(spark, holdfast, tmp_path):
    input_args = "--features %/feature_rows.parquet --reviews %/churn_outcomes.parquet"
    holdfast(f"train logistic {input_args} --output @/new.json")
    assert len(load_model(spark, str(tmp_path / "new.json")).inputs) == 26


def test_query_command_runs_named_query(spark, holdfast, small_dir, tmp_path):
    holdfast("query risk_streaks --data-dir % --output @/streaks")
    output_df = spark.read.parquet(str(tmp_path / "streaks"))
    assert_same_rows(output_df, run_sql(risk_sql.RISK_STREAKS, small_dir))


def test_failure_returns_nonzero_exit_status(holdfast, caplog):
    holdfast("ingest --raw-zone @/raw", status=1)
    assert "no source and no landed copy" in caplog.text
