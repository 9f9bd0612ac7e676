"""Tests for table maintenance jobs: persisted output, idempotency and failure recovery."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, raise_error, xxhash64
from holdfast.jobs.customer_master import CustomerMaster
from holdfast.jobs.intake import load_reseller_lines, quarantine_invalid
from holdfast.jobs.latest_predictions import LatestPredictions
from holdfast.jobs.rescoring import backfill
from holdfast.plans import quality_sql, upkeep_sql
from holdfast.quality.duplicates import find_duplicate_drops
from holdfast.schema import LINE_SCHEMA
from holdfast.session import create_local_df
from holdfast.sinks.merged_table import MergedTable
from holdfast.sources.tables import read_table
from tests.awkward_data import TIMES, make_customer, write_tables
from tests.comparison import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)


def make_out_of_order_batches(df) -> list:
    """Split rows into three batches spanning files and runs, out of order and with one replayed."""
    return [
        df.filter(pmod(F.hash(*df.columns), 3) == bucket) for bucket in (2, 0, 1, 2)
    ]


@pytest.mark.parametrize("max_changes", [0, 2])
def test_customer_master_merge_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path, max_changes
):
    master = CustomerMaster(spark, str(tmp_path), max_changes)
    for batch_df in make_out_of_order_batches(
        read_table(spark, awkward_dir, "customer_drops")
    ):
        master.merge_drops(batch_df)
    master.merge_extract(read_table(spark, awkward_dir, "customer_extract"))
    assert_same_rows(master.read(), run_sql(upkeep_sql.CUSTOMER_MASTER, awkward_dir))


@pytest.mark.parametrize("max_changes", [0, 2])
def test_failed_merge_preserves_previous_table_version(
    spark, awkward_dir, tmp_path, max_changes
):
    latest = LatestPredictions(spark, str(tmp_path), max_changes)
    first_batch_df, *remaining_batches = make_out_of_order_batches(
        read_table(spark, awkward_dir, "prediction_runs")
    )
    latest.merge_runs(first_batch_df)
    rows_before_failure = collect_sorted_rows(latest.read())
    with pytest.raises(SparkRuntimeException):
        latest.merge_runs(
            remaining_batches[0].withColumn(
                "prediction", raise_error("stop").cast("int")
            )
        )
    # Simulate partial output from a writer that was killed before it could clean up.
    (tmp_path / "00000002-full").mkdir(exist_ok=True)
    (tmp_path / "00000002-full" / "part-0.parquet").write_text("half")
    assert collect_sorted_rows(latest.read()) == rows_before_failure
    for batch_df in remaining_batches:
        latest.merge_runs(batch_df)
    assert_same_rows(latest.read(), run_sql(upkeep_sql.LATEST_PREDICTIONS, awkward_dir))


def test_only_large_batches_trigger_full_table_rewrite(spark, tmp_path):
    def make_batch(n_rows: int, value: int):
        return (
            spark.range(n_rows).select(xxhash64("id"), lit(value)).toDF("key", "value")
        )

    def get_max_per_key(df):
        return df.groupBy("key").agg(F.max("value").alias("value"))

    table = MergedTable(
        spark,
        str(tmp_path),
        make_batch(0, 0).schema,
        "key",
        get_max_per_key,
        max_changes=2,
    )
    for value, n_rows in enumerate([10_000, 100, 100, 100]):
        table.merge(make_batch(n_rows, value))
    matched_df = table.read(keys=make_batch(101, 0))
    assert collect_sorted_rows(matched_df.groupBy("value").count()) == [
        (0, 1),
        (3, 100),
    ]
    assert "PushedFilters: [In(_bucket" in get_physical_plan(matched_df, "formatted")
    for value, n_rows in [(4, 9_000), (5, 100)]:
        table.merge(make_batch(n_rows, value))
    versions = [
        (path.name[9:], pq.read_table(path).num_rows)
        for path in sorted(tmp_path.iterdir())
    ]
    assert versions == [
        ("full", 10_000),
        ("changes", 100),
        ("changes", 100),
        ("merged", 100),
        ("changes", 9_000),
        ("full", 10_000),
    ]
    assert collect_sorted_rows(table.read().groupBy("value").count()) == [
        (0, 1_000),
        (4, 8_900),
        (5, 100),
    ]


def test_upserts_write_incremental_changes_by_default(spark, awkward_dir, tmp_path):
    for _ in range(2):
        runs_df = read_table(spark, awkward_dir, "prediction_runs")
        LatestPredictions(spark, str(tmp_path / "latest")).merge_runs(runs_df)
        drops_df = read_table(spark, awkward_dir, "customer_drops")
        CustomerMaster(spark, str(tmp_path / "master")).merge_drops(drops_df)
    assert len(list(tmp_path.glob("*/00000002-changes"))) == 2


def test_every_record_is_accepted_or_quarantined_unchanged(
    spark, awkward_dir, tmp_path
):
    drops_df = read_table(spark, awkward_dir, "customer_drops")
    accepted_df, quarantined_df = quarantine_invalid(drops_df, str(tmp_path))
    assert_same_rows(
        accepted_df.unionByName(quarantined_df.drop("bad_columns")), drops_df
    )
    assert (
        spark.read.parquet(str(tmp_path / "verdict=accepted")).count()
        == accepted_df.count()
        > 0
    )


def test_malformed_lines_are_quarantined_with_raw_text(spark, tmp_path):
    files = {
        "a.csv": ["Tenure,CustomerID", "5,007", '6,"cut'],
        "b.csv": ["tenure", "7"],
    }
    lines = [(name, i, line) for name in files for i, line in enumerate(files[name], 1)]
    accepted_df, quarantined_df = load_reseller_lines(
        create_local_df(spark, lines, LINE_SCHEMA), str(tmp_path)
    )
    assert collect_sorted_rows(
        accepted_df.select("status", "customerid", "tenure")
    ) == [("ok", "007", "5")]
    assert collect_sorted_rows(quarantined_df) == [
        ("a.csv", 3, "bad_quotes", '6,"cut'),
        ("b.csv", 2, "no_key", "7"),
    ]


def test_find_duplicate_drops_is_exact_despite_hash_collisions(
    spark, tmp_path, small_dir
):
    ids_per_drop = [
        ("a", "a", "b"),
        ("a", "b", "b"),
        ("c", "c", "c"),
        ("b", "a", "b"),
        ("b", "a", "a"),
    ]
    rows = [
        make_customer(customerid=customer_id, drop_ts=drop_ts)
        for drop_ts, customer_ids in zip(TIMES, ids_per_drop)
        for customer_id in customer_ids
    ]
    data_dir = write_tables(tmp_path, small_dir, customer_drops=rows)
    result_df = find_duplicate_drops(
        read_table(spark, data_dir, "customer_drops"), row_hash=lit(0)
    )
    assert [row[2] for row in collect_sorted_rows(result_df)] == [
        None,
        None,
        None,
        TIMES[1],
        TIMES[0],
    ]
    assert_same_rows(result_df, run_sql(quality_sql.REPEATED_DROPS, data_dir))
