"""Score and publish each customer file as it arrives."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    monotonically_increasing_id,
    regexp_replace,
    timestamp_seconds,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from holdfast.functions.times import utc_second
from holdfast.jobs.publish import Sinks, publish_runs, require_success
from holdfast.models.base import Model
from holdfast.models.scoring import score_drops_independently
from holdfast.operators.skew import broadcast_if_small
from holdfast.schema import (
    CUSTOMER_TYPES,
    DROP_SCHEMA,
    ROW_ID,
    STRING,
    TIMESTAMP_NTZ,
    struct,
)
from holdfast.scratch import materialize
from holdfast.session import create_local_df
from holdfast.streaming.plumbing import StreamRun, watch_csv


def score_on_arrival(
    spark: SparkSession,
    input_dir: str,
    model: Model,
    sinks: Sinks,
    run: StreamRun,
    plain_files: bool = False,
) -> StreamingQuery:
    """Score each file drop in `input_dir` as a separate run, archived under its `drop_ts`.

    A drop must arrive atomically, as a single file or a directory moved into place. All pending
    drops are scored independently in one job. A micro-batch replayed after a failure overwrites
    its archived runs and is not appended to the table again.

    The leading columns are row_id, drop_ts and exported_at. With `plain_files`, files contain only
    the customer columns, and each file or directory of Spark part files is one drop. Its run
    timestamp is its modification time to the second, or the next unused second on a collision.
    """

    def publish_batch(batch_df: DataFrame, load_id: str) -> None:
        if plain_files:
            runs_df = _score_plain_files(batch_df, model, sinks, run, load_id)
        else:
            predictions_df = materialize(score_drops_independently(batch_df, model))
            runs_df = predictions_df.withColumnRenamed("drop_ts", "run_ts")
        require_success(publish_runs(runs_df, sinks, load_id))

    stream_df = (
        _watch_plain_files(spark, input_dir)
        if plain_files
        else watch_csv(spark, input_dir, DROP_SCHEMA)
    )
    return run.each_batch(stream_df, "score_on_arrival", publish_batch)


def _watch_plain_files(spark: SparkSession, input_dir: str) -> DataFrame:
    return watch_csv(spark, input_dir, struct(**CUSTOMER_TYPES)).withColumns(
        {
            "path": regexp_replace("_metadata.file_path", r"/part-\d{5}-[^/]*$", ""),
            "modified": unix_seconds("_metadata.file_modification_time"),
            "split": F.struct("_metadata.file_name", "_metadata.file_block_start"),
        }
    )


def _score_plain_files(
    records_df: DataFrame, model: Model, sinks: Sinks, run: StreamRun, load_id: str
) -> DataFrame:
    """Score each path separately and assign it a run timestamp that is stable across replays."""
    spark = records_df.sparkSession
    indexed_df = records_df.withColumn(
        ROW_ID, F.struct("split", monotonically_increasing_id())
    )
    scored_df = materialize(
        score_drops_independently(indexed_df, model, "path", keep=["modified"])
    )

    def assign_run_times() -> dict[str, str]:
        used_times = set(sinks.archive.run_times() if sinks.archive else [])
        run_ts_by_path = {}
        drops_df = scored_df.groupBy("path").agg(
            utc_second(timestamp_seconds(F.max("modified")))
        )
        run_ts = datetime.min
        for modified_at, path in sorted(
            (modified_at, path) for path, modified_at in drops_df.collect()
        ):
            run_ts = max(run_ts, modified_at)
            while run_ts in used_times:
                run_ts += timedelta(seconds=1)
            used_times.add(run_ts)
            run_ts_by_path[path] = run_ts.isoformat()
        return run_ts_by_path

    run_ts_by_path = run.pinned(spark, f"run-times-{load_id}", assign_run_times)
    run_time_rows = [
        (path, datetime.fromisoformat(run_ts))
        for path, run_ts in run_ts_by_path.items()
    ]
    run_times_df = create_local_df(
        spark, run_time_rows, struct(path=STRING, run_ts=TIMESTAMP_NTZ)
    )
    return scored_df.join(broadcast_if_small(run_times_df), "path").drop(
        "path", "modified"
    )
