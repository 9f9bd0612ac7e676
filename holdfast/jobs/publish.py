"""Publish predictions to the archive and table sinks. A failure in one does not block the other."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from holdfast.errors import SinkWriteError
from holdfast.jobs.score import read_predictions
from holdfast.sinks.append_table import AppendTable
from holdfast.sinks.archive import PredictionArchive, format_run_timestamp

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Sinks:
    """Destinations for published predictions. A sink set to None is skipped."""

    archive: PredictionArchive | None = None
    table: AppendTable | None = None


@dataclass(frozen=True)
class SinkResult:
    """The result of writing to one sink. `status` is 'written', 'skipped' or 'failed'."""

    sink: str
    status: str
    n_rows: int = 0
    error_text: str | None = None


def make_load_id(run_ts: datetime) -> str:
    """Return the idempotency key used to append a run to the table."""
    return f"run-{format_run_timestamp(run_ts)}"


def publish_file(
    spark: SparkSession, path: str, run_ts: datetime, sinks: Sinks
) -> list[SinkResult]:
    """Publish a predictions CSV as one run. Raise if the file is missing or any sink fails."""
    return require_success(publish_run(read_predictions(spark, path), run_ts, sinks))


def publish_run(
    predictions: DataFrame, run_ts: datetime, sinks: Sinks
) -> list[SinkResult]:
    """Archive one run, then append it to the table even if archiving failed.

    Each sink evaluates `predictions`, so pass a materialized or cached DataFrame.
    """
    return [
        _try_write_sink(
            "archive", sinks.archive, lambda archive: archive.put(predictions, run_ts)
        ),
        _try_write_sink(
            "table",
            sinks.table,
            lambda table: table.append(predictions, make_load_id(run_ts)),
        ),
    ]


def publish_runs(
    runs: DataFrame, sinks: Sinks, load_id: str | None = None
) -> list[SinkResult]:
    """Publish every `run_ts` in `runs` like `publish_run`, using a single job per sink."""
    return [
        _try_write_sink(
            "archive", sinks.archive, lambda archive: archive.put_runs(runs)
        ),
        _try_write_sink(
            "table",
            sinks.table,
            lambda table: table.append(runs.drop("run_ts"), load_id),
        ),
    ]


def require_success(results: list[SinkResult]) -> list[SinkResult]:
    """Raise SinkWriteError if any sink failed; otherwise return the results unchanged."""
    failures = [
        f"{item.sink}: {item.error_text}" for item in results if item.status == "failed"
    ]
    if failures:
        raise SinkWriteError("; ".join(failures))
    return results


def _try_write_sink(name: str, sink, write_fn: Callable[..., int]) -> SinkResult:
    if sink is None:
        log.warning("No %s is configured; skipping it", name)
        return SinkResult(name, "skipped")
    try:
        n_rows = write_fn(sink)
    except Exception as error:
        log.error("Writing to the %s failed: %s", name, error)
        summary = " ".join(str(error).splitlines()[:2])
        return SinkResult(
            name, "failed", error_text=f"{type(error).__name__}: {summary}"
        )
    log.info("Wrote %d rows to the %s", n_rows, name)
    return SinkResult(name, "written", n_rows)
