"""The end-to-end scoring pipeline: wait, ingest, prepare, score, archive and load."""

import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field
from datetime import datetime

from pyspark.sql import SparkSession

from holdfast import storage
from holdfast.errors import HoldfastError, StageFailedError
from holdfast.features.fit import FeatureFit
from holdfast.jobs.ledger import StageCheckpointStore
from holdfast.jobs.prepare import TableShape, prepare_file
from holdfast.jobs.publish import Sinks, make_load_id
from holdfast.jobs.score import read_predictions, score_file
from holdfast.models.base import Model
from holdfast.sinks.archive import format_run_timestamp
from holdfast.sources import raw_zone

log = logging.getLogger(__name__)

BUILD_STAGES = ("ingest", "prepare", "score")
STAGES = (*BUILD_STAGES, "archive", "load")

RETRY_SECONDS = 5 * 60


@dataclass(frozen=True)
class RunSettings:
    """Configuration shared across scoring runs.

    Attributes:
        source: The customer file or its directory. If None, use the copy in the raw zone.
        work_dir: Shared directory for the raw zone, feature file, latest predictions and stage
            checkpoints. Runs that share a directory must not execute concurrently.
        model: A model, or the path to a saved model.
        fit: Fitted categories and ranges for preprocessing. If None, refit on each file.
        model_options: Options for loading a pickled `model`; see SuppliedModel.
        keep_spelling: Whether output column names preserve the case of the source header.
    """

    source: str | None
    work_dir: str
    model: Model | str
    sinks: Sinks
    fit: FeatureFit | None = None
    poll_seconds: float = raw_zone.POLL_SECONDS
    wait_seconds: float = raw_zone.WAIT_SECONDS
    retry_seconds: float = RETRY_SECONDS
    model_options: Mapping[str, object] = field(default_factory=dict)
    keep_spelling: bool = False

    @property
    def raw_zone(self) -> str:
        return storage.join(self.work_dir, "raw")

    @property
    def features_path(self) -> str:
        return storage.join(self.work_dir, "features.csv")

    @property
    def predictions_path(self) -> str:
        return storage.join(self.work_dir, "latest_predictions.csv")


@dataclass(frozen=True)
class RunReport:
    """Stages executed by this call, and the 'raw', 'features', 'scored' and 'loaded' shapes."""

    executed: list[str]
    sizes: dict[str, TableShape]


def run_scoring(
    spark: SparkSession,
    settings: RunSettings,
    run_ts: datetime,
    until: str = STAGES[-1],
) -> RunReport:
    """Run the pipeline for `run_ts` (UTC) through stage `until`, resuming from its checkpoints.

    Rerunning with the same timestamp skips completed stages and never publishes twice. A failed
    stage is retried once, then raises StageFailedError with the stage name. Nothing is published
    unless scoring succeeds, and the table is loaded even if archiving fails.
    """
    return _ScoringRun(spark, settings, run_ts).carry_out(
        STAGES[: STAGES.index(until) + 1]
    )


class _ScoringRun:
    def __init__(self, spark: SparkSession, settings: RunSettings, run_ts: datetime):
        self.spark = spark
        self.settings = settings
        self.run_ts = run_ts
        self.ledger = StageCheckpointStore(
            spark, storage.join(settings.work_dir, "runs", format_run_timestamp(run_ts))
        )
        self.executed: list[str] = []
        self.steps: dict[
            str, tuple[Callable[[], dict[str, TableShape]], str | None]
        ] = {
            "ingest": (self._ingest, settings.raw_zone),
            "prepare": (self._prepare, settings.features_path),
            "score": (self._score, settings.predictions_path),
            "archive": (self._archive, None),
            "load": (self._load, None),
        }

    def carry_out(self, requested_stages: tuple[str, ...]) -> RunReport:
        sinks = {
            "archive": self.settings.sinks.archive,
            "load": self.settings.sinks.table,
        }
        configured = [stage for stage, sink in sinks.items() if sink is not None]
        unpublished = [
            stage for stage in configured if not self.ledger.is_finished(stage)
        ]
        if unpublished == configured:
            self._build(
                [stage for stage in self._unbuilt() if stage in requested_stages]
            )
        elif unpublished and not self.ledger.is_finished("score"):
            error = HoldfastError(
                "the predictions of this partly published run were overwritten"
            )
            raise StageFailedError(unpublished[0], error)
        self._publish([stage for stage in unpublished if stage in requested_stages])
        sizes = {
            name: TableShape(**size)
            for stage in STAGES
            for name, size in self.ledger.result(stage).items()
        }
        log.info(
            "Run %s succeeded through '%s': %s",
            self.run_ts,
            requested_stages[-1],
            sizes,
        )
        return RunReport(self.executed, sizes)

    def _unbuilt(self) -> tuple[str, ...]:
        for n_completed in range(len(BUILD_STAGES), 0, -1):
            if self.ledger.is_finished(BUILD_STAGES[n_completed - 1]):
                return BUILD_STAGES[n_completed:]
        return BUILD_STAGES

    def _build(self, stages: list[str]) -> None:
        if "ingest" in stages and self.settings.source is not None:
            self._wait()
        for stage in stages:
            self._run_stage(stage)

    def _publish(self, stages: list[str]) -> None:
        failures = []
        for stage in stages:
            try:
                self._run_stage(stage)
            except StageFailedError as failure:
                failures.append(failure)
        if failures:
            raise failures[0]

    def _run_stage(self, stage: str) -> None:
        stage_fn, output_path = self.steps[stage]
        try:
            sizes = stage_fn()
        except Exception as first_error:
            log.warning(
                "Stage '%s' failed and is tried once more: %s", stage, first_error
            )
            time.sleep(self.settings.retry_seconds)
            try:
                sizes = stage_fn()
            except Exception as error:
                log.error("Run %s failed in stage '%s': %s", self.run_ts, stage, error)
                raise StageFailedError(stage, error) from error
        self.ledger.record(
            stage, {name: asdict(size) for name, size in sizes.items()}, output_path
        )
        self.executed.append(stage)

    def _wait(self) -> None:
        settings = self.settings
        try:
            raw_zone.wait_for_delivery(
                self.spark,
                settings.source,
                settings.poll_seconds,
                settings.wait_seconds,
            )
        except Exception as error:
            raise StageFailedError("wait", error) from error

    def _ingest(self) -> dict[str, TableShape]:
        raw_zone.land_delivery(self.spark, self.settings.source, self.settings.raw_zone)
        return {}

    def _prepare(self) -> dict[str, TableShape]:
        settings = self.settings
        paths = [
            file.path
            for file in raw_zone.list_landed_files(self.spark, settings.raw_zone)
        ]
        prepared = prepare_file(
            self.spark,
            paths,
            settings.features_path,
            settings.fit,
            settings.keep_spelling,
        )
        return {"raw": prepared.raw, "features": prepared.features}

    def _score(self) -> dict[str, TableShape]:
        settings = self.settings
        input_path = settings.features_path
        output_path = settings.predictions_path
        size = score_file(
            self.spark, input_path, settings.model, output_path, settings.model_options
        )
        return {"scored": size}

    def _archive(self) -> dict[str, TableShape]:
        predictions = read_predictions(self.spark, self.settings.predictions_path)
        self.settings.sinks.archive.put(predictions, self.run_ts)
        return {}

    def _load(self) -> dict[str, TableShape]:
        predictions = read_predictions(self.spark, self.settings.predictions_path)
        n_rows = self.settings.sinks.table.append(
            predictions, make_load_id(self.run_ts)
        )
        return {"loaded": TableShape(n_rows, len(predictions.columns))}
