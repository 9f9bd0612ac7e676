"""Handlers for the CLI subcommands. Each handler's docstring is also its help text."""

from argparse import Namespace

from pyspark.sql import SparkSession

from holdfast import storage
from holdfast.features.fit import FeatureFit
from holdfast.jobs import archive_upkeep, intake, rescoring
from holdfast.jobs.customer_master import CustomerMaster
from holdfast.jobs.daily_run import RunSettings, run_scoring
from holdfast.jobs.latest_predictions import LatestPredictions
from holdfast.jobs.plan_history import write_plan_history
from holdfast.jobs.prepare import prepare_file
from holdfast.jobs.publish import Sinks, publish_file
from holdfast.jobs.score import score_file
from holdfast.models.artifacts import load_model
from holdfast.plans.catalog import all_queries
from holdfast.schema import DROP_SCHEMA, OUTCOME_SCHEMA, RUN_SCHEMA
from holdfast.sinks.append_table import predictions_table
from holdfast.sinks.archive import PredictionArchive
from holdfast.sinks.files import write_table
from holdfast.sinks.jdbc_table import JdbcTable
from holdfast.sources import raw_zone
from holdfast.sources.csv_lines import read_lines
from holdfast.streaming.arrivals import score_on_arrival
from holdfast.streaming.current_risk import CurrentRisk
from holdfast.streaming.daily_intake import DailyIntake
from holdfast.streaming.outcome_matches import match_outcomes
from holdfast.streaming.plumbing import StreamRun, await_all, watch_parquet
from holdfast.streaming.resends import deduplicate_resends
from holdfast.streaming.risk_alerts import RiskAlerts
from holdfast.streaming.running_fit import RunningFit
from holdfast.training.classifiers import fit_forest, fit_network, train_candidate
from holdfast.training.logistic import train_logistic

TRAINERS = {"network": fit_network, "forest": fit_forest}

STREAM_INPUTS = {
    "current-risk": DROP_SCHEMA,
    "remove-resends": DROP_SCHEMA,
    "daily-intake": DROP_SCHEMA,
    "running-fit": DROP_SCHEMA,
    "risk-alerts": RUN_SCHEMA,
    "match-outcomes": RUN_SCHEMA,
}


def run(spark: SparkSession, args: Namespace) -> None:
    """Wait for the customer file, then land, prepare, score and publish it, or resume doing so."""
    settings = RunSettings(
        source=args.source,
        work_dir=args.work_dir,
        model=args.model,
        sinks=_build_sinks(spark, args),
        fit=_load_fit(spark, args),
        poll_seconds=args.poll_seconds,
        wait_seconds=args.wait_seconds,
        retry_seconds=args.retry_seconds,
        model_options=_model_options(args),
        keep_spelling=args.keep_spelling,
    )
    run_scoring(spark, settings, args.run_ts, args.until)


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Copy the delivered files unchanged into the raw zone."""
    raw_zone.land_delivery(spark, args.source, args.raw_zone)


def prepare(spark: SparkSession, args: Namespace) -> None:
    """Turn a raw customer file into the feature file."""
    raw_paths = raw_zone.resolve_input_paths(spark, args.raw)
    prepared = prepare_file(
        spark, raw_paths, args.features, _load_fit(spark, args), args.keep_spelling
    )
    if args.save_fit:
        prepared.fit.save(spark, args.save_fit)


def score(spark: SparkSession, args: Namespace) -> None:
    """Score a feature file into a predictions file."""
    options = _model_options(args)
    score_file(
        spark, args.features, args.model, args.predictions, options, args.keep_spelling
    )


def publish(spark: SparkSession, args: Namespace) -> None:
    """Archive a predictions file and append it to the table."""
    publish_file(spark, args.predictions, args.run_ts, _build_sinks(spark, args))


def watch(spark: SparkSession, args: Namespace) -> None:
    """Score and publish each customer file that appears in a folder."""
    model = load_model(spark, args.model, **_model_options(args))
    sinks = _build_sinks(spark, args)
    stream_run = StreamRun(args.checkpoint, args.poll_seconds)
    score_on_arrival(
        spark, args.inbox, model, sinks, stream_run, args.plain_files
    ).awaitTermination()


def stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a table up to date from the Parquet files that appear in a folder."""
    stream_run = StreamRun(args.checkpoint, args.poll_seconds)
    output_path = args.output
    stream_df = watch_parquet(spark, args.inbox, STREAM_INPUTS[args.job])
    match args.job:
        case "current-risk":
            model = load_model(spark, args.model)
            queries = [
                CurrentRisk(spark, output_path).start(stream_df, model, stream_run)
            ]
        case "remove-resends":
            queries = deduplicate_resends(
                stream_df, output_path, args.set_aside, stream_run
            )
        case "daily-intake":
            queries = [DailyIntake(spark, output_path).start(stream_df, stream_run)]
        case "running-fit":
            queries = [RunningFit(spark, output_path).start(stream_df, stream_run)]
        case "risk-alerts":
            queries = [RiskAlerts(spark, output_path).start(stream_df, stream_run)]
        case "match-outcomes":
            reviews_df = watch_parquet(spark, args.reviews, OUTCOME_SCHEMA)
            queries = [match_outcomes(stream_df, reviews_df, output_path, stream_run)]
    await_all(queries)


def read_resellers(spark: SparkSession, args: Namespace) -> None:
    """Read resellers' files by their own headers, setting unreadable lines aside."""
    intake.load_reseller_lines(read_lines(spark, args.files), args.output)


def validate(spark: SparkSession, args: Namespace) -> None:
    """Split delivered records into accepted and quarantined ones."""
    intake.quarantine_invalid(spark.read.parquet(args.drops), args.output)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Rescore past drops with a model and store the scores by drop."""
    model = load_model(spark, args.model)
    rescoring.backfill(
        spark.read.parquet(args.drops), model, args.model_name, args.output
    )


def plan_history(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the dated versions of each customer's plan."""
    write_plan_history(spark.read.parquet(args.drops), args.output)


def merge_master(spark: SparkSession, args: Namespace) -> None:
    """Merge a full customer file, delivered records or both into the customer master."""
    master = CustomerMaster(spark, args.output, args.max_changes)
    if args.extract:
        master.merge_extract(spark.read.parquet(args.extract))
    if args.drops:
        master.merge_drops(spark.read.parquet(args.drops))


def merge_latest(spark: SparkSession, args: Namespace) -> None:
    """Merge runs into the table of each customer's latest prediction."""
    latest_predictions = LatestPredictions(spark, args.output, args.max_changes)
    latest_predictions.merge_runs(spark.read.parquet(args.runs))


def compact_archive(spark: SparkSession, args: Namespace) -> None:
    """Read all archived runs into one history table."""
    archive_upkeep.compact_archive(PredictionArchive(spark, args.archive), args.output)


def correct_run(spark: SparkSession, args: Namespace) -> None:
    """Remove repeated rows and rows without an id from one archived run."""
    archive_upkeep.correct_run(PredictionArchive(spark, args.archive), args.run_ts)


def train(spark: SparkSession, args: Namespace) -> None:
    """Train a new model and save it for scoring."""
    features_df = spark.read.parquet(args.features)
    reviews_df = spark.read.parquet(args.reviews)
    if args.kind == "logistic":
        train_logistic(features_df, reviews_df, args.output).show(
            len(features_df.columns), truncate=False
        )
    else:
        incumbent = load_model(spark, args.incumbent) if args.incumbent else None
        train_candidate(
            features_df, reviews_df, TRAINERS[args.kind], args.output, incumbent
        )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the ready-made checks and reports on a data folder."""
    result_df = all_queries()[args.name](spark, args.data_dir)
    if args.output:
        write_table(result_df, args.output)
    else:
        result_df.show(truncate=40)


def _load_fit(spark: SparkSession, args: Namespace) -> FeatureFit | None:
    return FeatureFit.load(spark, args.fit) if args.fit else None


def _model_options(args: Namespace) -> dict[str, object]:
    options = {
        name: getattr(args, name) for name in ("kind", "threshold", "accepts_missing")
    }
    return {name: value for name, value in options.items() if value is not None}


def _build_sinks(spark: SparkSession, args: Namespace) -> Sinks:
    archive = PredictionArchive(spark, args.archive) if args.archive else None
    if args.jdbc_url:
        options = (
            storage.read_json(spark, args.jdbc_options) if args.jdbc_options else {}
        )
        return Sinks(archive, JdbcTable(spark, args.jdbc_url, properties=options))
    return Sinks(
        archive, predictions_table(spark, args.warehouse) if args.warehouse else None
    )
