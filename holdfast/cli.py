"""Command-line interface. Each subcommand is handled by a function in `holdfast.commands`."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from holdfast import commands
from holdfast.errors import HoldfastError
from holdfast.jobs.daily_run import RETRY_SECONDS, STAGES
from holdfast.models.base import OutputKind
from holdfast.plans.catalog import all_queries
from holdfast.session import build_session
from holdfast.sinks.merged_table import MAX_CHANGES
from holdfast.sources.raw_zone import POLL_SECONDS, WAIT_SECONDS

log = logging.getLogger("holdfast")

_MODEL_HELP = "a saved model: JSON weights, a Spark ML pipeline or a pickle"
_SOURCE_HELP = "the customer file or its folder; without it, the landed copy is used"
_FIT_HELP = "a saved fit to prepare with, instead of fitting on the file"
_DROPS_HELP = "a Parquet table of delivered records"
_OUTPUT_HELP = "the table to write"


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code: 0 on success, 1 on a `HoldfastError`."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.action(build_session(f"holdfast-{args.command}"), args)
    except HoldfastError as error:
        log.error("%s", error)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="holdfast", description="Churn scoring on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    _add_scoring_commands(subparsers)
    _add_streaming_commands(subparsers)
    _add_table_commands(subparsers)
    _add_analysis_commands(subparsers)
    return parser


def _add_scoring_commands(subparsers) -> None:
    run = _add_command(
        subparsers,
        commands.run,
        work_dir="shared folder for each stage's files",
        model=_MODEL_HELP,
    )
    run.add_argument("--source", help=_SOURCE_HELP)
    run.add_argument("--fit", help=_FIT_HELP)
    run.add_argument(
        "--until", choices=STAGES, default=STAGES[-1], help="stop after this stage"
    )
    run.add_argument("--poll-seconds", type=float, default=POLL_SECONDS)
    run.add_argument("--wait-seconds", type=float, default=WAIT_SECONDS)
    run.add_argument("--retry-seconds", type=float, default=RETRY_SECONDS)
    _add_run_ts_option(run)
    _add_sink_options(run)

    ingest = _add_command(subparsers, commands.ingest, raw_zone="the folder to land in")
    ingest.add_argument("--source", help=_SOURCE_HELP)

    prepare = _add_command(
        subparsers,
        commands.prepare,
        raw="the customer CSV",
        features="the CSV to write",
    )
    prepare.add_argument("--fit", help=_FIT_HELP)
    prepare.add_argument("--save-fit", help="also save the fit here, for later files")

    score = _add_command(
        subparsers,
        commands.score,
        features="the feature CSV",
        model=_MODEL_HELP,
        predictions="the output",
    )
    for parser in (run, score):
        _add_model_options(parser)
    for parser in (run, prepare, score):
        parser.add_argument(
            "--keep-spelling",
            action="store_true",
            help="spell columns as the input's header does",
        )

    publish = _add_command(
        subparsers, commands.publish, predictions="the predictions CSV"
    )
    _add_run_ts_option(publish)
    _add_sink_options(publish)


def _add_streaming_commands(subparsers) -> None:
    watch = _add_stream_options(
        _add_command(subparsers, commands.watch, model=_MODEL_HELP)
    )
    watch.add_argument(
        "--plain-files", action="store_true", help="files have 20 columns only"
    )
    _add_model_options(watch)
    _add_sink_options(watch)

    job_subparsers = _add_command(subparsers, commands.stream).add_subparsers(
        dest="job", required=True
    )
    required_options_by_job = {
        "current-risk": {"model": _MODEL_HELP},
        "remove-resends": {"set_aside": "the table for untimely rows"},
        "match-outcomes": {"reviews": "the folder to watch for account reviews"},
    }
    for name in commands.STREAM_INPUTS:
        job_parser = _add_stream_options(job_subparsers.add_parser(name))
        _add_required_options(
            job_parser, output=_OUTPUT_HELP, **required_options_by_job.get(name, {})
        )


def _add_table_commands(subparsers) -> None:
    _add_command(
        subparsers,
        commands.read_resellers,
        files="a folder of CSV files",
        output=_OUTPUT_HELP,
    )
    _add_command(subparsers, commands.validate, drops=_DROPS_HELP, output=_OUTPUT_HELP)
    _add_command(
        subparsers,
        commands.backfill,
        drops=_DROPS_HELP,
        model=_MODEL_HELP,
        model_name="its name",
        output=_OUTPUT_HELP,
    )
    _add_command(
        subparsers, commands.plan_history, drops=_DROPS_HELP, output=_OUTPUT_HELP
    )

    merge_master = _add_command(subparsers, commands.merge_master, output=_OUTPUT_HELP)
    merge_master.add_argument(
        "--extract", help="a Parquet table with the full customer file"
    )
    merge_master.add_argument("--drops", help=_DROPS_HELP)
    merge_latest = _add_command(
        subparsers,
        commands.merge_latest,
        runs="a Parquet table of runs",
        output=_OUTPUT_HELP,
    )
    for parser in (merge_master, merge_latest):
        parser.add_argument(
            "--max-changes",
            type=int,
            default=MAX_CHANGES,
            help="loads stored apart before merging",
        )

    _add_command(
        subparsers,
        commands.compact_archive,
        archive="the archive's root",
        output=_OUTPUT_HELP,
    )
    _add_run_ts_option(
        _add_command(subparsers, commands.correct_run, archive="the archive's root"),
        required=True,
    )


def _add_analysis_commands(subparsers) -> None:
    train = _add_command(
        subparsers,
        commands.train,
        features="a Parquet table of prepared features",
        reviews="a Parquet table of account reviews",
        output="where to save the model",
    )
    train.add_argument("kind", choices=["logistic", *commands.TRAINERS])
    train.add_argument(
        "--incumbent", help="the saved model to compare a network or forest with"
    )

    query = _add_command(
        subparsers, commands.query, data_dir="the folder of Parquet tables"
    )
    query.add_argument(
        "name", choices=sorted(all_queries()), metavar="NAME", help="%(choices)s"
    )
    query.add_argument(
        "--output", help="write the result here instead of showing its start"
    )


def _add_command(
    subparsers, action: Callable, **required: str
) -> argparse.ArgumentParser:
    name = action.__name__.replace("_", "-")
    parser = subparsers.add_parser(
        name, help=action.__doc__, description=action.__doc__
    )
    parser.set_defaults(action=action)
    return _add_required_options(parser, **required)


def _add_required_options(
    parser: argparse.ArgumentParser, **options: str
) -> argparse.ArgumentParser:
    for option, help_text in options.items():
        parser.add_argument(
            f"--{option.replace('_', '-')}", required=True, help=help_text
        )
    return parser


def _add_model_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--kind", type=OutputKind, choices=list(OutputKind), help="model's output"
    )
    parser.add_argument(
        "--threshold", type=float, help="the score above which the label is 1"
    )
    parser.add_argument(
        "--accepts-missing",
        action="store_const",
        const=True,
        help="pass incomplete rows to a pickled model, with NaN for what is missing",
    )


def _add_stream_options(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    parser.add_argument(
        "--poll-seconds", type=int, help="keep running; else stop when idle"
    )
    return _add_required_options(
        parser, inbox="the folder to watch", checkpoint="where progress is kept"
    )


def _add_sink_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--archive", help="the archive's root; without it, nothing is archived"
    )
    table_group = parser.add_mutually_exclusive_group()
    table_group.add_argument(
        "--warehouse", help="keep the predictions table as Parquet in this folder"
    )
    table_group.add_argument(
        "--jdbc-url", help="keep the predictions table in this database"
    )
    parser.add_argument(
        "--jdbc-options", help="a JSON file with user, password and other options"
    )


def _add_run_ts_option(parser: argparse.ArgumentParser, required: bool = False) -> None:
    parser.add_argument(
        "--run-ts",
        type=_utc_time,
        required=required,
        default=datetime.now(UTC).isoformat(),
        help="the run's time in ISO format, UTC unless it names a zone",
    )


def _utc_time(text: str) -> datetime:
    parsed_ts = datetime.fromisoformat(text)
    utc_ts = parsed_ts if parsed_ts.tzinfo is None else parsed_ts.astimezone(UTC)
    return utc_ts.replace(tzinfo=None, microsecond=0)
