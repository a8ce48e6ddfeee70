"""Command-line interface: ``python -m tallylake JOB --input FOLDER [--store FOLDER] ...``."""

import argparse
import base64
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial
from pathlib import Path
from types import UnionType
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from tallylake.explore.sql import QueryError
from tallylake.jobs import FAILURE_CONDITIONS, Job, all_jobs, has_failed
from tallylake.lakehouse import Lakehouse
from tallylake.monitoring.job_metrics import track
from tallylake.plans.exclusive import AlreadyRunningError
from tallylake.rule_set import RuleSet
from tallylake.session import build_session
from tallylake.settings import DEFAULTS, Settings
from tallylake.sources.endpoints import Endpoint
from tallylake.sources.storage import checkpoint
from tallylake.streaming.ingest import (
    BRONZE_TABLE_BY_TOPIC,
    DEFAULT_INTERVAL,
    broker_source,
    ingest,
)

_ENDPOINT_SYNTAX = "FORMAT;OPTION=VALUE;..."

# Settings exposed as CLI options with the same name and default.
_PASSTHROUGH_SETTINGS = (
    "first_day",
    "rules",
    "from_mirror",
    "max_batch_bytes",
    "max_batch_files",
    "parallel_tables",
)


def utc_time(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def endpoint(text: str) -> Endpoint:
    """Parse ``FORMAT;OPTION=VALUE;...`` into an endpoint."""
    format_name, *options = text.split(";")
    return Endpoint(format_name, dict(option.split("=", 1) for option in options))


def named_endpoint(text: str) -> tuple[str, Endpoint]:
    """Parse ``TABLE=FORMAT;OPTION=VALUE;...`` into a table name and endpoint."""
    table, source = text.split("=", 1)
    return table, endpoint(source)


def key_file(path: str) -> bytes:
    """Read a Base64-encoded key from a file, so the key never appears in the process list."""
    try:
        return base64.b64decode(Path(path).read_text(encoding="ascii"))
    except OSError as error:
        raise argparse.ArgumentTypeError(str(error)) from None


def rules_file(path: str) -> RuleSet:
    """Load a rule set from a JSON object of overrides to the default rules."""
    try:
        return RuleSet(**json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from None


# Maps each parameter type to its argparse converter and metavar.
_OPTION_TYPES: dict[object, tuple[Callable[[str], object], str]] = {
    str: (str, "TEXT"),
    int: (int, "N"),
    float: (float, "NUMBER"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    datetime: (utc_time, "TIME"),
    bytes: (key_file, "BASE64_FILE"),
    Sequence[str]: (lambda text: text.split(","), "A,B,..."),
    RuleSet: (rules_file, "JSON_FILE"),
    Endpoint: (endpoint, _ENDPOINT_SYNTAX),
}


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_shared_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument_group("options of every job").add_argument
    add("--input", required=True, help="folder with the bronze and source tables")
    add("--store", help="folder of the lasting tables; without it the run is a one-off")
    add(
        "--clock",
        type=utc_time,
        help="the time that counts as now; by default the present",
    )
    add(
        "--first-day",
        type=date.fromisoformat,
        help="where histories start (%(default)s)",
    )
    add(
        "--rules",
        type=rules_file,
        metavar="JSON_FILE",
        help="changes to the business rules",
    )
    add(
        "--source",
        type=named_endpoint,
        action="append",
        default=[],
        metavar=f"TABLE={_ENDPOINT_SYNTAX}",
        help="read an input table through another Spark connector",
    )
    add(
        "--from-mirror",
        action="store_true",
        help="read the source's records from the store",
    )
    add(
        "--max-batch-bytes",
        type=int,
        metavar="N",
        help="input per micro-batch (%(default)s)",
    )
    add(
        "--max-batch-files", type=int, metavar="N", help="files per micro-batch instead"
    )
    add(
        "--parallel-tables",
        type=int,
        metavar="N",
        help="tables worked on at once (%(default)s)",
    )
    add("--track", action="store_true", help="add this run to the store's job metrics")
    add("--output", help="new folder for the whole result as Parquet")
    add("--show", type=int, default=40, metavar="N", help="rows to print (%(default)s)")
    parser.set_defaults(
        **{name: getattr(DEFAULTS, name) for name in _PASSTHROUGH_SETTINGS}
    )


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    for option in _get_job_options(job):
        hint = option.annotation
        convert, metavar = _OPTION_TYPES[
            get_args(hint)[0] if isinstance(hint, UnionType) else hint
        ]
        parser.add_argument(
            f"--{option.name.replace('_', '-')}",
            type=convert,
            default=option.default,
            required=option.default is option.empty,
            metavar=metavar,
        )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing keyword-only parameters as options."""
    parser = argparse.ArgumentParser(
        prog="tallylake", description="A finance lakehouse on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")

    ingest_parser = subparsers.add_parser(
        "ingest", help="Land a broker's topics in bronze until stopped."
    )
    ingest_parser.add_argument(
        "--broker", required=True, type=endpoint, metavar=_ENDPOINT_SYNTAX
    )
    ingest_parser.add_argument(
        "--bronze", required=True, help="folder for the bronze tables"
    )
    ingest_parser.add_argument(
        "--checkpoints", required=True, help="folder for the streams' progress"
    )
    ingest_parser.add_argument(
        "--topics", nargs="+", default=list(BRONZE_TABLE_BY_TOPIC)
    )
    ingest_parser.add_argument(
        "--interval", default=DEFAULT_INTERVAL, help="time between writes"
    )

    for name, job in all_jobs().items():
        docstring = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0],
            description=docstring,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_job_options(job_parser, job)
        _add_shared_options(job_parser)
    return parser


def _run_job(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run the selected job, output its result, and return whether it passed."""
    job = all_jobs()[args.job]
    settings = Settings(
        store_dir=args.store,
        clock=args.clock or datetime.now(UTC),
        sources=dict(args.source),
        **{name: getattr(args, name) for name in _PASSTHROUGH_SETTINGS},
    )
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    run = partial(job, spark, args.input, settings, **options)

    def materialize(df: DataFrame) -> DataFrame:
        if not args.output:
            return checkpoint(df)
        df.write.parquet(args.output)
        return spark.read.parquet(args.output)

    if args.track:
        result = track(
            Lakehouse(spark, args.input, settings), args.job, run, materialize
        )
    else:
        result = (
            materialize(run())
            if args.output or args.job in FAILURE_CONDITIONS
            else run()
        )
    result.show(args.show, truncate=60)
    return not has_failed(args.job, result)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. A failed check prints its rows and returns 1."""
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallylake").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    if args.job == "ingest":
        source = broker_source(spark, args.broker)
        failures = ingest(
            source, args.topics, args.bronze, args.checkpoints, args.interval
        )
        return 1 if failures else 0
    try:
        return 0 if _run_job(spark, args) else 1
    except (QueryError, AlreadyRunningError, FileNotFoundError) as error:
        print(error, file=sys.stderr)
        return 1
