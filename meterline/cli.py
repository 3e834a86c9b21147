"""The command line. Every command ends with a failure status if anything went wrong."""

import argparse
import inspect
import json
import logging
import posixpath
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, fields
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from meterline.catalog import JOBS
from meterline.errors import InputError, MeterlineError
from meterline.functions.rules import TripRules
from meterline.operators.zones import count_unique_zones
from meterline.plans.backfill import Backfill
from meterline.plans.input_checks import batch_job_inputs, check_inputs
from meterline.plans.monthly_files import import_monthly_files
from meterline.plans.output_checks import build_audit_report
from meterline.plans.run_history import RunHistory
from meterline.plans.scheduled import RETRIES, RETRY_DELAY_SECONDS, ScheduledJob
from meterline.plans.trip_store import TripStore
from meterline.plans.version_history import TRIP_HISTORY, trips_as_of
from meterline.session import build_session, temporary_settings
from meterline.sources.lease import exclusive_use
from meterline.sources.schemas import TRIP_SCHEMA, UPDATE_SCHEMA
from meterline.sources.sinks import replace_table
from meterline.sources.tables import read_trips, read_zones
from meterline.streaming import compacted, intake, monitors, spells, updates, windows
from meterline.streaming.arrivals import run_available_now, read_landing_stream
from meterline.streaming.monitors import SMALL_STATE_SETTINGS


@dataclass(frozen=True)
class StreamingJob:
    """How to build a stream's writer, the schema of the files it waits for, and its settings."""

    make_writer: Callable[..., DataStreamWriter]
    schema: StructType
    settings: Mapping[str, str] = field(default_factory=dict)


STREAMING_JOBS = {
    "processed_trips": StreamingJob(intake.processed_trips_writer, TRIP_SCHEMA),
    "unique_trips": StreamingJob(intake.unique_trips_writer, TRIP_SCHEMA),
    "monthly_trips": StreamingJob(compacted.monthly_trips_writer, TRIP_SCHEMA),
    "running_stats": StreamingJob(
        monitors.running_stats_writer, TRIP_SCHEMA, SMALL_STATE_SETTINGS
    ),
    "quality_alerts": StreamingJob(
        monitors.quality_alerts_writer, TRIP_SCHEMA, SMALL_STATE_SETTINGS
    ),
    "ten_minute_demand": StreamingJob(windows.ten_minute_demand_writer, TRIP_SCHEMA),
    "trailing_hour": StreamingJob(windows.trailing_hour_writer, TRIP_SCHEMA),
    "busy_spells": StreamingJob(spells.busy_spells_writer, TRIP_SCHEMA),
    "trip_upserts": StreamingJob(updates.upsert_writer, UPDATE_SCHEMA),
    "late_split": StreamingJob(updates.late_split_writer, UPDATE_SCHEMA),
}

_PATH_OPTIONS = {
    "trips": "trips as a Parquet file or folder",
    "zones": "the zone lookup, as Parquet or as a .csv file with a header",
    "output": "the folder that holds the job's tables",
    "data": "a folder with one <table>.parquet per input table",
    "files": "a folder of published monthly files, named like trips_2024-01.parquet",
    "landing": "the folder in which Parquet files arrive",
    "updates": "late, corrected and voided records as Parquet",
    "result": "where to store the returned rows as Parquet",
}


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """check the inputs, run the batch job, verify its tables and print a report"""
    job = ScheduledJob(options.trips, options.zones, options.output, _rules(options))
    retrying = options.retries, options.retry_delay
    report = job.run(spark, options.run_id, *retrying, options.execution_date)
    RunHistory(spark, options.output).record(report)
    print(
        json.dumps(asdict(report), indent=2, default=str)
        if options.json
        else report.as_text()
    )


def history(spark: SparkSession, options: argparse.Namespace) -> None:
    """show the statistics of the latest runs, and what moved from one to the next"""
    runs = RunHistory(spark, options.output).read()
    _show(
        runs.orderBy(runs.execution_date.desc(), "table_name", runs.trip_count.desc())
    )


def check(spark: SparkSession, options: argparse.Namespace) -> None:
    """check that the batch job could run on these inputs"""
    _show(
        check_inputs(spark, batch_job_inputs(options.trips, options.zones), strict=True)
    )


def verify(spark: SparkSession, options: argparse.Namespace) -> None:
    """audit the batch job's output folder"""
    _show(build_audit_report(spark, options.output, strict=True))


def ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """import published monthly files into the trips of a data folder"""
    trips = import_monthly_files(spark, options.files, options.data, options.strict)
    _show(trips.groupBy("file_month").count().orderBy("file_month"))


def backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """load the monthly files that aren't loaded yet, or reload some"""
    trips = read_trips(spark, options.trips)
    zones = _load_validated_zones(spark, options.zones)
    job = Backfill(trips, zones, options.output, _rules(options))
    with exclusive_use(spark, options.output):
        if options.reload:
            job.load(options.reload)
        else:
            job.resume()
    _show(job.status().orderBy("file_month"))


def merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """fill the trip store from --trips, and merge --updates into it"""
    with exclusive_use(spark, options.output):
        store = TripStore(spark, options.output)
        delivery = spark.read.parquet(options.updates) if options.updates else None
        if options.trips:
            store.load(read_trips(spark, options.trips), delivery)
        elif delivery is not None:
            store.merge(delivery)
        else:
            raise InputError("merge needs --trips, --updates or both")


def restore(spark: SparkSession, options: argparse.Namespace) -> None:
    """store the trips as they were known at a moment, from the output of trip_version_history"""
    versions = read_trips(spark, posixpath.join(options.output, TRIP_HISTORY))
    _show(replace_table(trips_as_of(versions, options.as_of), options.result))


def stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """run a live job on the files that have arrived since its last run"""
    live = STREAMING_JOBS[options.name]
    inputs = [
        read_landing_stream(
            spark, options.landing, live.schema, options.files_per_batch
        )
    ]
    if "zones" in inspect.signature(live.make_writer).parameters:
        if not options.zones:
            raise InputError(f"{options.name} needs --zones")
        inputs.append(_load_validated_zones(spark, options.zones))
    writer = live.make_writer(*inputs, options.output)
    with temporary_settings(spark, live.settings):
        if options.every:
            writer.trigger(processingTime=options.every).start().awaitTermination()
        else:
            run_available_now(writer)


def job(spark: SparkSession, options: argparse.Namespace) -> None:
    """run any job on a data folder and show its first rows"""
    chosen = JOBS[options.name]
    parameters = inspect.signature(chosen).parameters
    settings = dict(_parse_job_setting(parameters, text) for text in options.set)
    if "output_dir" in parameters:
        settings["output_dir"] = options.output
    result = chosen(spark, options.data, **settings)
    _show(replace_table(result, options.result) if options.result else result)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "meterline", description="Spark jobs for cab trip records."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(action, required: Sequence[str], optional: Sequence[str] = ()):
        command = commands.add_parser(
            action.__name__,
            help=action.__doc__,
            formatter_class=argparse.RawTextHelpFormatter,
        )
        command.set_defaults(action=action)
        for name in (*required, *optional):
            command.add_argument(
                f"--{name}", required=name in required, help=_PATH_OPTIONS[name]
            )
        return command

    command = add(run, ["trips", "zones", "output"])
    command.add_argument("--run-id", help="the scheduler's name for this run")
    command.add_argument(
        "--execution-date", type=date.fromisoformat, metavar="YYYY-MM-DD"
    )
    command.add_argument("--json", action="store_true", help="print the report as JSON")
    command.add_argument("--retries", type=int, default=RETRIES)
    command.add_argument(
        "--retry-delay", type=float, default=RETRY_DELAY_SECONDS, help="seconds"
    )
    _add_rule_options(command)

    add(check, ["trips", "zones"])
    add(verify, ["output"])
    add(history, ["output"])

    command = add(ingest, ["files", "data"])
    command.add_argument(
        "--strict", action="store_true", help="fail on values that don't fit"
    )

    command = add(backfill, ["trips", "zones", "output"])
    command.add_argument(
        "--reload", nargs="+", type=date.fromisoformat, metavar="YYYY-MM-01"
    )
    _add_rule_options(command)

    add(merge, ["output"], ["trips", "updates"])

    command = add(restore, ["output", "result"])
    command.add_argument(
        "--as-of", required=True, type=datetime.fromisoformat, metavar="TIME"
    )

    command = add(stream, ["landing", "output"], ["zones"])
    command.add_argument("name", choices=STREAMING_JOBS)
    command.add_argument("--files-per-batch", type=int)
    command.add_argument(
        "--every", help="keep running with this interval, such as '10 minutes'"
    )

    command = add(job, ["data"], ["output", "result"])
    purposes = (
        f"{name}: {inspect.getdoc(JOBS[name]).splitlines()[0]}" for name in JOBS
    )
    command.add_argument("name", choices=JOBS, metavar="name", help="\n".join(purposes))
    command.add_argument(
        "--set",
        nargs="+",
        default=[],
        metavar="NAME=VALUE",
        help="such as seed=1 or strict=true",
    )
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("meterline").setLevel(logging.INFO)
    session = spark or build_session(f"meterline-{options.action.__name__}")
    try:
        options.action(session, options)
    except MeterlineError as error:
        print(f"meterline: {error}", file=sys.stderr)
        return 1
    finally:
        if spark is None:
            session.stop()
    return 0


def _add_rule_options(command: argparse.ArgumentParser) -> None:
    for bound in fields(TripRules):
        flag = f"--{bound.name.replace('_', '-')}"
        command.add_argument(
            flag, type=bound.type, default=bound.default, help="(%(default)s)"
        )


def _load_validated_zones(spark: SparkSession, path: str) -> DataFrame:
    zones = read_zones(spark, path)
    count_unique_zones(zones)
    return zones


def _parse_job_setting(
    parameters: Mapping[str, inspect.Parameter], text: str
) -> tuple[str, object]:
    """One `NAME=VALUE`, read as the type of the job's parameter of that name."""
    readers = {
        date: date.fromisoformat,
        int: int,
        bool: {"true": True, "false": False}.__getitem__,
    }
    settable = {
        n: readers[p.annotation]
        for n, p in parameters.items()
        if p.annotation in readers
    }
    name, _, value = text.partition("=")
    try:
        return name, settable[name](value)
    except (KeyError, ValueError):
        known = ", ".join(settable) or "nothing"
        raise InputError(f"can't use {text}; this job lets you set {known}") from None


def _rules(options: argparse.Namespace) -> TripRules:
    return TripRules(
        **{bound.name: getattr(options, bound.name) for bound in fields(TripRules)}
    )


def _show(result: DataFrame) -> None:
    result.show(30, truncate=40)
