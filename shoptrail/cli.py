"""CLI with one subcommand per job and options derived from the job's keyword-only parameters."""

import argparse
import inspect
import logging
import os
import sys
import types
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators.tasks import InvalidTask, Task, parse_task
from shoptrail.plans import (
    discovery,
    estimates,
    predictions,
    records,
    reports,
    sales,
    sessions,
    streams,
    task_queue,
    traffic,
    users,
    warehouse,
)
from shoptrail.sources.database import Database
from shoptrail.sources.reports import DatabaseReportStore, FolderReports, ReportStore
from shoptrail.sources.schemas import SchemaMismatch
from shoptrail.sources.topics import Topic
from shoptrail.spark import build_session
from shoptrail.streaming.run import StreamRun

JOB_MODULES = (
    warehouse,
    reports,
    task_queue,
    sessions,
    records,
    users,
    traffic,
    sales,
    streams,
    discovery,
    estimates,
    predictions,
)
PASSWORD_ENV_VAR = "SHOPTRAIL_DB_PASSWORD"

Job = Callable[..., DataFrame]


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def _texts(text: str) -> tuple[str, ...]:
    return tuple(text.split(","))


def _integers(text: str) -> tuple[int, ...]:
    return tuple(map(int, _texts(text)))


def _topic(text: str) -> Topic:
    brokers, name = text.split("/")
    return Topic(brokers, name)


class _Option(typing.NamedTuple):
    """Argparse settings for a CLI option. The ``type`` converter runs before Spark starts."""

    metavar: str
    type: Callable[[str], object] = str
    help: str = ""


_OPTIONS_BY_TYPE = {
    str: _Option("TEXT"),
    int: _Option("N", int),
    float: _Option("NUMBER", float),
    date: _Option("YYYY-MM-DD", date.fromisoformat),
    datetime: _Option("UTC_TIME", _instant),
    tuple[str, ...]: _Option("A,B", _texts),
    tuple[int, ...]: _Option("N,N", _integers),
    Topic: _Option("BROKERS/NAME", _topic, "a Kafka topic"),
    Task: _Option("JSON", help="the task, with at least startDate and endDate"),
    DataFrame: _Option("FOLDER", help="a Parquet table"),
    Database: _Option("JDBC_URL", help="the database"),
    ReportStore: _Option("FOLDER_OR_JDBC_URL", help="where the report tables are"),
    StreamRun: _Option(
        "FOLDER", help="where the job keeps its tables; name it again to resume"
    ),
}

# Additional options that populate the fields of arguments of these types.
_SUB_OPTIONS_BY_TYPE = {
    Database: {
        "user": _Option(
            "NAME", help=f"the database user; the password is ${PASSWORD_ENV_VAR}"
        ),
        "jdbc_class": _Option(
            "CLASS", help="the JDBC class, for a jar given to spark-submit"
        ),
        "connections": _Option("N", int, "the most connections at once"),
    },
    StreamRun: {
        "restart": _Option(
            "FOLDER", help="where offsets and state go, if not below --run"
        ),
        "interval_seconds": _Option("N", int, "keep running, with a batch this often"),
        "files_per_batch": _Option("N", int, "the most input files in one batch"),
    },
}


def get_jobs() -> dict[str, Job]:
    """Return the public functions defined in ``JOB_MODULES``, keyed by name."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="shoptrail", description="Clickstream analytics jobs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in get_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.add_argument(
            "location", help="[typed:]FOLDER or catalog:DATABASE[@WAREHOUSE]"
        )
        subparser.add_argument(
            "--output", metavar="FOLDER", help="write the result here as Parquet"
        )
        _add_job_options(subparser, job)
    return parser


def run_job(spark: SparkSession, options: dict) -> DataFrame:
    """Run the job specified by the parsed ``options``."""
    job = get_jobs()[options["job"]]
    job_kwargs = {
        name: _build_argument(spark, arg_type, options[name], options)
        for name, arg_type in _get_argument_types(job).items()
        if name in options
    }
    return job(spark, options["location"], **job_kwargs)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    _validate_sub_options(parser, options)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"shoptrail {options['job']}"
    )
    try:
        result_df = run_job(spark, options)
    except (InvalidTask, SchemaMismatch) as exc:
        print(exc, file=sys.stderr)
        return 2
    if "output" in options:
        result_df.write.parquet(options["output"])
    else:
        result_df.show(truncate=40)
    return 0


def _add_job_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    for arg_name, arg_type in _get_argument_types(job).items():
        option = _OPTIONS_BY_TYPE[arg_type]
        default = job.__kwdefaults__[arg_name]
        if arg_name == "taskid":
            option = option._replace(
                help="the run's id, to retry it; by default a new one"
            )
        elif default is not None and not option.help:
            option = option._replace(help=f"default: {default}")
        for name, spec in {arg_name: option, **_get_sub_options(arg_type)}.items():
            subparser.add_argument(_format_flag(name), **spec._asdict())


def _get_sub_options(arg_type: type) -> dict[str, _Option]:
    return _SUB_OPTIONS_BY_TYPE.get(
        Database if arg_type is ReportStore else arg_type, {}
    )


def _validate_sub_options(parser: argparse.ArgumentParser, options: dict) -> None:
    """Reject sub-options passed without their parent option, since they would be ignored."""
    for arg_name, arg_type in _get_argument_types(get_jobs()[options["job"]]).items():
        for sub_option in _get_sub_options(arg_type):
            if sub_option in options and arg_name not in options:
                parser.error(
                    f"{_format_flag(sub_option)} needs {_format_flag(arg_name)}"
                )


def _format_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _get_argument_types(job: Job) -> dict[str, type]:
    """Map the job's keyword-only parameters to their types, unwrapping ``X | None`` to ``X``."""
    arg_types = {}
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY:
            arg_type = parameter.annotation
            arg_types[name] = (
                typing.get_args(arg_type)[0]
                if isinstance(arg_type, types.UnionType)
                else arg_type
            )
    return arg_types


def _build_argument(spark: SparkSession, arg_type: type, value, options: dict):
    if arg_type is Task:
        return parse_task(spark, value)
    if arg_type is DataFrame:
        return spark.read.parquet(value)
    if arg_type is ReportStore:
        if value.startswith("jdbc:"):
            return DatabaseReportStore(_build_argument(spark, Database, value, options))
        return FolderReports(value)
    sub_options = {
        name: options[name]
        for name in _SUB_OPTIONS_BY_TYPE.get(arg_type, ())
        if name in options
    }
    if arg_type is Database:
        return Database(value, password=os.environ.get(PASSWORD_ENV_VAR), **sub_options)
    return StreamRun(value, **sub_options) if arg_type is StreamRun else value
