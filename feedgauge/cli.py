"""Command-line interface: `feedgauge JOB LOCATION [options]`, with one option per keyword-only job parameter."""

import argparse
import dataclasses
import inspect
import types
import typing
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime

from feedgauge.functions.calendar import DateRange
from feedgauge.jobs import JOBS, SCHEDULED_JOBS, Job
from feedgauge.runtime import build_session
from feedgauge.sources.tables import SnapshotTable

VALUE_FORMATS_HELP = """\
Dates and times are ISO text in UTC, and a range of dates is FIRST..LAST with either end optional. Lists and rules
are comma-separated, pairs within a list are joined by a colon, and mappings are KEY=VALUE lists. An optional value
may be 'none'."""


def parse_value(text: str, hint: object, separator: str = ",") -> object:
    """Parse a command-line string according to the type annotation `hint`."""
    origin = typing.get_origin(hint)
    type_args = typing.get_args(hint)
    if origin is types.UnionType:
        return None if text == "none" else parse_value(text, type_args[0], separator)
    if origin is Mapping:
        return dict(item.split("=", 1) for item in text.split(separator))
    if origin is Sequence:
        return [
            parse_value(item, type_args[0], ":")
            for item in text.split(separator)
            if item
        ]
    if origin is tuple:
        return tuple(
            parse_value(*pair)
            for pair in zip(text.split(separator), type_args, strict=True)
        )
    if hint is DateRange:
        first, last = (
            date.fromisoformat(bound) if bound else None for bound in text.split("..")
        )
        return DateRange(first, last)
    if dataclasses.is_dataclass(hint):
        field_types = tuple(field.type for field in dataclasses.fields(hint))
        return hint(*parse_value(text, tuple[field_types], separator))
    return hint.fromisoformat(text) if hint in (date, datetime) else hint(text)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    def value(text: str) -> object:
        return parse_value(text, parameter.annotation)

    kwargs = (
        {"action": argparse.BooleanOptionalAction}
        if parameter.annotation is bool
        else {"type": value}
    )
    flag = f"--{parameter.name.replace('_', '-')}"
    if parameter.default is parameter.empty:
        parser.add_argument(flag, required=True, **kwargs)
    else:
        parser.add_argument(
            flag, default=parameter.default, help="default: %(default)s", **kwargs
        )


def _add_job_subparser(
    subparsers: argparse._SubParsersAction, name: str, job: Job
) -> None:
    description = inspect.getdoc(job)
    parser = subparsers.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
        epilog=VALUE_FORMATS_HELP,
    )
    parser.add_argument(
        "location", help="the folder of the input tables, or catalog:DATABASE"
    )
    parser.add_argument(
        "--result",
        help="publish the result as a table at this path, instead of showing its head",
    )
    now = datetime.now(UTC).replace(microsecond=0)
    time_defaults = (
        {"run_date": now.date(), "run_time": now} if job in SCHEDULED_JOBS else {}
    )
    for parameter in inspect.signature(job).parameters.values():
        if parameter.kind is parameter.KEYWORD_ONLY:
            _add_option(
                parser,
                parameter.replace(
                    default=time_defaults.get(parameter.name, parameter.default)
                ),
            )


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="feedgauge", description="Run one job.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        _add_job_subparser(subparsers, name, job)
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    result_path = options.pop("result")
    spark = build_session()
    result = job(spark, **options)
    if result_path:
        SnapshotTable(spark, result_path).publish(result)
    else:
        result.show(50, truncate=60)
