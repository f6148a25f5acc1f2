"""Commands that list and run built-in jobs. A job's keyword-only parameters become CLI options."""

import argparse
import inspect
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from functools import partial
from types import UnionType
from typing import get_args, get_origin

from feedlake.cli import arguments
from feedlake.feeds import Feed
from feedlake.plans import catalog
from feedlake.runtime.session import build_session
from feedlake.streaming.runner import StreamOptions

_TYPE_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: arguments.moment,
    timedelta: arguments.duration,
    Feed: arguments.feed,
}


def add_commands(subparsers) -> None:
    subparsers.add_parser("jobs", help="List the ready-made jobs.").set_defaults(
        command=_list
    )
    add_jobs(
        subparsers.add_parser("run", help="Run a ready-made job."), catalog.all_jobs()
    )


def add_jobs(parser: argparse.ArgumentParser, jobs: Mapping[str, catalog.Job]) -> None:
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in jobs.items():
        _add_job(subparsers.add_parser(name, description=inspect.getdoc(job)), job)


def _add_job(parser: argparse.ArgumentParser, job: catalog.Job) -> None:
    parser.add_argument(
        "--data-dir", required=True, help="the folder of the input tables"
    )
    for parameter in _get_keyword_only_parameters(job):
        if parameter.annotation is StreamOptions:
            arguments.add_stream_arguments(parser)
        elif argparse_kwargs := _get_argparse_kwargs(parameter.annotation):
            default = parameter.default
            parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=argparse.SUPPRESS,
                help=f"default: {default.name if isinstance(default, Feed) else default}",
                **argparse_kwargs,
            )
    arguments.add_output_arguments(parser)
    parser.set_defaults(command=partial(_run, job))


def _get_keyword_only_parameters(job: catalog.Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _get_argparse_kwargs(annotation: object) -> dict[str, object]:
    """Return the `add_argument` kwargs for a type, or an empty dict if the CLI cannot parse it."""
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if origin is UnionType:
        return _get_argparse_kwargs(type_args[0])
    if origin in (Sequence, tuple) and type_args[0] in _TYPE_PARSERS:
        return {
            "type": _TYPE_PARSERS[type_args[0]],
            "nargs": len(type_args) if origin is tuple else "+",
        }
    return {"type": _TYPE_PARSERS[annotation]} if annotation in _TYPE_PARSERS else {}


def _list(given: argparse.Namespace) -> None:
    for area in catalog.AREAS:
        print(area)
        for name, job in catalog.jobs_in(area).items():
            print(f"  {name:30}{inspect.getdoc(job).splitlines()[0]}")


def _run(job: catalog.Job, given: argparse.Namespace) -> None:
    job_kwargs = {}
    for parameter in _get_keyword_only_parameters(job):
        if parameter.annotation is StreamOptions:
            job_kwargs[parameter.name] = arguments.build_stream_options(given)
        elif parameter.name in given:
            job_kwargs[parameter.name] = getattr(given, parameter.name)
    spark = build_session(f"feedlake {job.__name__}")
    arguments.deliver(job(spark, given.data_dir, **job_kwargs), given)
