"""Shared setup for commands that operate on a deployment."""

import argparse
from collections.abc import Callable
from functools import partial

from feedlake.cli import arguments
from feedlake.feeds import HOT_RETENTION
from feedlake.plans.inputs import standard_transforms
from feedlake.runtime.session import build_session
from feedlake.streaming.deployment import Deployment

Command = Callable[[Deployment, argparse.Namespace], None]


def add_command(subparsers, command: Command) -> argparse.ArgumentParser:
    """Register a function as a subcommand of the same name, with the table location options."""
    description = command.__doc__
    parser = subparsers.add_parser(
        command.__name__, help=description, description=description
    )
    parser.set_defaults(command=partial(_run, command))
    group = parser.add_argument_group("tables")
    group.add_argument(
        "--root", required=True, help="shared folder of tables and checkpoints"
    )
    group.add_argument("--hot-root", help="another folder for the hot tables")
    group.add_argument("--database", help="catalog database of the hot tables")
    group.add_argument("--retention", type=arguments.duration, default=HOT_RETENTION)
    group.add_argument(
        "--as-of", type=arguments.moment, help="a fixed now, for replays"
    )
    group.add_argument(
        "--enrich-from", metavar="FOLDER", help="enrich with these lookup tables"
    )
    return parser


def _run(command: Command, given: argparse.Namespace) -> None:
    spark = build_session(f"feedlake {command.__name__}")
    deployment = Deployment(
        spark,
        given.root,
        hot_root=given.hot_root,
        database=given.database,
        retention=given.retention,
        as_of=given.as_of,
        transforms=(
            standard_transforms(spark, given.enrich_from) if given.enrich_from else {}
        ),
    )
    command(deployment, given)
