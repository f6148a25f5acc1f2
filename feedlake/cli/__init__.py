"""Ingest, store, search and monitor paper, code, news and DNS feeds with Spark."""

import argparse
from collections.abc import Sequence

from feedlake.cli import ingestion, jobs, tiers


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="feedlake", description=__doc__)
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for module in (ingestion, tiers, jobs):
        module.add_commands(subparsers)
    args = parser.parse_args(argv)
    args.command(args)
