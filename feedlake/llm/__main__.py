"""CLI entry point for corpus jobs: `python -m feedlake.llm JOB --data-dir FOLDER`."""

import argparse
from collections.abc import Sequence

from feedlake.cli.jobs import add_jobs
from feedlake.llm import queries
from feedlake.plans.catalog import jobs_of


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "python -m feedlake.llm", description=queries.__doc__
    )
    add_jobs(parser, jobs_of(queries))
    args = parser.parse_args(argv)
    args.command(args)


if __name__ == "__main__":
    main()
