"""Argument types and options shared by multiple commands."""

import argparse
import re
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame

from feedlake.feeds import FEEDS, Feed
from feedlake.streaming.runner import DEFAULT_STREAM_OPTIONS, StreamOptions

_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}
_DEFAULT_SHOW_ROWS = 20


def moment(text: str) -> datetime:
    """Parse `now` or an ISO date or timestamp, defaulting to UTC if it has no time zone."""
    parsed = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def duration(text: str) -> timedelta:
    """Parse a duration such as `30s`, `5m`, `6h` or `10d`."""
    if not (match := re.fullmatch(r"(\d+)([smhd])", text)):
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a length like 30s, 5m, 6h or 10d"
        )
    return timedelta(**{_UNITS[match[2]]: int(match[1])})


def feed(name: str) -> Feed:
    if name not in FEEDS:
        raise argparse.ArgumentTypeError(f"{name!r} is not one of {', '.join(FEEDS)}")
    return FEEDS[name]


def assignment(text: str) -> tuple[str, str]:
    """Parse a `NAME=VALUE` pair."""
    name, value = text.split("=", maxsplit=1)
    return name, value


def add_stream_arguments(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("streaming")
    group.add_argument(
        "--every", type=duration, help="keep running, with a micro-batch this often"
    )
    group.add_argument(
        "--remember", type=duration, help="how long ids are kept for deduplication"
    )
    group.add_argument(
        "--batch-bytes",
        type=int,
        default=DEFAULT_STREAM_OPTIONS.batch_bytes,
        help="most input per micro-batch",
    )
    group.add_argument(
        "--batch-messages", type=int, help="most topic messages per micro-batch"
    )


def build_stream_options(args: argparse.Namespace) -> StreamOptions:
    return StreamOptions(
        args.every, args.remember, args.batch_bytes, args.batch_messages
    )


def add_output_arguments(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("result")
    group.add_argument(
        "--output", help="a new folder to write to; by default some rows are shown"
    )
    group.add_argument(
        "--format", default="parquet", help="a Spark format (default: parquet)"
    )


def deliver(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.format(args.format).save(args.output)
    else:
        df.show(_DEFAULT_SHOW_ROWS, truncate=60)
