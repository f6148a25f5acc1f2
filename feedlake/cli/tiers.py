"""Commands that query and maintain a deployment's hot and cold tables."""

import argparse

from pyspark.sql import DataFrame

from feedlake.cli import arguments
from feedlake.cli.deployments import add_command
from feedlake.feeds import FEEDS
from feedlake.functions.times import HOUR, to_utc_date
from feedlake.operators.dedupe import dedupe_keep_first
from feedlake.operators.search import facet_counts, lookup, search_text
from feedlake.plans.reports import REPORT_METRICS, deployment_reports
from feedlake.sources.tables import read_table
from feedlake.storage.backups import Backup
from feedlake.storage.tables import VERSION
from feedlake.streaming.deployment import Deployment


def read(deployment: Deployment, given: argparse.Namespace) -> None:
    """Read a feed's records in a time range from the tiers that cover it."""
    df = deployment.tiers(given.feed).read(given.since, given.before, deployment.now())
    arguments.deliver(_apply_match_filters(df, given), given)


def search(deployment: Deployment, given: argparse.Namespace) -> None:
    """Rank a feed's hot-tier records by relevance to a full-text query."""
    feed = FEEDS[given.feed]
    id_column = feed.key[0]
    text_fields = feed.text_fields
    hot_df = (
        deployment.tiers(feed)
        .hot.read(deployment.now())
        .select(id_column, *text_fields, VERSION)
    )
    documents = dedupe_keep_first(hot_df, [id_column], VERSION)
    lexicon = read_table(deployment.spark, given.lexicon_from, "lexicon")
    top_matches = search_text(
        documents, id_column, text_fields, " ".join(given.text), lexicon, given.k
    )
    arguments.deliver(top_matches, given)


def facets(deployment: Deployment, given: argparse.Namespace) -> None:
    """Count a feed's hot-tier records by field value and time interval."""
    hot_table = deployment.tiers(given.feed).hot
    df = _apply_match_filters(hot_table.read(deployment.now()), given)
    arguments.deliver(
        facet_counts(df, given.fields, given.interval, hot_table.time_column), given
    )


def report(deployment: Deployment, given: argparse.Namespace) -> None:
    """Run a citation, activity or trend report on the stored tables."""
    lexicon = read_table(deployment.spark, given.lexicon_from, "lexicon")
    arguments.deliver(
        deployment_reports(deployment, lexicon, given.paper_id)[given.name], given
    )


def expire(deployment: Deployment, given: argparse.Namespace) -> None:
    """Expire daily hot-tier partitions and topic messages, and list the obsolete directories."""
    for feed in given.feeds:
        for directory in deployment.expire(feed):
            print(directory)


def compact(deployment: Deployment, given: argparse.Namespace) -> None:
    """Compact closed daily partitions of the cold tables into sorted files and list their dates."""
    cutoff_date = to_utc_date(given.before or deployment.now())
    for feed in given.feeds:
        zorder_by = feed.zorder_by if given.zorder else None
        for day in deployment.tiers(feed).cold.compact(
            cutoff_date, deployment.now(), None, zorder_by
        ):
            print(feed.name, day)


def backup(deployment: Deployment, given: argparse.Namespace) -> None:
    """Take an incremental backup of a hot table and print the snapshot number."""
    hot_table = deployment.tiers(given.feed).hot
    now = deployment.now()
    table_backup = Backup.of(hot_table, given.backup)
    snapshot_number = table_backup.next_snapshot()
    table_backup.take(
        snapshot_number,
        hot_table.read(now).drop(VERSION),
        hot_table.cutoff(now),
        given.feed.key,
    )
    print(snapshot_number)


def restore(deployment: Deployment, given: argparse.Namespace) -> None:
    """Restore a hot table snapshot into a new directory and verify it."""
    Backup.of(deployment.tiers(given.feed).hot, given.backup).restore(
        given.snapshot, given.target
    )


def add_commands(subparsers) -> None:
    parser = add_command(subparsers, read)
    _add_time_range_arguments(parser)
    _add_match_arguments(parser)
    arguments.add_output_arguments(parser)

    parser = add_command(subparsers, search)
    searchable_feeds = [name for name, feed in FEEDS.items() if feed.text_fields]
    parser.add_argument("--feed", choices=searchable_feeds, required=True)
    parser.add_argument("--text", nargs="+", required=True)
    parser.add_argument(
        "--lexicon-from", metavar="FOLDER", required=True, help="for stop words"
    )
    parser.add_argument("--k", type=int, default=20, help="how many records to list")
    arguments.add_output_arguments(parser)

    parser = add_command(subparsers, facets)
    parser.add_argument("--feed", type=arguments.feed, required=True)
    parser.add_argument("--fields", nargs="+", required=True)
    parser.add_argument("--interval", type=arguments.duration, default=HOUR)
    _add_match_arguments(parser)
    arguments.add_output_arguments(parser)

    parser = add_command(subparsers, report)
    parser.add_argument("name", choices=REPORT_METRICS)
    parser.add_argument(
        "--lexicon-from", metavar="FOLDER", required=True, help="for stop words"
    )
    parser.add_argument(
        "--paper-id", default="", help="the paper whose citations are listed"
    )
    arguments.add_output_arguments(parser)

    parser = add_command(subparsers, expire)
    parser.add_argument(
        "--feeds", type=arguments.feed, nargs="+", default=list(FEEDS.values())
    )

    parser = add_command(subparsers, compact)
    parser.add_argument(
        "--feeds", type=arguments.feed, nargs="+", default=list(FEEDS.values())
    )
    parser.add_argument("--before", type=arguments.moment, help="by default, today")
    parser.add_argument(
        "--zorder", action="store_true", help="Z-order instead of sorting"
    )

    for command in (backup, restore):
        parser = add_command(subparsers, command)
        parser.add_argument("--feed", type=arguments.feed, required=True)
        parser.add_argument(
            "--backup", required=True, help="the folder of the feed's snapshots"
        )
    parser.add_argument("--snapshot", type=int, required=True)
    parser.add_argument(
        "--target", required=True, help="a new folder for the restored rows"
    )


def _apply_match_filters(df: DataFrame, given: argparse.Namespace) -> DataFrame:
    for field, value in given.match:
        df = lookup(df, field, value)
    return df


def _add_match_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--match",
        type=arguments.assignment,
        action="append",
        default=[],
        metavar="FIELD=VALUE",
        help="a field may be a path into JSON, such as payload.issue.labels",
    )


def _add_time_range_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--feed", type=arguments.feed, required=True)
    parser.add_argument("--since", type=arguments.moment, required=True)
    parser.add_argument("--before", type=arguments.moment, required=True)
