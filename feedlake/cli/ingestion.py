"""Commands that run a deployment's collectors and processors."""

import argparse
import os
from dataclasses import replace

from feedlake.cli import arguments
from feedlake.cli.deployments import add_command
from feedlake.feeds import FEEDS
from feedlake.sources.news import WIRE_PROVIDER
from feedlake.storage.warehouse import WarehouseTable
from feedlake.streaming.deployment import Deployment
from feedlake.streaming.sinks import warehouse_sink

_PASSWORD_ENV_VAR = "FEEDLAKE_WAREHOUSE_PASSWORD"


def ingest(deployment: Deployment, given: argparse.Namespace) -> None:
    """Ingest landing zone data into the hot and cold tiers via the topics."""
    _apply_processor_arguments(
        _apply_collector_arguments(deployment, given), given
    ).ingest(given.data_dir, given.feeds)


def collect(deployment: Deployment, given: argparse.Namespace) -> None:
    """Publish landing zone data to the topics."""
    _apply_topic_arguments(
        _apply_collector_arguments(deployment, given), given
    ).collect(given.data_dir, given.feeds)


def process(deployment: Deployment, given: argparse.Namespace) -> None:
    """Consume topic messages and write them to the hot and cold tiers."""
    _apply_processor_arguments(deployment, given).process(given.feeds)


def add_commands(subparsers) -> None:
    for command in (ingest, collect, process):
        parser = add_command(subparsers, command)
        parser.add_argument(
            "--feeds", type=arguments.feed, nargs="+", default=list(FEEDS.values())
        )
        _add_topic_arguments(parser)
        arguments.add_stream_arguments(parser)
        if command is not process:
            _add_collector_arguments(parser)
        if command is not collect:
            _add_processor_arguments(
                parser, start="latest" if command is process else "earliest"
            )


def _add_topic_arguments(parser: argparse.ArgumentParser) -> None:
    def parse_topic_override(text: str) -> tuple[str, str]:
        feed_name, topic = arguments.assignment(text)
        return arguments.feed(feed_name).name, topic

    group = parser.add_argument_group("topics")
    group.add_argument(
        "--kafka-servers", help="by default, topics are folders under the root"
    )
    group.add_argument(
        "--topic",
        type=parse_topic_override,
        action="append",
        default=[],
        metavar="FEED=NAME",
    )


def _apply_topic_arguments(
    deployment: Deployment, given: argparse.Namespace
) -> Deployment:
    return replace(
        deployment,
        kafka_servers=given.kafka_servers,
        topic_names=dict(given.topic),
        options=arguments.build_stream_options(given),
    )


def _add_collector_arguments(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("collectors")
    group.add_argument(
        "--data-dir", required=True, help="the folder of the landed input"
    )
    group.add_argument(
        "--with-wire", action="store_true", help="also the second news provider"
    )


def _apply_collector_arguments(
    deployment: Deployment, given: argparse.Namespace
) -> Deployment:
    return replace(
        deployment, news_providers=[WIRE_PROVIDER] if given.with_wire else []
    )


def _add_processor_arguments(parser: argparse.ArgumentParser, start: str) -> None:
    group = parser.add_argument_group("processors")
    group.add_argument(
        "--start",
        choices=["earliest", "latest"],
        default=start,
        help="where a new processor starts reading (default: %(default)s)",
    )
    group.add_argument(
        "--warehouse-url",
        help=f"also insert through JDBC, with the password in ${_PASSWORD_ENV_VAR}",
    )
    group.add_argument("--warehouse-user")


def _apply_processor_arguments(
    deployment: Deployment, given: argparse.Namespace
) -> Deployment:
    sinks = {}
    credentials = (given.warehouse_user, os.environ.get(_PASSWORD_ENV_VAR))
    for feed in given.feeds if given.warehouse_url else ():
        table = WarehouseTable(
            deployment.spark, given.warehouse_url, feed.cold_table, *credentials
        )
        sinks[feed.name] = [warehouse_sink(feed, table)]
    return replace(
        _apply_topic_arguments(deployment, given), start=given.start, sinks=sinks
    )
