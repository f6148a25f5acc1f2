"""Parse raw API responses and captured packets and publish them to topics."""

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feedlake.feeds import ARXIV, DNS, GITHUB, NEWS
from feedlake.operators.joins import union_all
from feedlake.runtime.sizes import estimate_input_bytes
from feedlake.sources.arxiv import parse_papers
from feedlake.sources.dns import parse_packets
from feedlake.sources.github import parse_events
from feedlake.sources.messages import encode
from feedlake.sources.news import (
    HEADLINES_PROVIDER,
    NewsProvider,
    adapt_articles,
    parse_articles,
)
from feedlake.sources.topics import WritableTopic
from feedlake.storage.tables import VersionedTable
from feedlake.streaming.runner import (
    BATCH_BYTES,
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    cached,
    run_batches,
)


class Quarantine(VersionedTable):
    """A dead-letter table holding each rejected record's origin, rejection reason and raw text."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, "origin array<bigint>, reason string, raw string")

    def set_aside(self, parsed_df: DataFrame, version: int) -> None:
        """Quarantine the rows with a non-null rejection `reason`."""
        self.append(
            parsed_df.filter(F.col("reason").isNotNull()).select(*self.schema.names),
            version,
        )


@dataclass(frozen=True)
class Collector:
    """Parses one type of raw input, publishes valid records and quarantines invalid ones."""

    input_table: str
    #: Parses and validates raw rows. See `sources.responses` for the output format.
    parse: Callable[[DataFrame], DataFrame]
    #: Providers to filter on when the input table holds responses from several.
    providers: Sequence[str] = ()

    def run(
        self,
        raw_df: DataFrame,
        topic: WritableTopic,
        quarantine: Quarantine,
        version: int,
    ) -> StructType:
        """Process one batch and return the message schema.

        The parsed batch is cached for reuse by both outputs, unless it is too large.
        """
        parsed_df = self.parse(raw_df)
        schema = parsed_df.schema["record"].dataType
        is_valid = F.col("reason").isNull()
        message = F.when(is_valid, encode(F.col("record"), schema))
        encoded_df = parsed_df.withColumn("message", message).drop("record")
        with (
            cached(encoded_df, eager=False)
            if estimate_input_bytes(raw_df) <= BATCH_BYTES
            else nullcontext()
        ):
            quarantine.set_aside(encoded_df, version)
            topic.publish(
                encoded_df.filter(is_valid).select("origin", "message"), version
            )
        return schema

    def start(
        self,
        raw_df: DataFrame,
        topic: WritableTopic,
        quarantine: Quarantine,
        checkpoint: str,
        options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    ) -> StreamingQuery:
        """Start a streaming query that processes each raw input file once."""

        def process_batch(batch_df: DataFrame, version: int) -> None:
            self.run(batch_df, topic, quarantine, version)

        if self.providers:
            # Filter the stream itself, since micro-batch filters are not pushed down to the scan.
            raw_df = raw_df.filter(F.col("feed").isin(*self.providers))
        return run_batches(raw_df, process_batch, checkpoint, quarantine, options)


def news_collector(extra_providers: Sequence[NewsProvider] = ()) -> Collector:
    """Create a collector that publishes articles from the main provider and `extra_providers`."""

    def parse(responses_df: DataFrame) -> DataFrame:
        adapted_dfs = (
            adapt_articles(responses_df, provider) for provider in extra_providers
        )
        return union_all([parse_articles(responses_df), *adapted_dfs])

    return Collector(
        "api_responses",
        parse,
        [provider.name for provider in (HEADLINES_PROVIDER, *extra_providers)],
    )


COLLECTORS = {
    ARXIV: Collector("api_responses", parse_papers, ["arxiv"]),
    GITHUB: Collector("api_responses", parse_events, ["github"]),
    NEWS: news_collector(),
    DNS: Collector("dns_packets", parse_packets),
}
