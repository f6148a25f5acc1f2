"""Run every feed's pipeline, from raw input to both storage tiers, with a shared configuration."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from functools import partial
from itertools import chain

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedlake.feeds import FEED_TOPIC_RETENTION, FEEDS, HOT_RETENTION, NEWS, Feed
from feedlake.operators.enrichment import Transform, enrich
from feedlake.runtime.parallel import parallel_map
from feedlake.runtime.retry import RetryPolicy
from feedlake.sources.news import NewsProvider
from feedlake.sources.tables import stream_table
from feedlake.sources.topics import Consumer, FolderTopic, KafkaTopic, ReadableTopic
from feedlake.storage.tables import empty_dataframe, to_struct_type
from feedlake.storage.tiers import Tiers
from feedlake.streaming.collectors import COLLECTORS, Quarantine, news_collector
from feedlake.streaming.runner import DEFAULT_STREAM_OPTIONS, Handler, StreamOptions

_QueryStarter = Callable[[], StreamingQuery]


@dataclass(frozen=True)
class Deployment:
    """Manages the topics, tables, quarantines and checkpoints of all feeds under a shared `root`."""

    spark: SparkSession
    root: str
    #: Kafka bootstrap servers. If unset, topics are directories under `root`.
    kafka_servers: str | None = None
    #: Topic name overrides, keyed by feed name.
    topic_names: Mapping[str, str] = field(default_factory=dict)
    #: Starting offsets for a processor without a checkpoint: `earliest` or `latest`.
    start: str = "earliest"
    #: Overrides `root` for the hot tables, for example to use faster storage.
    hot_root: str | None = None
    #: Catalog database for the hot tables.
    database: str | None = None
    retention: timedelta = HOT_RETENTION
    #: Reference time for retention. Defaults to the current time.
    as_of: datetime | None = None
    options: StreamOptions = DEFAULT_STREAM_OPTIONS
    #: Additional providers whose articles are published to the news topic.
    news_providers: Sequence[NewsProvider] = ()
    #: Enrichment transforms, keyed by feed name. Any columns they add are also stored.
    transforms: Mapping[str, Sequence[Transform]] = field(default_factory=dict)
    #: Additional sinks, such as a SQL warehouse or a search engine, keyed by feed name.
    sinks: Mapping[str, Sequence[Handler]] = field(default_factory=dict)
    #: Retry policy for restarting failed jobs from their checkpoints.
    restarts: RetryPolicy = RetryPolicy(retries=3, first_pause_seconds=10)

    def now(self) -> datetime:
        return self.as_of or datetime.now(UTC)

    def topic(self, feed: Feed) -> FolderTopic | KafkaTopic:
        name = self.topic_names.get(feed.name, feed.topic)
        if self.kafka_servers:
            return KafkaTopic(
                self.spark, self.kafka_servers, name, self.options.batch_messages
            )
        return FolderTopic(
            self.spark, f"{self.root}/topics/{name}", self.options.batch_bytes
        )

    def tiers(self, feed: Feed) -> Tiers:
        empty_df = empty_dataframe(
            self.spark, to_struct_type(feed.schema, feed.hot_details)
        )
        schema = enrich(empty_df, self.transforms.get(feed.name, ())).schema
        hot_options = {
            "hot_root": self.hot_root,
            "database": self.database,
            "retention": self.retention,
        }
        return Tiers.under(self.spark, self.root, feed, schema=schema, **hot_options)

    def quarantine(self, feed: Feed, stage: str) -> Quarantine:
        """Return the quarantine table for the feed's `collector` or `processor` stage."""
        return Quarantine(self.spark, f"{self.root}/quarantine/{feed.name}_{stage}")

    def start_collector(self, feed: Feed, data_dir: str) -> StreamingQuery:
        collector = (
            news_collector(self.news_providers) if feed == NEWS else COLLECTORS[feed]
        )
        return collector.start(
            stream_table(
                self.spark, data_dir, collector.input_table, self.options.batch_bytes
            ),
            self.topic(feed),
            self.quarantine(feed, "collector"),
            f"{self.root}/checkpoints/{feed.name}_collector",
            self.options,
        )

    def start_processor(
        self, feed: Feed, topic: ReadableTopic | None = None
    ) -> StreamingQuery:
        return start_processor(
            feed,
            topic or self.topic(feed),
            Consumer(f"{self.root}/checkpoints/{feed.name}_processor", self.start),
            self.tiers(feed),
            self.quarantine(feed, "processor"),
            transforms=self.transforms.get(feed.name, ()),
            sinks=self.sinks.get(feed.name, ()),
            as_of=self.as_of,
            options=self.options,
        )

    def collect(self, data_dir: str, feeds: Iterable[Feed] = FEEDS.values()) -> None:
        """Publish the records added to `data_dir` since the last run."""
        self._run([[partial(self.start_collector, feed, data_dir)] for feed in feeds])

    def process(self, feeds: Iterable[Feed] = FEEDS.values()) -> None:
        """Store the messages published to the topics since the last run."""
        self._run([[partial(self.start_processor, feed)] for feed in feeds])

    def ingest(self, data_dir: str, feeds: Iterable[Feed] = FEEDS.values()) -> None:
        """Run the `collect` and `process` stages for each feed."""
        stages = (
            partial(self.start_collector, data_dir=data_dir),
            self.start_processor,
        )
        self._run([[partial(stage, feed) for stage in stages] for feed in feeds])

    def expire(self, feed: Feed) -> list[str]:
        """Apply retention to the hot table and any `FolderTopic`, and return unreferenced directories.

        These include cold-tier files that were replaced by compaction and are past their grace period.
        """
        tiers = self.tiers(feed)
        topic = self.topic(feed)
        now = self.now()
        tiers.hot.drop_expired(now)
        unreferenced_dirs = tiers.hot.dropped_folders() + tiers.cold.replaced_folders(
            now
        )
        if isinstance(topic, FolderTopic):
            topic.expire(now - FEED_TOPIC_RETENTION)
            unreferenced_dirs += topic.expired_folders()
        return unreferenced_dirs

    def _run(self, pipelines: list[list[_QueryStarter]]) -> None:
        """Run each feed's pipeline until its input is exhausted, or indefinitely if `every` is set."""
        if self.options.every is None:
            self.restarts.run(
                lambda: parallel_map(self.spark, _run_sequentially, pipelines)
            )
        else:
            self.restarts.run(lambda: _run_concurrently(chain.from_iterable(pipelines)))


def _run_sequentially(jobs: Iterable[_QueryStarter]) -> None:
    for start_query in jobs:
        start_query().awaitTermination()


def _run_concurrently(jobs: Iterable[_QueryStarter]) -> None:
    """Run all jobs until one terminates, then stop the rest. If it failed, raise its error."""
    queries: list[StreamingQuery] = []
    try:
        queries.extend(start_query() for start_query in jobs)
        while queries and not any(
            query.awaitTermination(timeout=1) for query in queries
        ):
            pass
    finally:
        for query in queries:
            query.stop()
