"""Definitions of the four feeds. Every feed-agnostic job is parameterized by one of them."""

from dataclasses import dataclass
from datetime import timedelta

# Retention limits for the hot tables, the topics and the metric store.
HOT_RETENTION = timedelta(days=10)
FEED_TOPIC_RETENTION = timedelta(days=7)
OTHER_TOPIC_RETENTION = timedelta(days=3)
METRIC_RETENTION = timedelta(days=30)
METRIC_RETENTION_BYTES = 100 * 2**30

DATE_PARTS = ("year", "month", "day")


@dataclass(frozen=True)
class Feed:
    """The topic, schema, record key and storage layout of a feed."""

    name: str
    topic: str
    #: Schema of a stored record, as a DDL string.
    schema: str
    #: Columns that identify a record. The first one must not be null.
    key: tuple[str, ...]
    cold_partitions: tuple[str, ...]
    #: SQL expressions used to sort each cold partition during compaction.
    cluster_by: tuple[str, ...]
    zorder_by: tuple[str, str]
    #: Columns used for full-text search.
    text_fields: tuple[str, ...] = ()
    #: Columns stored only in the hot tier, as a DDL string.
    hot_details: str = ""

    @property
    def hot_table(self) -> str:
        return f"{self.name}_recent"

    @property
    def cold_table(self) -> str:
        return f"{self.name}_historical"


ARXIV = Feed(
    name="arxiv",
    topic="arxiv_raw",
    schema=(
        "id string, title string, abstract string, authors array<string>, category string, "
        "timestamp timestamp, year int, month int, day int"
    ),
    key=("id",),
    cold_partitions=DATE_PARTS,
    cluster_by=("category", "get(authors, 0)"),
    zorder_by=("category", "timestamp"),
    text_fields=("title", "abstract"),
)

GITHUB = Feed(
    name="github",
    topic="github_events",
    schema=(
        "event_id string, event_type string, repository string, user string, "
        "timestamp timestamp, payload string, year int, month int, day int"
    ),
    key=("event_id",),
    cold_partitions=(*DATE_PARTS, "event_type"),
    cluster_by=("repository", "user"),
    zorder_by=("repository", "timestamp"),
)

NEWS = Feed(
    name="news",
    topic="news_feed",
    schema=(
        "article_id string, title string, content string, source string, author string, "
        "category string, url string, timestamp timestamp, year int, month int, day int"
    ),
    key=("article_id", "category"),
    cold_partitions=(*DATE_PARTS, "source"),
    cluster_by=("category", "author"),
    zorder_by=("source", "timestamp"),
    text_fields=("title", "content"),
)

DNS = Feed(
    name="dns",
    topic="dns_data",
    schema=(
        "query_id string, domain string, record_type string, response string, "
        "timestamp timestamp, year int, month int, day int"
    ),
    key=("query_id",),
    cold_partitions=DATE_PARTS,
    cluster_by=("domain", "record_type"),
    zorder_by=("domain", "timestamp"),
    hot_details=(
        "questions array<struct<name: string, type: string, class: string>>, "
        "answers array<struct<name: string, type: string, ttl: bigint, data: string>>"
    ),
)

FEEDS = {feed.name: feed for feed in (ARXIV, GITHUB, NEWS, DNS)}
