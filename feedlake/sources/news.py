"""Parses news articles from the primary provider's raw responses, with an adapter for others."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.feeds import NEWS
from feedlake.functions import json_values as J
from feedlake.functions.text import null_if_empty
from feedlake.functions.times import date_parts, iso_text, parse_provider_time
from feedlake.operators.joins import union_all
from feedlake.sources.responses import (
    parse_json_entries,
    validate_entries,
    filter_successful_responses,
)

#: The keys that the primary provider sends with every article.
REQUIRED_KEYS = ("title", "content", "source.name", "author", "url", "publishedAt")
UNKNOWN_AUTHOR = "Unknown"

_LAST_SECOND_OF_9999 = 253_402_300_799


def article_id(url: Column, published_text: Column) -> Column:
    """Return the hex SHA-256 of the URL concatenated with the raw publication timestamp."""
    return F.sha2(F.concat(url, published_text), 256)


def epoch_seconds(value: Column) -> Column:
    """Convert a JSON integer of Unix epoch seconds to a timestamp, or null for any other value."""
    seconds = J.as_strict_integer(value)
    return F.timestamp_seconds(
        F.when(seconds.between(0, _LAST_SECOND_OF_9999), seconds)
    )


@dataclass(frozen=True)
class NewsProvider:
    """Maps article fields to JSON paths within each story of a provider's response."""

    name: str
    #: The key of the stories array in the response body.
    stories: str
    title: str
    content: str
    source: str
    author: str
    url: str
    published: str
    #: Converts the variant at `published` to a timestamp, or null if it is invalid.
    read_time: Callable[[Column], Column]


HEADLINES_PROVIDER = NewsProvider(
    name="news",
    stories="articles",
    title="title",
    content="content",
    source="source.name",
    author="author",
    url="url",
    published="publishedAt",
    read_time=lambda value: parse_provider_time(J.as_text(value)),
)

WIRE_PROVIDER = NewsProvider(
    name="wire",
    stories="stories",
    title="headline",
    content="story",
    source="outlet",
    author="byline",
    url="link",
    published="posted",
    read_time=epoch_seconds,
)


def parse_articles(responses: DataFrame) -> DataFrame:
    """Parse and validate one entry per article from the primary provider. All keys are required."""
    return judge_articles(_entries(responses, HEADLINES_PROVIDER))


def judge_articles(entries: DataFrame) -> DataFrame:
    published_text = J.text_at("entry", HEADLINES_PROVIDER.published)
    return _validate_articles(
        entries, HEADLINES_PROVIDER, published_text, J.has_keys("entry", REQUIRED_KEYS)
    )


def adapt_articles(
    responses: DataFrame, provider: NewsProvider = WIRE_PROVIDER
) -> DataFrame:
    """Map each story from another provider to the standard article schema and validate it.

    The ID hashes the timestamp in the primary provider's format, so a story has the same ID
    across providers and can be deduplicated.
    """
    published_text = F.concat(iso_text("timestamp"), F.lit("Z"))
    return _validate_articles(
        _entries(responses, provider), provider, published_text, is_complete=F.lit(True)
    )


def merge_providers(entries_by_provider: Mapping[str, DataFrame]) -> DataFrame:
    """Merge the valid articles from multiple providers, keyed by name, into one feed.

    Articles are deduplicated per category, keeping the first received. `providers` lists the
    providers that sent the article, and `n_copies` counts its occurrences before deduplication.
    """
    valid_articles = union_all(
        entries.filter("reason IS NULL").select(
            "origin", "record", F.lit(name).alias("provider")
        )
        for name, entries in entries_by_provider.items()
    )
    provider_exprs = (
        F.when(F.bool_or(F.col("provider") == name), name)
        for name in sorted(entries_by_provider)
    )
    return (
        valid_articles.groupBy(*(F.col("record")[name] for name in NEWS.key))
        .agg(
            F.min_by("record", "origin").alias("first"),
            F.array_compact(F.array(*provider_exprs)).alias("providers"),
            F.count("*").alias("n_copies"),
        )
        .select("first.*", "providers", "n_copies")
    )


def _entries(responses: DataFrame, provider: NewsProvider) -> DataFrame:
    return parse_json_entries(
        filter_successful_responses(responses, provider.name), provider.stories
    )


def _validate_articles(
    entries: DataFrame,
    provider: NewsProvider,
    published_text: Column,
    is_complete: Column,
) -> DataFrame:
    entries = entries.withColumns(
        {
            "url": J.text_at("entry", provider.url),
            "timestamp": provider.read_time(
                J.get_value_at("entry", provider.published)
            ),
        }
    )
    reject_conditions = {
        "not_object": ~J.is_object("entry"),
        "missing_key": ~is_complete,
        "null_url": F.col("url").isNull(),
        "bad_time": F.col("timestamp").isNull(),
    }
    author = null_if_empty(J.text_at("entry", provider.author))
    record_fields = {
        "article_id": article_id(F.col("url"), published_text),
        "title": J.text_at("entry", provider.title),
        "content": J.text_at("entry", provider.content),
        "source": J.text_at("entry", provider.source),
        "author": F.coalesce(author, F.lit(UNKNOWN_AUTHOR)),
        "category": F.col("request"),
        "url": F.col("url"),
        "timestamp": F.col("timestamp"),
        **date_parts("timestamp"),
    }
    return validate_entries(entries, reject_conditions, record_fields)
