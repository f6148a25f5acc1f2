"""A hook for custom per-record feed enrichment, and built-in transforms to use with it."""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.network import canonical_domain
from feedlake.functions.text import clean_html, normalize_person_names, word_count
from feedlake.operators import activity, answers, reputation, terms
from feedlake.operators.joins import join_null_safe

#: Returns one output row per input row. It may use any column expression, join or UDF.
Transform = Callable[[DataFrame], DataFrame]


def enrich(records: DataFrame, transforms: Sequence[Transform] = ()) -> DataFrame:
    """Apply the transforms in order. Errors propagate and fail the job."""
    return reduce(lambda df, transform: df.transform(transform), transforms, records)


def add_feed_name(name: str) -> Transform:
    return lambda records: records.withColumn("feed", F.lit(name))


def add_ingestion_time(ingested_at: datetime) -> Transform:
    """Add a fixed `ingested_at` rather than wall-clock time, so replays are deterministic."""
    return lambda records: records.withColumn("ingested_at", F.lit(ingested_at))


def add_word_count(text_column: str) -> Transform:
    return lambda records: records.withColumn("word_count", word_count(text_column))


def paper_transforms() -> list[Transform]:
    """Normalize `authors` and add the abstract's `word_count`."""
    return [
        lambda papers: papers.withColumn("authors", normalize_person_names("authors")),
        add_word_count("abstract"),
    ]


def event_transforms(
    repos: DataFrame,
    user_column: str,
    groups: Mapping[str, str] = activity.EVENT_GROUPS,
) -> list[Transform]:
    """Normalize the user and add `is_bot`, `event_group`, and the repository's `lang`, `stars`."""
    return [
        partial(activity.normalize_users, column=user_column),
        partial(activity.categorize_events, groups=groups),
        partial(activity.with_repository_details, repos=repos),
    ]


def article_transforms(lexicon: DataFrame, key: Sequence[str]) -> list[Transform]:
    """Strip HTML from `content` and add its `word_count`, `sentiment` and `keyword_category`.

    `key` must uniquely identify a row.
    """

    def add_lexicon_scores(articles: DataFrame) -> DataFrame:
        scores = terms.lexicon_scores(
            articles.select(*key, "content"), "content", lexicon
        )
        selected_scores = scores.select(*key, "sentiment", "keyword_category")
        return join_null_safe(articles, selected_scores, key, "left")

    return [
        lambda articles: articles.withColumn("content", clean_html("content")),
        add_word_count("content"),
        add_lexicon_scores,
    ]


def dns_transforms(ratings: DataFrame, ip_ranges: DataFrame) -> list[Transform]:
    """Add the `domain` rating, and the `address` and `country` of the first A record."""
    blocks = answers.build_address_blocks(ip_ranges)
    first_address = F.get(F.filter("answers", lambda answer: answer["type"] == "A"), 0)[
        "data"
    ]
    return [
        lambda messages: messages.withColumns(
            {"domain": canonical_domain("domain"), "address": first_address}
        ),
        partial(reputation.rate_domains, ratings=ratings),
        lambda messages: answers.geolocate(messages, "address", blocks).drop(
            "range_id"
        ),
    ]
