"""Enrichment, payload parsing and activity aggregations for repository events."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions import json_values as J
from feedlake.functions.columns import translate
from feedlake.functions.times import utc_day
from feedlake.operators.joins import join_lookup

#: Maps each event type to its activity category.
EVENT_GROUPS = {
    "PushEvent": "code",
    "CreateEvent": "code",
    "DeleteEvent": "code",
    "ReleaseEvent": "code",
    "PullRequestEvent": "review",
    "PullRequestReviewEvent": "review",
    "IssuesEvent": "discussion",
    "IssueCommentEvent": "discussion",
    "WatchEvent": "interest",
    "ForkEvent": "interest",
}

_FIELD_CONVERTERS: dict[str, Callable[[Column], Column]] = {
    "text": J.as_text,
    "integer": J.as_integer,
    "number": J.as_number,
    "boolean": J.as_boolean,
    "length": lambda value: F.array_size(value.try_cast("array<variant>")),
    "presence": F.isnotnull,
}


@dataclass(frozen=True)
class PayloadField:
    """A field to extract from a payload, using the first of `paths` that is present."""

    #: `text`, `integer`, `number`, `boolean`, an array's `length`, or a key's `presence`.
    kind: str
    paths: Sequence[str]


def with_payload_fields(
    events: DataFrame, fields: Mapping[str, PayloadField]
) -> DataFrame:
    """Replace `payload` with typed columns, parsing it once. Bad payloads never fail the job."""
    columns = {
        name: _FIELD_CONVERTERS[field.kind](
            F.coalesce(*(J.get_value_at("parsed", p) for p in field.paths))
        )
        for name, field in fields.items()
    }
    parsed = J.with_shallow_json(events, "parsed", F.col("payload"))
    return parsed.withColumns(columns).drop("parsed", "payload")


def may_contain(payload: Column, text: str) -> Column:
    """Build a cheap prefilter for payloads that may contain `text`, literal or Unicode-escaped."""
    return payload.contains(text) | payload.contains("\\u00")


def with_commits(events: DataFrame) -> DataFrame:
    """Replace `payload` with `commits`, an array of variants that is empty if there are none."""
    payload = F.col("payload")
    parsed = J.with_shallow_json(
        events, "parsed", F.when(may_contain(payload, "commits"), payload)
    )
    commits = F.coalesce(J.get_array_at("parsed", "commits"), F.array())
    return parsed.withColumn("commits", commits).drop("parsed", "payload")


def with_commit_count(events: DataFrame) -> DataFrame:
    """Replace `payload` with `n_commits`. Apply this early to avoid shuffling payloads."""
    return (
        with_commits(events)
        .withColumn("n_commits", F.array_size("commits"))
        .drop("commits")
    )


def normalize_users(events: DataFrame, column: str = "login") -> DataFrame:
    """Lowercase and trim the login, and add `is_bot`."""
    login = F.lower(F.trim(column))
    is_bot = F.coalesce(login.endswith("[bot]"), F.lit(False))
    return events.withColumns({column: login, "is_bot": is_bot})


def categorize_events(
    events: DataFrame, groups: Mapping[str, str] = EVENT_GROUPS
) -> DataFrame:
    return events.withColumn(
        "event_group", translate(F.col("event_type"), groups, "other")
    )


def with_repository_details(events: DataFrame, repos: DataFrame) -> DataFrame:
    """Left join `lang` and `stars` from `repos`. Unmatched events get nulls."""
    return join_lookup(
        events, repos.select("repository", "lang", "stars"), ["repository"], "left"
    )


def filter_watched_repos(events: DataFrame, repos: DataFrame) -> DataFrame:
    watched_repos = repos.filter("watched").select("repository")
    return join_lookup(events, watched_repos, ["repository"], "left_semi").select(
        *events.columns
    )


def daily_activity(events: DataFrame) -> DataFrame:
    """Count events, distinct users and commits per UTC day, repository and event type.

    Requires an `n_commits` column.
    """
    return (
        normalize_users(events)
        .groupBy(utc_day("ts").alias("day"), "repository", "event_type")
        .agg(
            F.count("*").alias("n_events"),
            F.count_distinct("login").alias("n_users"),
            F.sum("n_commits").alias("n_commits"),
        )
    )


def rolling_commits(
    events: DataFrame, repos: DataFrame, window_days: int = 7
) -> DataFrame:
    """Count non-bot commits per language and UTC day, with rolling commit and user counts.

    Distinct counts are not additive across days, so each user-day is exploded into every trailing
    window that contains it. This needs only a plain aggregation, which avoids skew from a dominant
    language.
    """
    non_bot_events = normalize_users(events).filter("n_commits > 0 AND NOT is_bot")
    daily_user_commits = (
        with_repository_details(non_bot_events, repos)
        .groupBy("lang", utc_day("ts").alias("day"), "login")
        .agg(F.sum("n_commits").alias("n"))
    )
    return (
        daily_user_commits.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy("lang", F.date_add("day", "age").alias("day"))
        .agg(
            F.sum(F.when(F.col("age") == 0, F.col("n"))).alias("n_commits"),
            F.sum("n").alias(f"commits_{window_days}d"),
            F.count_distinct("login").alias(f"users_{window_days}d"),
        )
        .filter(F.col("n_commits").isNotNull())
    )
