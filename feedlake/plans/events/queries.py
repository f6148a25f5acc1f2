"""Enrichment, profiling and aggregation of stored repository events."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.feeds import GITHUB
from feedlake.operators import activity, enrichment
from feedlake.operators.activity import PayloadField
from feedlake.operators.dedupe import dedupe_keep_first
from feedlake.operators.profiling import profile_json_paths
from feedlake.operators.research import newest_citing_commits
from feedlake.plans.inputs import read_log, read_records, log_file_source
from feedlake.runtime.sizes import repartition_if_small
from feedlake.runtime.workspace import unique_folder_path
from feedlake.sources.tables import read_table
from feedlake.streaming.enriched import EnrichedTable
from feedlake.streaming.events import DailyActivity
from feedlake.streaming.runner import DEFAULT_STREAM_OPTIONS, StreamOptions

PAYLOAD_FIELDS = {
    "action": PayloadField("text", ["action"]),
    "number": PayloadField("integer", ["number", "issue.number"]),
    "merged": PayloadField("boolean", ["pull_request.merged"]),
    "n_commits": PayloadField("length", ["commits"]),
    "first_author": PayloadField("text", ["commits[0].author.name"]),
    "has_commits": PayloadField("presence", ["commits"]),
}


def _events_with_commit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated events with the payload replaced by `n_commits`."""
    events = repartition_if_small(
        read_log(spark, data_dir, GITHUB).drop("stored_at", "tier"), "seq"
    )
    return dedupe_keep_first(activity.with_commit_count(events), GITHUB.key)


def daily_repo_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, distinct users and commits per day, repository and event type.

    Events are deduplicated, and logins are trimmed and compared case-insensitively.
    """
    return activity.daily_activity(_events_with_commit_counts(spark, data_dir))


def rolling_commit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily and rolling seven-day commits and committers per language, excluding bots.

    Repositories with no known programming language are grouped under null. Only days with a commit
    are returned.
    """
    repos = read_table(spark, data_dir, "repos")
    return activity.rolling_commits(_events_with_commit_counts(spark, data_dir), repos)


def repo_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events of watched repositories.

    The watchlist is defined by the `watched` flag in the `repos` table.
    """
    columns = ("seq", "event_id", "event_type", "repository", "login", "ts")
    events = read_log(spark, data_dir, GITHUB).select(*columns)
    return activity.filter_watched_repos(events, read_table(spark, data_dir, "repos"))


def payload_json(
    spark: SparkSession,
    data_dir: str,
    *,
    fields: Mapping[str, PayloadField] = PAYLOAD_FIELDS,
) -> DataFrame:
    """Extract typed values from each event's schemaless JSON payload.

    `fields` specifies the JSON paths and their kinds. Missing or mistyped values become null, so
    no payload can fail the job.
    """
    events = repartition_if_small(
        read_log(spark, data_dir, GITHUB).select("event_id", "seq", "payload"), "seq"
    )
    return dedupe_keep_first(
        activity.with_payload_fields(events, fields), GITHUB.key
    ).drop("seq")


def payload_path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the payloads' JSON paths and types per event type, and flag type conflicts.

    Run this before mapping payloads to a fixed schema: a path with a `conflict` needs the widest
    type, or a string.
    """
    events = read_records(spark, data_dir, GITHUB, "event_type", "payload", "ts")
    profile = profile_json_paths(events, "payload", "event_type", "ts")
    return profile.withColumnRenamed("n_documents", "n_events")


def commits_citing_paper(
    spark: SparkSession, data_dir: str, *, paper_id: str = "2101.00000", k: int = 1000
) -> DataFrame:
    """Return the `k` most recent commits whose message cites the given paper.

    A citation is `arXiv:ID` or a link to `/abs/ID`, with or without a version.
    """
    may_cite_paper = activity.may_contain(F.col("payload"), paper_id)
    events = read_records(
        spark, data_dir, GITHUB, "repository", "payload", "ts", where=may_cite_paper
    )
    return newest_citing_commits(events, paper_id, k)


def github_enrich_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    groups: Mapping[str, str] = activity.EVENT_GROUPS,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    root: str | None = None,
) -> DataFrame:
    """Append streaming events to a table, adding a group, normalized user and repository metadata.

    Each input row is written once, without deduplication. `groups` maps event types to groups;
    unmapped types default to `other`.
    """
    transforms = enrichment.event_transforms(
        read_table(spark, data_dir, "repos"), "login", groups
    )
    events = log_file_source(spark, data_dir, GITHUB, options)
    enriched = EnrichedTable(
        events, root or unique_folder_path(spark, "enriched-events"), transforms
    )
    enriched.start(options).awaitTermination()
    enrichment_cols = ("event_group", "login", "is_bot", "lang", "stars")
    return enriched.read().select("seq", "event_id", "repository", *enrichment_cols)


def daily_repo_activity_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    root: str | None = None,
) -> DataFrame:
    """Incrementally maintain event, commit and user counts per day and repository from a stream.

    Each batch upserts only the rows it changes. Event and commit counts are exact; distinct users
    are estimated from a sketch stored in each row.
    """
    summary = DailyActivity(spark, root or unique_folder_path(spark, "daily-activity"))
    summary.start(
        log_file_source(spark, data_dir, GITHUB, options), options
    ).awaitTermination()
    return summary.read()
