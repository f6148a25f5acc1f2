"""Repair quarantined entries and replay them through a deployment."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.feeds import GITHUB, NEWS, Feed
from feedlake.functions import json_values as J
from feedlake.functions.times import iso_text
from feedlake.operators.joins import join_lookup, join_null_safe, with_group_totals
from feedlake.runtime.workspace import materialize
from feedlake.sources.github import judge_events
from feedlake.sources.messages import encode
from feedlake.sources.news import judge_articles
from feedlake.sources.responses import WHOLE_BODY_POSITION, parse_rejected_entries
from feedlake.streaming.deployment import Deployment

#: Takes a feed and an entry as JSON text, and returns the repaired JSON text.
Repair = Callable[[Feed, Column], Column]

_VALIDATORS = {GITHUB: judge_events, NEWS: judge_articles}
_TIME_KEYS = {GITHUB: "created_at", NEWS: "publishedAt"}
_LENIENT_TIMESTAMP_PATTERN = (
    r"\A((?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)(?:\.\d+)?(Z|[+-]\d\d:\d\d)\z"
)


def repair_times(feed: Feed, entry: Column) -> Column:
    """Normalize an entry's timestamp with fractional seconds or an offset to whole UTC seconds."""
    time_key = _TIME_KEYS[feed]
    raw_ts = J.text_at(F.try_parse_json(entry), time_key)
    parsed_ts = F.regexp_replace(raw_ts, _LENIENT_TIMESTAMP_PATTERN, "$1$2").try_cast(
        "timestamp"
    )
    # The last duplicate JSON key takes precedence, so append the field and leave the rest as is.
    json_prefix = F.left(entry, F.length(entry) - 1)
    repaired_entry = F.concat(
        json_prefix, F.lit(f',"{time_key}":"'), iso_text(parsed_ts), F.lit('Z"}')
    )
    return F.coalesce(
        F.when(raw_ts.rlike(_LENIENT_TIMESTAMP_PATTERN), repaired_entry), entry
    )


def replay_rejects(
    deployment: Deployment,
    feed: Feed,
    responses_df: DataFrame,
    repair: Repair = repair_times,
) -> DataFrame:
    """Apply `repair` to a collector's rejected entries and store any new valid records.

    `responses_df` holds the landed responses, which provide each entry's original request. Repaired
    entries are validated with the collector's rules and go through the topic and the processor, so
    the deployment's own jobs must have caught up and stopped. All entries remain in quarantine.

    Returns each entry's `origin`, `outcome` (`stored`, `duplicate` or `rejected`) and `record`,
    which is null if the entry is still rejected.
    """
    rejects_df = (
        deployment.quarantine(feed, "collector")
        .read()
        .filter(f"origin[1] != {WHOLE_BODY_POSITION}")
    )
    rejects_df = rejects_df.withColumn("response_id", F.col("origin")[0])
    requests_df = responses_df.select("response_id", "request")
    with_request_df = join_lookup(rejects_df, requests_df, ["response_id"], "left")
    validated_df = _VALIDATORS[feed](
        parse_rejected_entries(
            with_request_df.withColumn("raw", repair(feed, F.col("raw")))
        )
    )

    is_valid = F.col("reason").isNull() & F.col("record")[feed.key[0]].isNotNull()
    keyed_df = validated_df.select(
        "origin", F.when(is_valid, F.col("record")).alias("record")
    )
    keyed_df = keyed_df.withColumns({name: F.col("record")[name] for name in feed.key})
    cold_tier = deployment.tiers(feed).cold
    stored_keys_df = (
        cold_tier.read().selectExpr(*feed.key, "true AS is_stored").distinct()
    )
    outcome = (
        F.when(F.col("record").isNull(), "rejected")
        .when(
            F.col("is_stored") | (F.col("origin") != F.col("first_origin")), "duplicate"
        )
        .otherwise("stored")
    )
    with_first_origin_df = with_group_totals(
        keyed_df, feed.key, first_origin=F.min("origin")
    )
    joined_df = join_null_safe(with_first_origin_df, stored_keys_df, feed.key, "left")
    outcomes_df = materialize(
        joined_df.select("origin", outcome.alias("outcome"), "record")
    )

    message = encode(F.col("record"), outcomes_df.schema["record"].dataType).alias(
        "message"
    )
    deployment.topic(feed).publish(
        outcomes_df.filter("outcome = 'stored'").select("origin", message)
    )
    deployment.process([feed])
    return outcomes_df
