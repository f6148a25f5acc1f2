"""Parses GitHub repository events from raw responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions import json_values as J
from feedlake.functions.times import date_parts, parse_provider_time
from feedlake.sources.responses import (
    parse_json_entries,
    validate_entries,
    filter_successful_responses,
)

#: The keys that the provider sends with every event.
REQUIRED_KEYS = ("id", "type", "repo.name", "actor.login", "payload", "created_at")


def parse_events(responses: DataFrame) -> DataFrame:
    """Parse and validate one entry per event. Required keys are nullable, except `created_at`."""
    return judge_events(
        parse_json_entries(filter_successful_responses(responses, "github"))
    )


def judge_events(entries: DataFrame) -> DataFrame:
    entries = entries.withColumn(
        "timestamp", parse_provider_time(J.text_at("entry", "created_at"))
    )
    reject_conditions = {
        "not_object": ~J.is_object("entry"),
        "missing_key": ~J.has_keys("entry", REQUIRED_KEYS),
        "bad_time": F.col("timestamp").isNull(),
    }
    record_fields = {
        "event_id": J.text_at("entry", "id"),
        "event_type": J.text_at("entry", "type"),
        "repository": J.text_at("entry", "repo.name"),
        "user": J.text_at("entry", "actor.login"),
        "timestamp": F.col("timestamp"),
        "payload": J.get_member_json("entry", "protected", "payload"),
        **date_parts("timestamp"),
    }
    return validate_entries(entries, reject_conditions, record_fields)
