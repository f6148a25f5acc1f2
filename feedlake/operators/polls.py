"""Filters for polling providers, and metrics on poll results."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.times import (
    DAY,
    in_time_range,
    to_micros,
    micros_between,
    midnight,
    utc_day,
)

# The news categories that are polled, and how often.
FOLLOWED_CATEGORIES = ("technology", "science", "business", "health", "general")
POLL_INTERVAL = timedelta(minutes=15)


def is_recently_submitted(today: date, lookback_days: int = 1) -> Column:
    """Check whether `ts` falls on the UTC day `today` or in the preceding `lookback_days`."""
    return in_time_range(
        "ts", midnight(today - lookback_days * DAY), midnight(today + DAY)
    )


def filter_fresh_headlines(
    articles: DataFrame,
    language: str = "en",
    categories: Sequence[str] = FOLLOWED_CATEGORIES,
    max_age: timedelta = POLL_INTERVAL,
    poll_time_column: str = "stored_at",
) -> DataFrame:
    """Keep articles in the language and categories that were at most `max_age` old when polled."""
    return articles.filter(
        (F.col("lang") == language)
        & F.col("category").isin(*categories)
        & (micros_between("ts", poll_time_column) <= to_micros(max_age))
    )


def poll_yield(responses: DataFrame, entries: DataFrame) -> DataFrame:
    """Count poll outcomes and new records per `feed`, `request` and UTC `day`.

    `entries` holds each entry's `feed`, `response_id`, `record_id` and rejection `reason`, if any.
    Consecutive polls should overlap. A poll that returns only new records may have missed others
    since the previous poll, and is counted in `n_without_overlap`.
    """
    is_accepted = F.col("reason").isNull()
    is_bad_body = F.col("reason") == "bad_body"
    entry_counts = entries.groupBy("response_id").agg(
        F.count_if(is_bad_body).alias("n_bad_bodies"),
        F.count_if(~is_bad_body).alias("n_rejected"),
        F.count_if(is_accepted).alias("n_accepted"),
        F.count_distinct(F.when(is_accepted, F.col("record_id"))).alias("n_records"),
    )
    new_record_counts = (
        entries.filter(is_accepted & F.col("record_id").isNotNull())
        .groupBy("feed", "record_id")
        .agg(F.min("response_id").alias("response_id"))
        .groupBy("response_id")
        .agg(F.count("*").alias("n_new"))
    )
    count_columns = ("n_bad_bodies", "n_rejected", "n_accepted", "n_new")
    return (
        responses.join(entry_counts, "response_id", "left")
        .join(new_record_counts, "response_id", "left")
        .groupBy("feed", "request", utc_day("fetched_at").alias("day"))
        .agg(
            F.count("*").alias("n_polls"),
            F.count_if(F.col("status").isNull() | (F.col("status") >= 400)).alias(
                "n_failed"
            ),
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_columns),
            F.count_if(F.col("n_new") == F.col("n_records")).alias("n_without_overlap"),
        )
    )
