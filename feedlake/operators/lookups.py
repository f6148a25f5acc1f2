"""Match DNS responses to their queries.

A response matches a query that has the same `LOOKUP_KEY` and was sent at most `timeout` earlier.
Null clients compare as equal; a null domain or record type never matches. Matching is partitioned
by time bucket, so a client that repeats one lookup all day is spread over many tasks.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.columns import prefix_with_hash
from feedlake.functions.network import canonical_domain, response_code, zone
from feedlake.functions.times import to_micros, micros_between, slot, utc_day
from feedlake.operators.joins import HOT_KEYS, join_lookup, join_null_safe
from feedlake.runtime.sizes import TASK_BYTES, estimate_input_bytes
from feedlake.runtime.workspace import materialize

#: Maximum time between a query and its response.
TIMEOUT = timedelta(seconds=300)
LOOKUP_KEY = ("client", "message_id", "record_type", "domain")

_QUANTILE_ACCURACY = 2_000
#: A bucket with more messages than this is considered hot and is split across tasks.
_STORM_MESSAGES = 1_000_000
_SECOND = timedelta(seconds=1)


def lookup_messages(messages: DataFrame) -> DataFrame:
    """Select the columns needed for matching and canonicalize the domain."""
    return messages.withColumn("domain", canonical_domain("domain")).select(
        "seq", "query_id", *LOOKUP_KEY, "is_response", "flags", "ts"
    )


def _has_join_keys() -> Column:
    return F.col("domain").isNotNull() & F.col("record_type").isNotNull()


def _with_time_buckets(messages: DataFrame, timeout: timedelta) -> DataFrame:
    """Assign each query to its time bucket (`slot`) and each response to all it could match in."""
    # Buckets are wider than the timeout so that most responses fall in just one.
    bucket_width = 3 * timeout
    current_bucket = slot("ts", bucket_width)
    first_bucket = F.when(
        F.col("is_response"), slot("ts", bucket_width, -timeout)
    ).otherwise(current_bucket)
    return messages.withColumn(
        "slot", F.explode(F.sequence(first_bucket, current_bucket))
    )


def join_queries_to_responses(
    messages: DataFrame, timeout: timedelta = TIMEOUT
) -> DataFrame:
    """Return one row per matching query-response pair, with its `latency_us`."""
    key_hash, *key_columns = prefix_with_hash(*LOOKUP_KEY, "slot")
    bucketed = _with_time_buckets(
        messages.filter(_has_join_keys()), timeout
    ).withColumn("key_hash", key_hash)
    join_keys = ["key_hash", *key_columns]
    queries = bucketed.filter("NOT is_response").selectExpr(
        *join_keys, "query_id", "ts AS asked_at"
    )
    responses = bucketed.filter("is_response").selectExpr(
        *join_keys, "query_id AS response_id", "ts"
    )
    return (
        join_null_safe(queries, responses, join_keys, "inner")
        .withColumn("latency_us", micros_between("asked_at", "ts"))
        .filter(F.col("latency_us").between(0, to_micros(timeout)))
        .select(
            "query_id", "response_id", "domain", "record_type", "asked_at", "latency_us"
        )
    )


def with_first_response(messages: DataFrame, timeout: timedelta = TIMEOUT) -> DataFrame:
    """Return each query with its earliest `response` struct and `latency_us`, null if unmatched.

    A window over each time bucket backfills the next response. Unlike a join, this does not
    enumerate pairs, so the cost of a retry storm scales with its message count. Buckets too large
    for one task are partitioned by second.
    """
    response_columns = (
        name for name in messages.columns if name not in (*LOOKUP_KEY, "is_response")
    )
    # Queries with missing join keys never match, so salt them to avoid skew.
    null_key_salt = F.when(~_has_join_keys(), F.col("seq"))
    bucket_hash, *bucket_keys = prefix_with_hash(*LOOKUP_KEY, "slot", null_key_salt)
    bucketed = _with_time_buckets(
        messages.filter(~F.col("is_response") | _has_join_keys()), timeout
    )
    bucketed = bucketed.withColumn(
        "response", F.when(F.col("is_response"), F.struct(*response_columns))
    )
    newest_first = F.desc("ts"), F.desc("is_response"), F.desc("seq")
    next_response = _last_response([bucket_hash, *bucket_keys], newest_first)
    if hot_buckets := _find_hot_buckets(bucketed, bucket_hash):
        non_skewed = bucketed.filter(~bucket_hash.isin(hot_buckets)).withColumn(
            "response", next_response
        )
        backfilled = non_skewed.unionByName(
            _match_responses_by_second(bucketed.filter(bucket_hash.isin(hot_buckets)))
        )
    else:
        backfilled = bucketed.withColumn("response", next_response)
    within_timeout = micros_between("ts", "response.ts") <= to_micros(timeout)
    return (
        backfilled.filter("NOT is_response")
        .withColumn("response", F.when(within_timeout, F.col("response")))
        .withColumn("latency_us", micros_between("ts", "response.ts"))
        .drop("slot", "is_response")
    )


def _last_response(
    partition_keys: Sequence[Column | str],
    order: Sequence[Column],
    up_to: int = Window.currentRow,
) -> Column:
    window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, up_to)
    )
    return F.last("response", ignorenulls=True).over(window)


def _find_hot_buckets(messages: DataFrame, bucket_hash: Column) -> list[int]:
    """Return the largest hot buckets' hashes, skipping the count if the input fits in one task."""
    if estimate_input_bytes(messages) <= TASK_BYTES:
        return []
    hot_buckets = (
        messages.groupBy(bucket_hash).count().filter(F.col("count") > _STORM_MESSAGES)
    )
    return [
        row[0] for row in hot_buckets.orderBy(F.desc("count")).limit(HOT_KEYS).collect()
    ]


def _match_responses_by_second(messages: DataFrame) -> DataFrame:
    """Return each query with its next `response`, using one-second window partitions.

    Messages are aggregated by timestamp, so each second has at most a million rows. The backfill
    for each second is seeded with the earliest response from any later second.
    """
    messages = messages.withColumn("lookup", F.struct(*LOOKUP_KEY, "slot"))
    per_timestamp = materialize(
        messages.groupBy("lookup", slot("ts", _SECOND).alias("second"), "ts").agg(
            F.min_by("response", "response.seq").alias("response"),
            F.count("*").alias("n"),
        )
    )
    seed_responses = (
        per_timestamp.groupBy("lookup", "second")
        .agg(F.min_by("response", "response.ts").alias("response"))
        .withColumn(
            "response", _last_response(["lookup"], [F.desc("second")], up_to=-1)
        )
    )
    next_responses = (
        per_timestamp.unionByName(seed_responses, allowMissingColumns=True)
        .withColumn(
            "response", _last_response(["lookup", "second"], [F.desc_nulls_first("ts")])
        )
        .filter("ts IS NOT NULL")
    )
    queries = messages.filter("NOT is_response").drop("response")
    return join_lookup(queries, next_responses, ["lookup", "ts"], frequency="n").select(
        [name for name in messages.columns if name != "lookup"]
    )


def resolution_report(lookups: DataFrame) -> DataFrame:
    """Aggregate timeouts, failures and latency per zone and UTC day from `with_first_response`."""
    latency_ms = F.col("latency_us") / 1000
    return (
        lookups.filter(F.col("domain").isNotNull())
        .groupBy(zone("domain").alias("zone"), utc_day("ts").alias("day"))
        .agg(
            F.count("*").alias("n_queries"),
            F.count_if(F.col("response").isNull()).alias("n_timeouts"),
            F.count_if(response_code(F.col("response.flags")) != 0).alias("n_failed"),
            F.avg(latency_ms).alias("mean_latency_ms"),
            F.max(latency_ms).alias("max_latency_ms"),
        )
    )


def latency_quantiles(
    lookups: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate latency percentiles per record type and UTC day from `with_first_response`.

    Each estimate is an observed latency with a rank error of at most 0.05 percent. Tasks shuffle
    small mergeable sketches, so skew toward one record type is not a problem.
    """
    estimates = F.percentile_approx(
        "latency_us", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        lookups.filter(F.col("latency_us").isNotNull())
        .groupBy("record_type", utc_day("ts").alias("day"))
        .agg(
            F.count("*").alias("n_answered"),
            *(
                estimates[index].alias(f"p{p}_us")
                for index, p in enumerate(percentiles)
            ),
        )
    )
