"""Storage audits: tier consistency, ingestion metrics and retention.

A *write log* lists every stored copy of a feed's records, with the event time `ts`, the commit
time `stored_at`, the arrival order `seq`, and the storage `tier`: `hot`, `cold` or `both`.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.feeds import HOT_RETENTION
from feedlake.functions.columns import translate
from feedlake.functions.times import (
    DAY,
    HOUR,
    floor_div,
    from_micros,
    to_micros,
    micros_between,
    truncated,
    utc_day,
)
from feedlake.operators.ranking import exact_percentiles

#: When metric samples exceed their size limit, they expire in blocks of this duration.
SAMPLE_BLOCK = 2 * HOUR

_TIME_AND_VALUE_BYTES = 16
_LATENCY_PERCENTS = (50, 95, 99)


def in_tier(tier: str) -> Column:
    return F.col("tier").isin(tier, "both")


def filter_hot_rows(
    write_log: DataFrame, as_of: datetime, retention: timedelta = HOT_RETENTION
) -> DataFrame:
    """Filter a write log to hot-tier rows within the retention period."""
    return write_log.filter(in_tier("hot") & (F.col("ts") >= as_of - retention))


def document_count(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row with `n_documents` (rows), `n_records` (distinct keys) and `newest_ts`."""
    records = df.groupBy(*key).agg(F.count("*").alias("n"), F.max("ts").alias("ts"))
    return records.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_documents"),
        F.count("*").alias("n_records"),
        F.max("ts").alias("newest_ts"),
    )


def find_single_tier_records(
    write_log: DataFrame, key: Sequence[str], since: datetime
) -> DataFrame:
    """Find records with `ts` at or after `since` that exist in only one tier.

    Returns the tier each is `missing_from`, and the `seq` and `ts` of the copy to backfill.
    """
    return (
        write_log.filter((F.col("ts") >= since) & (in_tier("hot") | in_tier("cold")))
        .groupBy(*key)
        .agg(
            F.bool_or(in_tier("hot")).alias("in_hot"),
            F.bool_or(in_tier("cold")).alias("in_cold"),
            F.min("seq").alias("seq"),
            F.min_by("ts", "seq").alias("ts"),
        )
        .filter("in_hot != in_cold")
        .selectExpr(*key, "if(in_hot, 'cold', 'hot') AS missing_from", "seq", "ts")
    )


def resend_delays(write_log: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count duplicated records, bucketed by whole `hours` between their first and last write."""
    delay = micros_between(F.min("stored_at"), F.max("stored_at"))
    return (
        write_log.groupBy(*key)
        .agg(
            floor_div(delay, to_micros(HOUR)).alias("hours"),
            (F.count("*") - 1).alias("n_extra"),
        )
        .filter("n_extra > 0")
        .groupBy("hours")
        .agg(F.count("*").alias("n_records"), F.sum("n_extra").alias("n_extra_copies"))
    )


def ingestion_stats(write_logs: DataFrame) -> DataFrame:
    """Compute ingestion metrics per `feed` and commit day.

    Reports throughput, exact latency percentiles and the cold-tier write failure rate.
    """
    group_columns = ["feed", "day"]
    writes = write_logs.withColumns(
        {"day": utc_day("stored_at"), "latency_us": micros_between("ts", "stored_at")}
    )
    totals = writes.groupBy(*group_columns).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("stored_at").alias("n_batches"),
        F.count_if(F.col("tier") == "hot").alias("n_hot_only"),
    )
    latencies = exact_percentiles(
        writes, group_columns, "latency_us", _LATENCY_PERCENTS
    )
    return totals.join(latencies, group_columns).select(
        *group_columns,
        "n_rows",
        "n_batches",
        (F.col("n_rows") / DAY.total_seconds()).alias("rows_per_second"),
        *((F.col(f"p{p}") / 1e6).alias(f"p{p}_seconds") for p in _LATENCY_PERCENTS),
        (F.col("n_hot_only") / F.col("n_rows")).alias("cold_failure_rate"),
    )


def sample_bytes() -> Column:
    """Return the uncompressed size of a sample's metric name, labels, timestamp and value."""
    name_and_labels = F.concat_ws(
        "", "metric", F.map_keys("labels"), F.map_values("labels")
    )
    return F.octet_length(name_and_labels) + _TIME_AND_VALUE_BYTES


def sample_cutoff(samples: DataFrame, since: datetime, max_bytes: int) -> datetime:
    """Return the sample retention cutoff: `since`, or later if needed to fit in `max_bytes`."""
    recent_samples = samples.filter(F.col("ts") >= since)
    block_size = F.sum(sample_bytes()).alias("size")
    blocks = recent_samples.groupBy(truncated("ts", SAMPLE_BLOCK).alias("start")).agg(
        block_size
    )
    # An unpartitioned window is safe here: one row per block is only a few hundred per month.
    cumulative_size = F.sum("size").over(Window.orderBy(F.desc("start")))
    expired_blocks = blocks.withColumn("total", cumulative_size).filter(
        F.col("total") > max_bytes
    )
    last_expired_us = expired_blocks.agg(F.unix_micros(F.max("start"))).first()[0]
    return (
        since
        if last_expired_us is None
        else from_micros(last_expired_us) + SAMPLE_BLOCK
    )


def is_retained(
    as_of: datetime, retention: Mapping[str, timedelta], default: timedelta
) -> Column:
    """Check whether a message was appended within the retention period of its `topic`."""
    cutoffs = {topic: as_of - period for topic, period in retention.items()}
    appended_at = F.col("appended_at")
    # The global lower bound is a plain comparison, so predicate pushdown can skip old files.
    earliest_cutoff = min([as_of - default, *cutoffs.values()])
    topic_cutoff = translate(F.col("topic"), cutoffs, as_of - default)
    return (appended_at >= earliest_cutoff) & (appended_at >= topic_cutoff)


def message_bytes() -> Column:
    return F.coalesce(F.octet_length("message"), F.lit(0))


def expiry_report(messages: DataFrame, retained: Column) -> DataFrame:
    """Summarize retained and expired messages and the new start offset per topic and partition."""
    return messages.groupBy("topic", "partition_no").agg(
        F.count_if(retained).alias("n_kept"),
        F.count_if(~retained).alias("n_expired"),
        F.min(F.when(retained, F.col("offset_no"))).alias("first_offset"),
        F.sum(F.when(retained, 0).otherwise(message_bytes())).alias("expired_bytes"),
    )
