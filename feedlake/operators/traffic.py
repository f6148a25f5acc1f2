"""DNS query volume analysis: spikes, heavy hitters, distinct clients and floods.

The `queries` argument of each function is the output of `queries_with_domain`.
"""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.columns import distinct_sketch, prefix_with_hash
from feedlake.functions.network import canonical_domain, zone
from feedlake.functions.times import (
    HOUR,
    to_micros,
    micros_between,
    slot,
    slot_start,
    utc_day,
)

SESSION_GAP = timedelta(seconds=60)
FLOOD_DOMAIN_THRESHOLD = 10
SESSION_KEY = ("client", "zone")

_MERGE_GROUPS = 256


def queries_with_domain(messages: DataFrame) -> DataFrame:
    """Filter to queries with a non-null `domain`, normalize it and add its `zone`."""
    return (
        messages.filter(~F.col("is_response") & F.col("domain").isNotNull())
        .withColumn("domain", canonical_domain("domain"))
        .withColumn("zone", zone("domain"))
    )


def detect_query_spikes(
    queries: DataFrame,
    history_hours: int = 24,
    num_stddevs: int = 3,
    min_queries: int = 5,
) -> DataFrame:
    """Return hours where a domain's count `n` exceeds its trailing mean + `num_stddevs` * stddev.

    Hours without queries count as 0 but need no gap filling, since they add nothing to the sums.
    The comparison uses integer arithmetic, so a count exactly at the threshold is never flagged.
    Hours whose trailing window would start before the first query are skipped.
    """
    hourly = queries.groupBy("domain", slot("ts", HOUR).alias("hour")).agg(
        F.count("*").alias("n")
    )
    first_hour = hourly.agg(F.min("hour")).scalar()
    window = (
        Window.partitionBy("domain").orderBy("hour").rangeBetween(-history_hours, -1)
    )
    n = F.col("n").cast("decimal(14)")
    total = F.coalesce(F.sum(n).over(window), F.lit(0)).cast("decimal(16)")
    sum_of_squares = F.coalesce(F.sum(n * n).over(window), F.lit(0))
    # To avoid division, `excess` is scaled by `history_hours` and `variance` by its square.
    excess = history_hours * n - F.col("total")
    variance = history_hours * F.col("squares") - F.col("total") * F.col("total")
    return (
        hourly.withColumns({"total": total, "squares": sum_of_squares})
        .filter(
            (F.col("n") >= min_queries) & (F.col("hour") >= first_hour + history_hours)
        )
        .filter((excess > 0) & (excess * excess > num_stddevs**2 * variance))
        .select(
            "domain",
            slot_start(F.col("hour"), HOUR).alias("hour"),
            "n",
            (F.col("total").cast("double") / history_hours).alias("mean"),
            (F.sqrt(variance) / history_hours).alias("stddev"),
        )
    )


def heavy_hitter_domains(
    queries: DataFrame, share: float = 0.002, error: float = 0.0005
) -> DataFrame:
    """Return domains with at least `share` of all queries, counted to within `error` of the total.

    Each task keeps a fixed-size frequent-items sketch, so floods of random names do not increase
    the shuffle size. Sketches are merged in two stages to keep the final task small. No domain
    below `share - 2 * error` is reported.
    """
    capacity = math.ceil(4 / error)
    top_k = math.ceil(1 / (share - 2 * error))
    sketches = queries.groupBy(F.spark_partition_id() % _MERGE_GROUPS).agg(
        F.expr(f"approx_top_k_accumulate(domain, {capacity})").alias("sketch"),
        F.count("*").alias("n"),
    )
    # Use a dummy grouping key, because a global merge fails on empty input.
    merged = sketches.groupBy(F.col("n") > 0).agg(
        F.expr(f"approx_top_k_combine(sketch, {capacity})").alias("sketch"),
        F.sum("n").alias("n_total"),
    )
    return merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (domain, n_queries)",
        "n_total",
    ).filter(F.col("n_queries") >= (share - error) * F.col("n_total"))


def client_sketches(queries: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of the clients per zone and UTC day."""
    return (
        queries.filter(F.col("client").isNotNull())
        .groupBy("zone", utc_day("ts").alias("day"))
        .agg(distinct_sketch("client").alias("sketch"))
    )


def estimate_distinct_clients(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct clients per zone from `client_sketches`, daily and over trailing `days`."""
    window = (
        Window.partitionBy("zone").orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    )
    return sketches.select(
        "zone",
        "day",
        F.hll_sketch_estimate("sketch").alias("clients_day"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window)).alias(
            f"clients_{days}d"
        ),
    )


def aggregate_query_spans(
    queries: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Aggregate queries by client, domain and time `slot`. A slot never spans two sessions."""
    return (
        queries.filter(F.col("client").isNotNull())
        .groupBy(*SESSION_KEY, slot("ts", gap).alias("slot"), "domain")
        .agg(
            F.count("*").alias("n"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def with_sessions(spans: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize spans (`started_at` to `ended_at`) by client and zone, adding `session_start`.

    A span continues a session if it starts at most `gap` after the latest preceding end time. Each
    span aggregates at least one slot, so the window sees few rows regardless of a client's query
    volume. The result is partitioned by client and zone, so a window over its sessions needs no
    further shuffle.
    """
    # Store the hash as a column, since Spark would re-sort for each window over an expression.
    key_hash, *key_cols = prefix_with_hash(*SESSION_KEY)
    window = Window.partitionBy("key_hash", *key_cols).orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_session = micros_between(max_previous_end, "started_at") <= to_micros(gap)
    return (
        spans.repartition(*key_cols)
        .withColumn("key_hash", key_hash)
        .withColumn(
            "opening", F.when(continues_session, None).otherwise(F.col("started_at"))
        )
        .withColumn("session_start", F.max("opening").over(window))
        .drop("key_hash", "opening")
    )
