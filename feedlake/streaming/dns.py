"""Streaming jobs for DNS messages."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlake.functions.network import response_code
from feedlake.functions.times import shift_timestamp
from feedlake.operators import answers, lookups
from feedlake.runtime.parallel import run_in_parallel
from feedlake.sources.arrivals import Source
from feedlake.storage.tables import (
    VERSION,
    KeyedTable,
    VersionedTable,
    partition_by_day,
)
from feedlake.streaming.incremental import (
    StreamHistory,
    KeyedTimeRanges,
    epoch_hours_to_dates,
)
from feedlake.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    VERSION_STRIDE,
    StreamOptions,
    cached,
    run_deduplicated_batches,
)


def _union_with_history(new_df: DataFrame, history_df: DataFrame) -> DataFrame:
    flagged_df = new_df.withColumn("is_new", F.lit(True))
    return flagged_df.unionByName(history_df.withColumn("is_new", F.lit(False)))


class LookupTracker:
    """Matches each query to its first response and records queries that time out.

    Queries and responses may arrive in any order and with any delay. A query stays pending until
    a message timestamped after its deadline arrives, then times out. Each result is written once,
    unless a late-arriving response within the deadline retracts the timeout or corrects the pair.
    """

    _MESSAGES = (
        "seq bigint, query_id string, client string, message_id bigint, record_type string, "
        "domain string, is_response boolean, flags int, ts timestamp"
    )
    _PAIRS = "query_id string, ts timestamp, response_id string, latency_us bigint, response_code int"
    _QUERIES = "query_id string, client string, domain string, record_type string, ts timestamp"

    def __init__(
        self, spark: SparkSession, root: str, timeout: timedelta = lookups.TIMEOUT
    ):
        partitioning = partition_by_day("ts")
        self._checkpoint = f"{root}/checkpoint"
        self._messages = StreamHistory(spark, f"{root}/messages", self._MESSAGES)
        #: Each version is a full snapshot of the queries still pending after that batch.
        self._waiting = VersionedTable(spark, f"{root}/waiting", self._QUERIES)
        self._pairs = KeyedTable(
            spark, f"{root}/pairs", self._PAIRS, ["query_id"], partitioning
        )
        self._timeouts = KeyedTable(
            spark, f"{root}/timeouts", self._QUERIES, ["query_id"], partitioning
        )
        self._timeout = timeout

    def start(
        self, messages: Source, options: StreamOptions = DEFAULT_STREAM_OPTIONS
    ) -> StreamingQuery:
        source = messages.transform(lookups.lookup_messages)
        return run_deduplicated_batches(
            source,
            ["query_id"],
            self._update,
            self._checkpoint,
            self._messages.table,
            options,
            cache=False,
        )

    def close(self) -> None:
        """Time out all pending queries. Call this after the stream has ended."""
        version = self._waiting.next_version()
        pending_df = self._waiting.read(under=[version - 1]).drop(VERSION)
        self._timeouts.upsert(pending_df, version)

    def pairs(self) -> DataFrame:
        return self._pairs.read(columns=["response_id", "latency_us", "response_code"])

    def timeouts(self) -> DataFrame:
        timeouts_df = self._timeouts.read().withColumnRenamed("ts", "asked_at")
        return timeouts_df.withColumn(
            "expired_at", shift_timestamp("asked_at", self._timeout)
        )

    def _update(self, batch_df: DataFrame, version: int) -> None:
        with cached(batch_df, eager=False):
            # This action populates the cache. A subquery would rerun for each table that needs it.
            [max_ts_micros] = batch_df.agg(F.unix_micros(F.max("ts"))).first()
            max_event_time = F.timestamp_micros(F.lit(max_ts_micros).cast("bigint"))
            run_in_parallel(
                batch_df.sparkSession,
                lambda: self._messages.append(batch_df, version),
                lambda: self._match(batch_df, max_event_time, version),
            )

    def _match(self, batch_df: DataFrame, max_event_time: Column, version: int) -> None:
        """Compute and store the result of each query that is new or has a new first response."""
        time_ranges = KeyedTimeRanges(
            batch_df, version, lookups.LOOKUP_KEY, self._timeout, self._timeout
        )
        messages_df = _union_with_history(batch_df, time_ranges.recall(self._messages))
        results_df = lookups.with_first_response(messages_df, self._timeout)
        changed_df = results_df.filter("is_new OR response.is_new").select(
            *self._waiting.schema.names,
            "is_new",
            F.col("response.query_id").alias("response_id"),
            "latency_us",
            response_code(F.col("response.flags")).alias("response_code"),
        )
        timeouts_df = self._timeouts.read(
            epoch_hours_to_dates(time_ranges.hours), before=version, columns=[]
        )
        with cached(changed_df, eager=False):
            self._store_pairs(changed_df, version)
            self._store_unanswered(changed_df, timeouts_df, max_event_time, version)

    def _store_pairs(self, changed_df: DataFrame, version: int) -> None:
        pairs_df = changed_df.filter("latency_us IS NOT NULL").select(
            *self._pairs.columns
        )
        self._pairs.upsert(pairs_df, version)

    def _store_unanswered(
        self,
        changed_df: DataFrame,
        timeouts_df: DataFrame,
        max_event_time: Column,
        version: int,
    ) -> None:
        columns = self._waiting.schema.names
        previous_version = version - VERSION_STRIDE
        late_matches_df = changed_df.filter(
            "latency_us IS NOT NULL AND NOT is_new"
        ).select(*columns)
        retracted_df = late_matches_df.join(timeouts_df, "query_id", "left_semi")
        was_closed = self._timeouts.log.has_version(previous_version + 1)
        pending_df = self._waiting.read(
            under=[] if was_closed else [previous_version]
        ).drop(VERSION)
        unanswered_df = (
            changed_df.filter("latency_us IS NULL")
            .select(*columns)
            .unionByName(pending_df.join(late_matches_df, "query_id", "left_anti"))
        )
        is_expired = F.coalesce(
            shift_timestamp("ts", self._timeout) < max_event_time, F.lit(False)
        )
        run_in_parallel(
            changed_df.sparkSession,
            lambda: self._timeouts.upsert(
                unanswered_df.filter(is_expired), version, retracted_df
            ),
            lambda: self._waiting.append(unanswered_df.filter(~is_expired), version),
        )


class RecordHistory:
    """Tracks each name's DNS records, with first-seen and last-seen times and response counts.

    Each batch appends a summary of its responses without reading existing data. Summaries are
    merged on read. Their files are sorted by name so that lookups can skip most of the data.
    """

    _SCHEMA = (
        "name string, type string, data string, first_seen timestamp, last_seen timestamp, "
        "n_responses bigint, min_ttl bigint, max_ttl bigint"
    )

    def __init__(self, spark: SparkSession, root: str):
        self._checkpoint = f"{root}/checkpoint"
        self._table = VersionedTable(
            spark, f"{root}/history", self._SCHEMA, sort_by=["name"]
        )

    def start(
        self, messages: Source, options: StreamOptions = DEFAULT_STREAM_OPTIONS
    ) -> StreamingQuery:
        def append_summary(batch_df: DataFrame, version: int) -> None:
            self._table.append(
                answers.merge_record_observations(
                    answers.extract_record_observations(batch_df)
                ),
                version,
            )

        source = messages.select("seq", "query_id", "is_response", "answers", "ts")
        return run_deduplicated_batches(
            source, ["query_id"], append_summary, self._checkpoint, self._table, options
        )

    def read(self) -> DataFrame:
        return answers.merge_record_observations(self._table.read())
