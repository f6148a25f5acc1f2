"""Streaming detection of DNS floods: sessions where a client queries many domains in one zone."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlake.functions.times import HOUR, shift_timestamp, slot, utc_day
from feedlake.operators import traffic
from feedlake.operators.traffic import SESSION_KEY
from feedlake.runtime.parallel import run_in_parallel
from feedlake.sources.arrivals import Source
from feedlake.storage.tables import (
    EVENT_DAY,
    VERSION,
    KeyedTable,
    VersionedTable,
    partition_by_day,
)
from feedlake.streaming.incremental import epoch_hours_to_dates, get_hours_to_scan
from feedlake.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    cached,
    run_deduplicated_batches,
)

_SESSION_ID_COLUMNS = [*SESSION_KEY, "session_start"]
_FLOOD_SCHEMA = (
    "client string, zone string, started_at timestamp, ended_at timestamp, n_queries bigint, "
    "n_domains bigint"
)
_SUMMARY_SCHEMA = f"{_FLOOD_SCHEMA}, names array<string>, day date, first_hour bigint, last_hour bigint"
_DOMAIN_SCHEMA = "client string, zone string, domain string, asked_in timestamp"


class FloodDetector:
    """Maintains a table of sessions with at least `min_domains` distinct domains.

    A session is reported as soon as it reaches the threshold and is updated as it grows. A late
    query can also extend a session backwards or merge two sessions.

    Raw queries are not stored. Each batch updates a summary of every affected session: its time
    bounds, its counts and, while it is below the threshold, its domains. A flood's distinct domains
    are stored in a separate table, where a batch only looks up the domains it contains.

    An isolated query span is used directly as its session's summary and skips domain counting.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        gap: timedelta = traffic.SESSION_GAP,
        min_domains: int = traffic.FLOOD_DOMAIN_THRESHOLD,
    ):
        flood_key = [*SESSION_KEY, "started_at"]
        partitioning = {EVENT_DAY: F.col("day")}
        self._checkpoint = f"{root}/checkpoint"
        self._summaries = VersionedTable(
            spark, f"{root}/summaries", _SUMMARY_SCHEMA, partitioning
        )
        self._names = VersionedTable(
            spark, f"{root}/names", _DOMAIN_SCHEMA, partition_by_day("asked_in")
        )
        self._floods = KeyedTable(
            spark,
            f"{root}/floods",
            _FLOOD_SCHEMA,
            flood_key,
            partition_by_day("started_at"),
        )
        self._gap = gap
        self._min_domains = min_domains

    def start(
        self, messages: Source, options: StreamOptions = DEFAULT_STREAM_OPTIONS
    ) -> StreamingQuery:
        source = messages.select(
            "seq", "query_id", "client", "is_response", "domain", "ts"
        )
        return run_deduplicated_batches(
            source,
            ["query_id"],
            self._update,
            self._checkpoint,
            self._summaries,
            options,
            cache=False,
        )

    def read(self) -> DataFrame:
        return self._floods.read()

    def _update(self, batch_df: DataFrame, version: int) -> None:
        with (
            cached(batch_df, eager=False),
            cached(
                traffic.aggregate_query_spans(
                    traffic.queries_with_domain(batch_df), self._gap
                ),
                eager=False,
            ) as spans_df,
            cached(self._parts(spans_df, version)) as affected_df,
        ):
            isolated_df = affected_df.filter("is_lone")
            segments_df = affected_df.filter("NOT is_lone")
            with (
                cached(
                    self._names_to_count(spans_df, segments_df, version), eager=False
                ) as domains_df,
                cached(self._sessions(segments_df, domains_df)) as sessions_df,
            ):
                self._store(sessions_df, isolated_df, segments_df, domains_df, version)

    def _parts(self, spans_df: DataFrame, version: int) -> DataFrame:
        """Return the segments of affected sessions: the batch's time slots and stored sessions.

        A slot with a single domain lists it in `names`, and is flagged `is_lone` if it forms an
        entire session below the flood threshold.
        """
        slots_df = spans_df.groupBy(*SESSION_KEY, "slot").agg(
            F.min("first_ts").alias("started_at"),
            F.max("last_ts").alias("ended_at"),
            F.sum("n").alias("n_queries"),
            F.when(F.count("*") == 1, F.array(F.min("domain"))).alias("names"),
        )
        summaries_df = self._summaries_near(spans_df, version)
        segments_df = traffic.with_sessions(
            slots_df.unionByName(summaries_df, True), self._gap
        )
        was_flood = F.coalesce(F.col("n_domains") >= self._min_domains, F.lit(False))
        session_window = Window.partitionBy(*_SESSION_ID_COLUMNS)
        is_only_segment = F.count("*").over(session_window) == 1
        return segments_df.withColumns(
            {
                "was_flood": was_flood,
                "n_floods": F.count_if(was_flood).over(session_window),
                "n_slots": F.count("slot").over(session_window),
                "is_lone": is_only_segment
                & F.col("names").isNotNull()
                & F.lit(self._min_domains > 1),
            }
        ).filter("n_slots > 0")

    def _summaries_near(self, spans_df: DataFrame, version: int) -> DataFrame:
        """Read the stored summaries for the batch's session keys and hours.

        A summary whose time range is contained in a newer one is stale and is excluded.
        """
        time_range = shift_timestamp("first_ts", -self._gap), shift_timestamp(
            "last_ts", self._gap
        )
        hours = get_hours_to_scan(spans_df, *time_range, version)
        stored_df = self._summaries.read(
            F.col(VERSION) < version, epoch_hours_to_dates(hours)
        ).filter(
            f"last_hour >= {min(hours, default=0)} AND first_hour <= {max(hours, default=0)}"
        )
        window = Window.partitionBy(*SESSION_KEY).orderBy("started_at", F.desc(VERSION))
        max_preceding_end = F.max("ended_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            stored_df.join(spans_df.select(*SESSION_KEY).distinct(), list(SESSION_KEY))
            .withColumn("covered", max_preceding_end)
            .filter("covered IS NULL OR covered < ended_at")
            .drop("covered", "day", "first_hour", "last_hour", VERSION)
        )

    def _names_to_count(
        self, spans_df: DataFrame, segments_df: DataFrame, version: int
    ) -> DataFrame:
        """Return each session's distinct domains that its previous flood count does not include.

        When floods merge, all their domains are recounted. Existing ones are flagged `is_stored`.
        """
        multi_domain_df = segments_df.filter("names IS NULL")
        queried_df = spans_df.join(multi_domain_df, [*SESSION_KEY, "slot"]).select(
            *_SESSION_ID_COLUMNS, "domain"
        )
        candidates_df = queried_df.union(
            segments_df.select(*_SESSION_ID_COLUMNS, F.explode("names"))
        ).distinct()
        floods_df = segments_df.filter("was_flood")
        hours = get_hours_to_scan(
            floods_df, F.col("started_at"), F.col("ended_at"), version
        )
        flood_spans = F.collect_list(
            F.struct("started_at", "ended_at", "session_start", "n_floods")
        )
        matching_span_sql = "get(filter(spans, span -> asked_in BETWEEN span.started_at AND span.ended_at), 0)"
        stored_df = (
            self._names.read(F.col(VERSION) < version, epoch_hours_to_dates(hours))
            .join(
                floods_df.groupBy(*SESSION_KEY).agg(flood_spans.alias("spans")),
                list(SESSION_KEY),
            )
            .withColumn("own", F.expr(matching_span_sql))
            .select(*SESSION_KEY, "own.session_start", "domain", "own.n_floods")
        )
        new_domains_df = candidates_df.join(
            stored_df, candidates_df.columns, "left_anti"
        )
        recount_df = stored_df.filter("n_floods > 1").drop("n_floods").distinct()
        return new_domains_df.selectExpr("*", "false AS is_stored").union(
            recount_df.selectExpr("*", "true")
        )

    def _sessions(self, segments_df: DataFrame, domains_df: DataFrame) -> DataFrame:
        increments_df = domains_df.select(
            *_SESSION_ID_COLUMNS, F.lit(1).alias("n_domains")
        )
        previous_count = F.when(
            F.col("was_flood") & (F.col("n_floods") == 1), F.col("n_domains")
        )
        return (
            segments_df.withColumn("n_domains", previous_count)
            .unionByName(increments_df, allowMissingColumns=True)
            .groupBy(*_SESSION_ID_COLUMNS)
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("n_queries").alias("n_queries"),
                F.sum("n_domains").alias("n_domains"),
            )
        )

    def _store(
        self,
        sessions_df: DataFrame,
        isolated_df: DataFrame,
        segments_df: DataFrame,
        domains_df: DataFrame,
        version: int,
    ) -> None:
        is_flood = F.col("n_domains") >= self._min_domains
        columns = self._floods.columns
        floods_df = sessions_df.filter(is_flood)
        superseded_df = segments_df.filter(
            "was_flood AND started_at != session_start"
        ).select(*columns)
        new_domains_df = domains_df.filter("NOT is_stored").join(
            floods_df, _SESSION_ID_COLUMNS, "left_semi"
        )
        new_domains_df = new_domains_df.selectExpr(
            *SESSION_KEY, "domain", "session_start AS asked_in"
        )
        non_flood_df = domains_df.join(floods_df, _SESSION_ID_COLUMNS, "left_anti")
        domain_lists_df = non_flood_df.groupBy(*_SESSION_ID_COLUMNS).agg(
            F.collect_list("domain").alias("names")
        )
        merged_df = sessions_df.join(domain_lists_df, _SESSION_ID_COLUMNS, "left")
        isolated_df = isolated_df.withColumn("n_domains", F.lit(1)).select(
            merged_df.columns
        )
        summaries_df = merged_df.unionByName(isolated_df).select(
            *columns,
            "names",
            F.explode(F.sequence(utc_day("started_at"), utc_day("ended_at"))).alias(
                "day"
            ),
            slot("started_at", HOUR).alias("first_hour"),
            slot("ended_at", HOUR).alias("last_hour"),
        )
        run_in_parallel(
            sessions_df.sparkSession,
            lambda: self._summaries.append(
                summaries_df, version, [*SESSION_KEY, "started_at", "day"]
            ),
            lambda: self._names.append(new_domains_df, version),
            lambda: self._floods.upsert(
                floods_df.select(*columns), version, superseded_df
            ),
        )
