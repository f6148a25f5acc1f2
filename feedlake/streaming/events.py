"""Streaming jobs for repository events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlake.functions.columns import distinct_sketch, prefix_with_hash
from feedlake.functions.times import utc_day
from feedlake.operators import activity
from feedlake.operators.joins import join_null_safe
from feedlake.sources.arrivals import Source
from feedlake.storage.tables import EVENT_DAY, KeyedTable
from feedlake.streaming.incremental import get_periods_to_scan
from feedlake.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    run_deduplicated_batches,
)


class DailyActivity:
    """Maintains exact event and commit counts and estimated users per UTC day and repository."""

    _SCHEMA = (
        "day date, repository string, n_events bigint, n_commits bigint, users binary"
    )
    _KEY = ("day", "repository")

    def __init__(self, spark: SparkSession, root: str):
        self._checkpoint = f"{root}/checkpoint"
        self._summary = KeyedTable(
            spark, f"{root}/summary", self._SCHEMA, self._KEY, {EVENT_DAY: F.col("day")}
        )

    def start(
        self, events: Source, options: StreamOptions = DEFAULT_STREAM_OPTIONS
    ) -> StreamingQuery:
        normalized_events = events.transform(activity.normalize_users)
        source = normalized_events.transform(activity.with_commit_count).select(
            "seq",
            "event_id",
            utc_day("ts").alias("day"),
            "repository",
            "login",
            "n_commits",
        )
        return run_deduplicated_batches(
            source,
            ["event_id"],
            self._update,
            self._checkpoint,
            self._summary.log,
            options,
        )

    def read(self) -> DataFrame:
        summary_df = self._summary.read()
        return summary_df.withColumn("n_users", F.hll_sketch_estimate("users")).drop(
            "users"
        )

    def _update(self, batch_df: DataFrame, version: int) -> None:
        """Merge the batch totals into the summary, upserting only the affected rows."""
        batch_totals_df = batch_df.groupBy(*prefix_with_hash(*self._KEY)).agg(
            F.count("*").alias("n_events"),
            F.sum("n_commits").alias("n_commits"),
            distinct_sketch("login").alias("users"),
        )
        stored_df = self._summary.read(
            get_periods_to_scan(batch_df, F.col("day"), version), before=version
        )
        previous_totals_df = stored_df.select(
            *self._KEY, F.struct("n_events", "n_commits", "users").alias("old")
        )
        updated_df = join_null_safe(
            batch_totals_df, previous_totals_df, self._KEY, "left"
        ).selectExpr(
            *self._KEY,
            "n_events + coalesce(old.n_events, 0) AS n_events",
            "n_commits + coalesce(old.n_commits, 0) AS n_commits",
            "coalesce(hll_union(old.users, users), users) AS users",
        )
        self._summary.upsert(updated_df, version)
