"""Streaming jobs for news articles."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlake.feeds import NEWS
from feedlake.functions.times import to_utc_date, format_interval
from feedlake.operators.ranking import top_per_group
from feedlake.operators.search import build_postings, search_index, term_occurrences
from feedlake.operators.terms import tokenize_without_stop_words
from feedlake.runtime.parallel import run_in_parallel
from feedlake.sources.arrivals import Source
from feedlake.storage.tables import (
    EVENT_DAY,
    KeyedTable,
    VersionedTable,
    partition_by_day,
)
from feedlake.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    cached,
    run_deduplicated_batches,
)


class SearchIndex:
    """An incremental inverted index that makes new articles searchable immediately.

    Postings are sorted by term, so a search skips most postings for other terms.
    """

    _TEXT = "article_id string, ts timestamp, field string"

    def __init__(
        self, spark: SparkSession, root: str, fields: Sequence[str] = NEWS.text_fields
    ):
        partitions = partition_by_day("ts")
        self._checkpoint = f"{root}/checkpoint"
        self._entries = VersionedTable(
            spark,
            f"{root}/entries",
            f"{self._TEXT}, term string, n bigint",
            partitions,
            sort_by=["term"],
        )
        self._texts = VersionedTable(
            spark, f"{root}/texts", f"{self._TEXT}, length bigint", partitions
        )
        self._fields = fields

    def start(
        self,
        source: Source,
        lexicon_df: DataFrame,
        since: datetime,
        options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    ) -> StreamingQuery:
        """Index the first occurrence of each article if its timestamp is at or after `since`."""

        def index_batch(batch_df: DataFrame, version: int) -> None:
            recent_df = batch_df.filter(F.col("ts") >= since).drop("seq")
            self._append(
                build_postings(term_occurrences(recent_df, self._fields, lexicon_df)),
                version,
            )

        projected_source = source.select("seq", "article_id", "ts", *self._fields)
        return run_deduplicated_batches(
            projected_source,
            ["article_id"],
            index_batch,
            self._checkpoint,
            self._entries,
            options,
        )

    def search(self, terms: Sequence[str], since: datetime, k: int) -> DataFrame:
        """Return the top `k` matching articles with a timestamp at or after `since`."""
        postings_df = _read_since(self._entries, since)
        field_lengths_df = _read_since(self._texts, since)
        return search_index(postings_df, field_lengths_df, "article_id", terms, k)

    def term_statistics(self, since: datetime) -> DataFrame:
        return (
            _read_since(self._entries, since)
            .groupBy("field", "term")
            .agg(
                F.count("*").alias("n_documents"),
                F.sum("n").alias("n_occurrences"),
                F.max("ts").alias("newest_ts"),
            )
        )

    def _append(self, postings_df: DataFrame, version: int) -> None:
        with cached(postings_df):
            field_lengths_df = postings_df.groupBy("article_id", "ts", "field").agg(
                F.sum("n").alias("length")
            )
            run_in_parallel(
                postings_df.sparkSession,
                lambda: self._entries.append(postings_df, version),
                lambda: self._texts.append(field_lengths_df, version),
            )


def _read_since(table: VersionedTable, since: datetime) -> DataFrame:
    return table.read(F.col(EVENT_DAY) >= to_utc_date(since)).filter(
        F.col("ts") >= since
    )


class TrendingTerms:
    """Maintains the top `k` headline terms by article count for each sliding window."""

    _COUNTS = "window_start timestamp, term string, n_articles bigint"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        k: int = 10,
        length: timedelta = timedelta(hours=24),
        slide: timedelta = timedelta(hours=6),
    ):
        partitions = partition_by_day("window_start")
        self._checkpoint = f"{root}/checkpoint"
        self._counts = VersionedTable(spark, f"{root}/counts", self._COUNTS, partitions)
        self._ranking = KeyedTable(
            spark,
            f"{root}/ranking",
            f"{self._COUNTS}, rank int",
            ["window_start", "rank"],
            partitions,
        )
        self._k = k
        self._window = F.window("ts", format_interval(length), format_interval(slide))

    def start(
        self,
        source: Source,
        lexicon_df: DataFrame,
        options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, version: int) -> None:
            self._counts.append(self._count(batch_df, lexicon_df), version)
            self._rank_again(version)

        projected_source = source.select("seq", "article_id", "ts", "title")
        return run_deduplicated_batches(
            projected_source,
            ["article_id"],
            process_batch,
            self._checkpoint,
            self._counts,
            options,
        )

    def read(self) -> DataFrame:
        return self._ranking.read().select("window_start", "rank", "term", "n_articles")

    def _count(self, articles_df: DataFrame, lexicon_df: DataFrame) -> DataFrame:
        return (
            tokenize_without_stop_words(articles_df, "title", lexicon_df)
            .select("article_id", "ts", "term")
            .distinct()
            .select(self._window["start"].alias("window_start"), "term")
            .groupBy("window_start", "term")
            .agg(F.count("*").alias("n_articles"))
        )

    def _rank_again(self, version: int) -> None:
        """Recompute rankings for the updated days. Counts only grow, so no rank needs deleting."""
        totals_df = (
            self._counts.read(under=self._counts.days_written(version))
            .groupBy("window_start", "term")
            .agg(F.sum("n_articles").alias("n_articles"))
        )
        top_terms_df = top_per_group(
            totals_df, ["window_start"], [F.desc("n_articles"), "term"], self._k
        )
        self._ranking.upsert(top_terms_df, version)
