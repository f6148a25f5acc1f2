"""Helpers that the built-in jobs use to read stored feeds."""

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.feeds import ARXIV, DNS, GITHUB, NEWS, Feed
from feedlake.functions.times import utc
from feedlake.operators import enrichment
from feedlake.operators.dedupe import dedupe_keep_first, dedupe_keep_first_where
from feedlake.sources.arrivals import Arrivals
from feedlake.sources.tables import read_table, table_file_source
from feedlake.streaming.runner import StreamOptions

#: Default reference time for all jobs. Fixed for reproducibility; pass `as_of` to override it.
AS_OF = utc(2024, 1, 31)

#: Each feed's write log: all stored records, including duplicates. See `operators.audits`.
LOG_TABLES = {
    ARXIV: "arxiv_papers",
    GITHUB: "github_events",
    NEWS: "news_articles",
    DNS: "dns_messages",
}


def read_log(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return read_table(spark, data_dir, LOG_TABLES[feed])


def log_file_source(
    spark: SparkSession, data_dir: str, feed: Feed, options: StreamOptions
) -> Arrivals:
    return table_file_source(spark, data_dir, LOG_TABLES[feed], options.batch_bytes)


def read_records(
    spark: SparkSession,
    data_dir: str,
    feed: Feed,
    *columns: str,
    where: Column | None = None
) -> DataFrame:
    """Return the id and `columns` of the first row per record id, if that row satisfies `where`.

    Articles are deduplicated by id alone, not by id and category.
    """
    key_cols = feed.key[:1]
    log = read_log(spark, data_dir, feed).select(*key_cols, "seq", *columns)
    deduped_df = (
        dedupe_keep_first(log, key_cols)
        if where is None
        else dedupe_keep_first_where(log, key_cols, where)
    )
    return deduped_df.drop("seq")


def split_into_batches(
    log: DataFrame, boundaries: Sequence[datetime]
) -> Iterator[tuple[int, DataFrame]]:
    """Split a write log into numbered batches at the given commit times."""
    stored_at, remaining_df = F.col("stored_at"), log
    for batch_number, boundary in enumerate(boundaries, start=1):
        yield batch_number, remaining_df.filter(stored_at < boundary)
        remaining_df = log.filter(stored_at >= boundary)
    yield len(boundaries) + 1, remaining_df


def standard_transforms(
    spark: SparkSession, data_dir: str
) -> dict[str, list[enrichment.Transform]]:
    """Return each feed's built-in enrichment transforms, using the lookup tables in `data_dir`."""
    repos, lexicon, ratings, ip_ranges = (
        read_table(spark, data_dir, name)
        for name in ("repos", "lexicon", "domain_ratings", "ip_ranges")
    )
    return {
        ARXIV.name: enrichment.paper_transforms(),
        GITHUB.name: enrichment.event_transforms(repos, user_column="user"),
        NEWS.name: enrichment.article_transforms(lexicon, NEWS.key),
        DNS.name: enrichment.dns_transforms(ratings, ip_ranges),
    }
