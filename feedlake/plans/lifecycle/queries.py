"""Write, merge, retention, compaction and audit jobs for the stored tables."""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.feeds import (
    ARXIV,
    DATE_PARTS,
    DNS,
    FEED_TOPIC_RETENTION,
    FEEDS,
    GITHUB,
    HOT_RETENTION,
    METRIC_RETENTION,
    METRIC_RETENTION_BYTES,
    NEWS,
    OTHER_TOPIC_RETENTION,
    Feed,
)
from feedlake.functions.times import (
    HOUR,
    to_utc_date,
    date_parts,
    truncated,
    utc,
    utc_day,
)
from feedlake.operators import audits
from feedlake.operators.dedupe import dedupe_with_counts, dedupe_keep_last
from feedlake.operators.joins import union_all
from feedlake.plans.inputs import AS_OF, LOG_TABLES, split_into_batches, read_log
from feedlake.runtime.parallel import parallel_map, run_in_parallel
from feedlake.runtime.sizes import repartition_if_small
from feedlake.runtime.workspace import unique_folder_path
from feedlake.sources.tables import read_table, table_path
from feedlake.storage import layout
from feedlake.storage.backups import Backup
from feedlake.storage.cold import ColdTable, cold_partitions
from feedlake.storage.hot import HotTable
from feedlake.storage.tables import (
    VERSION,
    KeyedTable,
    ParquetTable,
    VersionedTable,
    to_struct_type,
)
from feedlake.storage.tiers import Tiers

#: Per-feed column used to verify that a row's content was restored.
_DETAIL_COLUMNS = {ARXIV: "title", GITHUB: "payload", NEWS: "title", DNS: "domain"}


def _tiers_for(log: DataFrame, feed: Feed, root: str, **options: timedelta) -> Tiers:
    return Tiers.under(
        log.sparkSession, root, feed, schema=log.schema, time_column="ts", **options
    )


def _append_missing_rows(table: HotTable | ColdTable, df: DataFrame) -> None:
    """Append the write log rows that are not already in the table."""
    target = table.files if isinstance(table, HotTable) else table
    missing = target.missing_from(df.select(*target.schema.names), ["seq"])
    table.append(missing, target.next_version(), ["seq"])


def _restore_tiers(log: DataFrame, feed: Feed, root: str) -> Tiers:
    """Build or incrementally update the hot and cold tables from a write log."""
    tiers = _tiers_for(log, feed, root)
    run_in_parallel(
        log.sparkSession,
        lambda: _append_missing_rows(tiers.hot, log.filter(audits.in_tier("hot"))),
        lambda: _append_missing_rows(tiers.cold, log.filter(audits.in_tier("cold"))),
    )
    return tiers


def _require_unchanged(table: VersionedTable, batch: DataFrame, version: int) -> None:
    """Raise if an already committed batch has new rows, since versions are immutable."""
    if table.has_version(version) and not table.missing_from(batch, ["seq"]).isEmpty():
        raise ValueError(
            f"load {version} has new rows, but {table.path} has that version already"
        )


def _append_batch(table: VersionedTable, batch: DataFrame, version: int) -> None:
    _require_unchanged(table, batch, version)
    table.append(batch, version)


def _feed_and_key(feed: Feed) -> list[Column]:
    return [
        F.lit(feed.name).alias("feed"),
        F.concat_ws("/", *feed.key).alias("record_key"),
    ]


def _version() -> Column:
    return F.col(VERSION).cast("int")


def dedupe_records(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Write a deduplicated table for each feed and report the number of copies per record.

    Overlapping polls and retried writes produce duplicates. The first row to arrive is kept as is,
    even if later ones differ. An article listed in two categories counts as two records.
    """
    root = root or unique_folder_path(spark, "deduplicated")

    def dedupe_feed(feed: Feed) -> DataFrame:
        deduped = dedupe_with_counts(read_log(spark, data_dir, feed), feed.key)
        table = ParquetTable(spark, table_path(root, LOG_TABLES[feed]), deduped.schema)
        table.create(deduped)
        kept_seq = F.col("seq").alias("kept_seq")
        return table.read().select(*_feed_and_key(feed), kept_seq, "ts", "n_copies")

    return union_all(parallel_map(spark, dedupe_feed, FEEDS.values()))


def resend_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delays between a record's first arrival and its duplicates, per feed.

    Streaming deduplication must keep ids in state for longer than these delays, so use this report
    to tune `StreamOptions.remember`.
    """

    def compute_delays(feed: Feed) -> DataFrame:
        counts = audits.resend_delays(read_log(spark, data_dir, feed), feed.key)
        return counts.select(F.lit(feed.name).alias("feed"), "*")

    return union_all(map(compute_delays, FEEDS.values()))


def cold_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    boundaries: Sequence[datetime] = (utc(2024, 1, 21), utc(2024, 1, 26)),
    root: str | None = None,
) -> DataFrame:
    """Load batches of articles into the cold table with an insert-only merge.

    The write log is split into batches at `boundaries`. Late articles go to their own date
    partition and no existing file is rewritten. Returns the stored records with their batch number.
    """
    log = read_log(spark, data_dir, NEWS)
    schema = to_struct_type(log.schema, "load_no int")
    cold = ColdTable(
        spark, root or unique_folder_path(spark, NEWS.cold_table), NEWS, schema, "ts"
    )
    for batch_no, batch in split_into_batches(log, boundaries):
        cold.insert_missing(
            batch.withColumn("load_no", F.lit(batch_no)), cold.next_version()
        )
    day = utc_day("ts").alias("day")
    return cold.read().select(*NEWS.key, "load_no", "seq", "title", "ts", day)


def cold_table_maintenance(
    spark: SparkSession,
    data_dir: str,
    *,
    boundaries: Sequence[datetime] = (
        utc(2024, 1, 15),
        utc(2024, 1, 22),
        utc(2024, 1, 29),
    ),
    cluster_by: Sequence[str] = ("repository", "login"),
    zorder_by: tuple[str, str] | None = None,
    root: str | None = None,
) -> DataFrame:
    """Append versioned event batches to a cold table, compacting closed days between appends.

    Compaction runs at each of the `boundaries` except the first. Returns all rows visible to a
    regular read, with their version and source file.
    """
    log = read_log(spark, data_dir, GITHUB)
    path = root or unique_folder_path(spark, GITHUB.cold_table)
    cold = ColdTable(spark, path, GITHUB, log.schema, "ts")
    for (version, batch), boundary in zip_longest(
        split_into_batches(log, boundaries), boundaries
    ):
        _append_batch(cold, batch, version)
        if boundary and version > 1:
            cold.compact(to_utc_date(boundary), boundary, cluster_by, zorder_by)
    is_compacted = cold.is_compacted(F.col("file")).alias("compacted")
    return cold.read(file=F.col("_metadata.file_path")).select(
        "seq", _version(), "event_type", "repository", "ts", is_compacted, "file"
    )


def snapshot_restore(
    spark: SparkSession,
    data_dir: str,
    *,
    feeds: Sequence[Feed] = tuple(FEEDS.values()),
    taken_at: Sequence[datetime] = (utc(2024, 1, 28), AS_OF),
    backup: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Snapshot the hot tables at each `taken_at` time and restore every snapshot to verify it.

    The hot tables are built from the write log as of each time. Snapshots are incremental and copy
    only rows missing from `backup`. Returns the restored rows with the snapshot that copied each.
    """
    root, restore_root = root or unique_folder_path(
        spark, "snapshots"
    ), unique_folder_path(spark, "restored")

    def back_up_and_restore(feed: Feed) -> Iterator[DataFrame]:
        log = read_log(spark, data_dir, feed).filter(audits.in_tier("hot"))
        hot = _tiers_for(log, feed, root).hot
        snapshots = Backup.of(hot, f"{backup or root}/backup/{feed.name}")
        for snapshot_no, snapshot_time in enumerate(taken_at, start=1):
            is_committed = F.col("stored_at") < snapshot_time
            _append_missing_rows(hot, log.filter(is_committed))
            rows = hot.read(snapshot_time).filter(is_committed).drop(VERSION)
            snapshots.take(snapshot_no, rows, hot.cutoff(snapshot_time), ["seq"])
            table = snapshots.restore(
                snapshot_no, f"{restore_root}/{feed.hot_table}_{snapshot_no}"
            )
            yield table.read().select(
                F.lit(snapshot_no).alias("snapshot_no"),
                F.lit(feed.name).alias("feed"),
                "seq",
                F.col("copied_by").cast("int"),
                "ts",
                F.col(_DETAIL_COLUMNS[feed]).alias("detail"),
            )

    return union_all(
        parallel_map(spark, lambda feed: union_all(back_up_and_restore(feed)), feeds)
    )


def arxiv_revision_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    revised_from: datetime = utc(2024, 1, 21),
    root: str | None = None,
) -> DataFrame:
    """Upsert papers stored at or after `revised_from` into a table of the earlier papers.

    Returns each paper's latest version, with `action` set to inserted, updated or unchanged.
    """
    log = read_log(spark, data_dir, ARXIV)
    content_columns = ["title", "abstract", "authors", "category"]
    columns = ["id", "seq", *content_columns, "ts"]
    path = root or unique_folder_path(spark, "current-papers")
    table = KeyedTable(spark, path, log.select(*columns).schema, ARXIV.key)
    initial, revisions = (
        batch.select(*columns) for _, batch in split_into_batches(log, [revised_from])
    )
    for batch in (initial, revisions):
        table.upsert_newer(batch, table.log.next_version())
    previous = dedupe_keep_last(initial, ARXIV.key).select(
        "id", F.struct(*content_columns).alias("was")
    )
    action = (
        F.when(F.col("was").isNull(), "inserted")
        .when(F.col("was") == F.struct(*content_columns), "unchanged")
        .otherwise("updated")
    )
    return (
        table.read()
        .join(previous, "id", "left")
        .select(*columns, action.alias("action"))
    )


def apply_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF + 6 * HOUR,
    retention: timedelta = HOT_RETENTION,
    root: str | None = None,
) -> DataFrame:
    """Apply hot table retention and report daily before/after row counts and dropped partitions.

    A day partition is dropped once all its rows have expired. Expired rows in the cutoff day's
    partition stay on disk and are filtered out on read, so no files are rewritten.
    """
    root = root or unique_folder_path(spark, "retention")

    def expire_feed(feed: Feed) -> DataFrame:
        rows = read_log(spark, data_dir, feed).filter(audits.in_tier("hot"))
        hot = _tiers_for(rows, feed, root, retention=retention).hot
        _append_missing_rows(hot, rows)
        hot.drop_expired(as_of)
        before = rows.selectExpr("ts", "false AS is_after")
        after = hot.read(as_of).selectExpr("ts", "true AS is_after")
        day = utc_day("ts")
        return before.unionByName(after).withColumns(
            {"feed": F.lit(feed.name), "day": day, "dropped": ~day.isin(hot.days())}
        )

    return (
        union_all(parallel_map(spark, expire_feed, FEEDS.values()))
        .groupBy("feed", "day")
        .agg(
            F.count_if(~F.col("is_after")).alias("n_before"),
            F.count_if("is_after").alias("n_visible"),
            F.bool_and("dropped").alias("dropped"),
        )
    )


def topic_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    root: str | None = None,
) -> DataFrame:
    """Write the messages within topic retention and report each partition's new start offset.

    Retention is seven days for feed topics and three for all others. Offsets are preserved, so
    consumers can resume from their current position.
    """
    messages = read_table(spark, data_dir, "topic_messages")
    retention_by_topic = {feed.topic: FEED_TOPIC_RETENTION for feed in FEEDS.values()}
    is_retained = audits.is_retained(as_of, retention_by_topic, OTHER_TOPIC_RETENTION)
    table = ParquetTable(
        spark, root or unique_folder_path(spark, "retained-messages"), messages.schema
    )
    table.create(messages.filter(is_retained))
    return audits.expiry_report(messages, is_retained)


def metric_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF + METRIC_RETENTION - 3 * HOUR,
    retention: timedelta = METRIC_RETENTION,
    max_bytes: int = METRIC_RETENTION_BYTES,
    root: str | None = None,
) -> DataFrame:
    """Write the metric samples within the age and size limits and report counts per block.

    If the samples in the retention period exceed `max_bytes`, including labels, the oldest two-hour
    blocks are also dropped. The default `as_of` is chosen to trigger expiry in the sample data.
    """
    samples = read_table(spark, data_dir, "metric_samples")
    is_retained = F.col("ts") >= audits.sample_cutoff(
        samples, as_of - retention, max_bytes
    )
    table = ParquetTable(
        spark, root or unique_folder_path(spark, "retained-samples"), samples.schema
    )
    table.create(samples.filter(is_retained))
    return samples.groupBy(
        truncated("ts", audits.SAMPLE_BLOCK).alias("block_start")
    ).agg(
        F.count_if(is_retained).alias("n_kept"),
        F.count_if(~is_retained).alias("n_expired"),
        F.sum(F.when(is_retained, audits.sample_bytes()).otherwise(0)).alias(
            "kept_bytes"
        ),
    )


def rollover_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int | None = None,
    root: str | None = None,
) -> DataFrame:
    """Write events to segments that roll over daily or at `limit` bytes, and summarize each one.

    `limit` defaults to 1% of the total payload size.
    """
    log = read_log(spark, data_dir, GITHUB)
    payload_bytes = F.coalesce(F.octet_length("payload"), F.lit(0))
    if limit is None:
        total_bytes = log.agg(F.sum(payload_bytes)).first()[0] or 1
        limit = (total_bytes + 99) // 100
    segmented = layout.assign_segments(log, payload_bytes, limit)
    return (
        layout.write_segments(segmented, root or unique_folder_path(spark, "segments"))
        .read()
        .groupBy("day", "segment")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("n_bytes").alias("n_bytes"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )


def compact_and_cluster(
    spark: SparkSession,
    data_dir: str,
    *,
    feed: Feed = DNS,
    cluster_by: Sequence[str] = DNS.cluster_by,
    rows_per_file: int = layout.ROWS_PER_FILE,
    root: str | None = None,
) -> DataFrame:
    """Compact a feed into sorted files per cold partition and return each row's file and position.

    Frequent appends produce many small, unsorted files. After compaction, a partition's files cover
    non-overlapping ranges of `cluster_by`, so filters on those columns can skip most files.
    """
    log = read_log(spark, data_dir, feed)
    path = root or unique_folder_path(spark, "compacted")
    table = layout.compact(
        log, path, cold_partitions(feed, "ts"), cluster_by, rows_per_file
    )
    compacted = table.read(
        file=F.col("_metadata.file_path"), position=F.col("_metadata.row_index")
    )
    day = utc_day("ts").alias("day")
    return compacted.select("seq", day, *map(F.expr, cluster_by), "file", "position")


def zorder_rewrite(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: tuple[str, str] = ("repository", "ts"),
    n_files: int = 64,
    root: str | None = None,
) -> DataFrame:
    """Rewrite the events in Z-order by two columns and return each row's output file.

    A linear sort enables data skipping on only one column. Z-ordering interleaves the two, so each
    file covers a narrow range of both and a filter on either can skip files.
    """
    log = read_log(spark, data_dir, GITHUB)
    path = root or unique_folder_path(spark, "zordered")
    table = layout.zorder(log, path, columns, n_files)
    return table.read(file=F.col("_metadata.file_name")).select("seq", *columns, "file")


def _build_versioned_table(
    log: DataFrame, boundaries: Sequence[datetime], root: str | None
) -> VersionedTable:
    spark = log.sparkSession
    table = VersionedTable(
        spark, root or unique_folder_path(spark, "versions"), log.schema
    )
    for version, batch in split_into_batches(log, boundaries):
        _append_batch(table, batch, version)
    return table


def changes_between(
    spark: SparkSession,
    data_dir: str,
    *,
    after: int = 1,
    through: int = 3,
    boundaries: Sequence[datetime] = (
        utc(2024, 1, 8),
        utc(2024, 1, 15),
        utc(2024, 1, 22),
    ),
    root: str | None = None,
) -> DataFrame:
    """Load the events into a versioned table and return the rows added between two versions.

    An incremental reader at version `after` can catch up to `through` without scanning other files.
    The write log is split into versions at `boundaries`.
    """
    table = _build_versioned_table(read_log(spark, data_dir, GITHUB), boundaries, root)
    changes = table.changes(after, through)
    return changes.select(
        "seq", _version(), "change_type", "event_id", "repository", "ts"
    )


def table_as_of(
    spark: SparkSession,
    data_dir: str,
    *,
    version: int = 2,
    boundaries: Sequence[datetime] = (utc(2024, 1, 11), utc(2024, 1, 21)),
    root: str | None = None,
) -> DataFrame:
    """Load the articles into a versioned table and read it as of `version` (time travel).

    Rows that arrived later are excluded even if their event time is earlier, which keeps reports
    reproducible. The write log is split into versions at `boundaries`.
    """
    table = _build_versioned_table(read_log(spark, data_dir, NEWS), boundaries, root)
    return table.as_of(version).select("seq", _version(), *NEWS.key, "title", "ts")


def archive_aged_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    root: str | None = None,
) -> DataFrame:
    """Archive events that are about to expire from the hot tier and are missing from the cold tier.

    Both tiers are built from the write log. Returns the rows added to the cold table: the first
    hot-tier row of each such event.
    """
    log = read_log(spark, data_dir, GITHUB)
    tiers = _restore_tiers(log, GITHUB, root or unique_folder_path(spark, "archive"))
    archived = tiers.archive(as_of, order="seq")
    return archived.select(
        "event_id", "seq", "event_type", "repository", "login", "payload", "ts"
    )


def tiered_read(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = utc(2024, 1, 15),
    end: datetime = utc(2024, 1, 28),
    as_of: datetime = AS_OF,
    root: str | None = None,
) -> DataFrame:
    """Read deduplicated articles in the range [`start`, `end`) across the hot and cold tiers.

    Both tiers are built from the write log. The hot tier serves the last ten days and the cold tier
    serves older data. Each scans only the day partitions it serves.
    """
    log = read_log(spark, data_dir, NEWS)
    date_partitioned_feed = replace(NEWS, cold_partitions=DATE_PARTS)
    tiers = _restore_tiers(
        log, date_partitioned_feed, root or unique_folder_path(spark, "tiers")
    )
    articles = tiers.read(
        start, end, as_of, order="seq", columns=["seq", "title", "source", "ts"]
    )
    return articles.select(*NEWS.key, "served_by", "seq", "title", "source", "ts")


def tier_reconciliation(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Find recent records missing from one tier so that the failed writes can be retried.

    Only the ten days that both tiers should hold are compared, and any copy of a record counts as
    a match. Returns each record's `missing_from` tier and the `seq` and `ts` of its first copy.
    """

    def find_missing_records(feed: Feed) -> DataFrame:
        log = read_log(spark, data_dir, feed)
        records = audits.find_single_tier_records(log, feed.key, as_of - HOT_RETENTION)
        return records.select(*_feed_and_key(feed), "missing_from", "seq", "ts")

    return union_all(map(find_missing_records, FEEDS.values()))


def tier_repair(
    spark: SparkSession,
    data_dir: str,
    *,
    feed: Feed = DNS,
    as_of: datetime = AS_OF,
    root: str | None = None,
) -> DataFrame:
    """Backfill a feed's recent records that are missing from one tier by copying from the other.

    Both tiers are built from the write log. Returns the copied records, which are the ones
    reported by `tier_reconciliation`.
    """
    log = read_log(spark, data_dir, feed)
    repaired = _restore_tiers(
        log, feed, root or unique_folder_path(spark, "tiers")
    ).repair(as_of, "seq")
    return repaired.select(*_feed_and_key(feed), "written_to", "seq", "ts")


def hot_document_count(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Report the size and freshness of each hot table.

    A document count above the record count indicates duplicates; a stale `newest_ts` indicates a
    stalled feed.
    """

    def count_documents(feed: Feed) -> DataFrame:
        rows = audits.filter_hot_rows(read_log(spark, data_dir, feed), as_of)
        table_name = F.lit(feed.hot_table).alias("hot_table")
        return audits.document_count(rows, feed.key).select(table_name, "*")

    return union_all(map(count_documents, FEEDS.values()))


def ingest_run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily throughput, event-to-commit latency and failed cold writes for each feed.

    Rows are grouped by commit date, and latency percentiles are exact.
    """

    def read_writes(feed: Feed) -> DataFrame:
        feed_name = F.lit(feed.name).alias("feed")
        return read_log(spark, data_dir, feed).select(
            feed_name, "ts", "stored_at", "tier"
        )

    return audits.ingestion_stats(union_all(map(read_writes, FEEDS.values())))
