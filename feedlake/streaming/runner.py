"""Run streaming queries with versioned, idempotent writes.

Spark replays a micro-batch if the job stopped before finishing it. Handlers write to versioned
tables under the batch's version, which turns at-least-once delivery into exactly-once writes.
"""

import re
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlake.functions.times import format_interval
from feedlake.operators.dedupe import dedupe_keep_first
from feedlake.operators.joins import broadcast_if_small, join_null_safe
from feedlake.runtime import files
from feedlake.runtime.session import temporary_settings
from feedlake.runtime.workspace import is_local, materialize
from feedlake.sources.arrivals import Arrivals, Source, as_stream
from feedlake.storage.tables import VersionedTable

#: Version increment between micro-batches. The gap leaves room for maintenance writes.
VERSION_STRIDE = 1_000_000
FIRST_VERSION = VERSION_STRIDE

#: Default input size per batch, chosen to fit the memory and disks of a modest cluster.
BATCH_BYTES = 256 * 2**30

#: Callback that takes a micro-batch DataFrame and its version.
Handler = Callable[[DataFrame, int], None]

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
# Keep state on disk rather than in executor memory, with changelog checkpointing.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Streaming job options. By default, a job stops after processing all available input."""

    #: Trigger interval. If set, the job keeps running and starts a micro-batch this often.
    every: timedelta | None = None
    #: Deduplication state TTL. A key is retained for at least this long after it last arrived,
    #: and at most twice as long. By default, keys never expire. Based on processing time, so
    #: late records are still accepted. Fixed for the lifetime of a checkpoint.
    remember: timedelta | None = None
    #: Approximate micro-batch size when processing a backlog of files.
    batch_bytes: int = BATCH_BYTES
    #: Maximum number of topic messages per micro-batch. For a file-backed topic, this is
    #: fixed for the lifetime of a checkpoint.
    batch_messages: int | None = None


DEFAULT_STREAM_OPTIONS = StreamOptions()


@contextmanager
def cached(rows: DataFrame, eager: bool = True) -> Iterator[DataFrame]:
    """Cache `rows` within a `with` block. Partitions lost with an executor are recomputed.

    If `eager`, a separate pass populates the cache so that concurrent jobs do not each compute it.
    That pass is unnecessary if the block's first job runs alone and reads `rows` once.
    """
    rows.persist()
    try:
        if eager:
            rows.select().write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()


def run_batches(
    source: Source,
    handle: Handler,
    checkpoint: str,
    target: VersionedTable,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> StreamingQuery:
    """Start a streaming query that calls `handle` on each micro-batch of `source`.

    `target` is a table that the handler writes to. Raises ValueError if the checkpoint is new but
    a stream has already written to `target`: batch numbering would restart, and the table would
    skip writes for versions it already has.
    """
    stream_df = as_stream(source)
    spark = stream_df.sparkSession
    if not files.exists(spark, f"{checkpoint}/offsets") and target.has_version(
        FIRST_VERSION
    ):
        raise ValueError(
            f"{target.path} was written by a stream other than {checkpoint}"
        )
    # Spark disables adaptive query execution for streams, but the handlers' batch jobs need it.
    handler_settings = {_AQE_ENABLED_KEY: spark.conf.get(_AQE_ENABLED_KEY)}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_settings(batch_df.sparkSession, handler_settings):
            handle(batch_df, FIRST_VERSION + batch_id * VERSION_STRIDE)

    writer = stream_df.writeStream.foreachBatch(process_batch).outputMode("update")
    if options.every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=format_interval(options.every))
    # Spark reports a stream's rates and latencies to its metrics sinks under this name.
    writer = writer.queryName(re.sub(r"\W+", "_", checkpoint).strip("_"))
    with _query_start_lock, temporary_settings(spark, _get_state_store_settings(spark)):
        return writer.option("checkpointLocation", checkpoint).start()


def _get_state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return the state store defaults for settings not already configured in the session."""
    defaults = dict(_STATE_STORE_DEFAULTS)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }


def _find_previously_seen_keys(
    rows: DataFrame, key: Sequence[str], remember: timedelta | None
) -> DataFrame:
    """Return the keys in each micro-batch that also appeared in an earlier batch."""
    # In a stream, current_timestamp() is the micro-batch timestamp and is stable across replays.
    arrivals_df = rows.select(*key, F.current_timestamp().alias("batch_time"))
    group_columns: list[Column | str] = list(key)
    if remember is not None:
        arrivals_df = arrivals_df.withWatermark("batch_time", "0 seconds")
        group_columns.append(
            F.window(
                "batch_time", format_interval(2 * remember), format_interval(remember)
            )
        )
    in_multiple_batches = F.min("batch_time") != F.max("batch_time")
    seen_keys_df = arrivals_df.groupBy(*group_columns).agg(
        in_multiple_batches.alias("is_returning")
    )
    return seen_keys_df.filter("is_returning").select(*key)


def run_deduplicated_batches(
    source: Source,
    key: Sequence[str],
    handle: Handler,
    checkpoint: str,
    target: VersionedTable,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    order: str = "seq",
    exempt: Column | None = None,
    cache: bool = True,
) -> StreamingQuery:
    """Like `run_batches`, but keep only each key's lowest-`order` row from its first batch.

    `dropDuplicates` would keep an arbitrary row, send all rows for a key to one task and, with a
    watermark, drop late rows. Here the state store only tracks previously seen keys, and each
    batch is deduplicated like a static table. Both steps aggregate before the shuffle.

    Files need not be written in `order`. If the backlog spans several batches, each key resolves to
    its first record in the entire backlog, so the output does not depend on the batch size.

    `order` must be unique and non-null. Rows matching `exempt` bypass deduplication.

    Computing a batch writes its keys to the state store. If `cache` is false, `handle` must
    compute the batch exactly once, even on a replay that has nothing left to write.
    """
    non_exempt_df = stream_df = as_stream(source)
    dedupe_key, first_records_df = list(key), _resolve_backlog_duplicates(
        source, checkpoint, key, order, exempt
    )
    if exempt is not None:
        non_exempt_df, dedupe_key = stream_df.filter(~exempt), [*key, "own_group"]
        stream_df = stream_df.withColumn("own_group", F.when(exempt, F.col(order)))
    # Each previously seen key adds a sentinel row whose null `order` sorts before its duplicates.
    seen_keys_df = _find_previously_seen_keys(non_exempt_df, key, options.remember)
    with_sentinels_df = stream_df.unionByName(seen_keys_df, allowMissingColumns=True)

    def dedupe_and_handle(batch_df: DataFrame, version: int) -> None:
        deduped_df = dedupe_keep_first(batch_df, dedupe_key, F.struct(order))
        deduped_df = deduped_df.filter(F.col(order).isNotNull()).drop("own_group")
        if first_records_df is not None:
            deduped_df = _replace_duplicates_with_first(
                deduped_df, first_records_df, key, exempt
            )
        with cached(deduped_df) if cache else nullcontext(deduped_df) as new_df:
            handle(new_df, version)

    return run_batches(
        with_sentinels_df, dedupe_and_handle, checkpoint, target, options
    )


def _resolve_backlog_duplicates(
    source: Source,
    checkpoint: str,
    key: Sequence[str],
    order: str,
    exempt: Column | None,
) -> DataFrame | None:
    """Return each duplicated key in the backlog with its first record in the `winner` column.

    The aggregation uses only the `key` and `order` columns, not full records.
    """
    if (
        not isinstance(source, Arrivals)
        or (backlog_df := source.backlog(checkpoint)) is None
    ):
        return None
    if exempt is not None:
        backlog_df = backlog_df.filter(~exempt)
    key_stats_df = backlog_df.groupBy(*key).agg(
        F.min(order).alias(order), F.count("*").alias("n_copies")
    )
    first_order_df = broadcast_if_small(
        materialize(key_stats_df.filter("n_copies > 1").select(order))
    )
    first_records_df = backlog_df.join(first_order_df, order, "left_semi")
    return materialize(
        first_records_df.select(*key, F.struct(*backlog_df.columns).alias("winner"))
    )


def _replace_duplicates_with_first(
    rows: DataFrame,
    first_records_df: DataFrame,
    key: Sequence[str],
    exempt: Column | None,
) -> DataFrame:
    """Replace each duplicate in `rows` with the first record for its key.

    When that record arrives in a later batch, it is dropped as a duplicate.
    """
    first_record = (
        F.col("winner") if exempt is None else F.when(~exempt, F.col("winner"))
    )
    resolved_record = F.coalesce(first_record, F.struct(*rows.columns)).alias("chosen")
    joined_df = join_null_safe(rows, broadcast_if_small(first_records_df), key, "left")
    return joined_df.select(resolved_record).select("chosen.*")
