"""Track consumption metrics for topic consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlake.operators.audits import message_bytes
from feedlake.sources.topics import Consumer, ReadableTopic
from feedlake.storage.tables import VERSION, VersionedTable
from feedlake.streaming.runner import DEFAULT_STREAM_OPTIONS, StreamOptions, run_batches

_SCHEMA = (
    "topic string, partition_no int, n_messages bigint, first_offset bigint, last_offset bigint, "
    "n_bytes bigint"
)


def _aggregate_by_partition(offset_ranges_df: DataFrame) -> DataFrame:
    return offset_ranges_df.groupBy("topic", "partition_no").agg(
        F.sum("n_messages").alias("n_messages"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.sum("n_bytes").alias("n_bytes"),
    )


class ConsumptionLog:
    """Tracks one consumer's message count, offset range and bytes read per topic and partition."""

    def __init__(self, spark: SparkSession, path: str):
        self._stretches = VersionedTable(spark, path, _SCHEMA)

    def start(
        self,
        topic: ReadableTopic,
        consumer: Consumer,
        options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    ) -> StreamingQuery:
        metrics_df = topic.stream(consumer).select(
            "topic",
            "partition_no",
            F.lit(1).alias("n_messages"),
            F.col("offset_no").alias("first_offset"),
            F.col("offset_no").alias("last_offset"),
            message_bytes().alias("n_bytes"),
        )
        return run_batches(
            metrics_df, self._record, consumer.checkpoint, self._stretches, options
        )

    def read(self, since_version: int = 0) -> DataFrame:
        """Return consumption totals, optionally starting at a version returned by `position`."""
        return _aggregate_by_partition(
            self._stretches.read(F.col(VERSION) >= since_version)
        )

    def position(self) -> int:
        return self._stretches.next_version()

    def _record(self, batch_df: DataFrame, version: int) -> None:
        self._stretches.append(_aggregate_by_partition(batch_df), version)
