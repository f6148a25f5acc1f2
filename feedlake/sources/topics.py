"""Topics: append-only streams of unkeyed JSON messages.

Every backend exposes the columns `message`, `appended_at` and `arrival`. `arrival` is a numeric
array that is unique within the topic and orders messages by when their content first arrived.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from typing import Protocol
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.columns import translate
from feedlake.functions.times import EPOCH, from_micros, to_micros
from feedlake.runtime import files
from feedlake.runtime.sizes import repartition_if_small
from feedlake.sources.arrivals import Arrivals, Source
from feedlake.sources.tables import SCHEMAS
from feedlake.storage.tables import VERSION, VersionedTable


@dataclass(frozen=True)
class Consumer:
    """A topic consumer with its own checkpoint."""

    #: Checkpoint directory in shared storage.
    checkpoint: str
    #: `earliest` replays the topic; `latest` reads messages appended after the first start.
    #: Ignored if the consumer has run before.
    start: str = "latest"
    #: Timestamp to use as the first start. Defaults to the current time.
    started_at: datetime | None = None

    def __post_init__(self) -> None:
        if self.start not in ("earliest", "latest"):
            raise ValueError(
                f"start must be 'earliest' or 'latest', not {self.start!r}"
            )


class ReadableTopic(Protocol):
    def stream(self, consumer: Consumer) -> Source: ...


class WritableTopic(Protocol):
    def publish(self, messages: DataFrame, version: int | None = None) -> None:
        """Append (`origin`, `message`) rows as `version`, which defaults to the next version."""


def _apply_start_position(source: Arrivals, consumer: Consumer) -> Arrivals:
    """Apply the consumer's start position to a file source, which has no built-in option for it."""
    spark = source.spark
    marker_dir = f"{consumer.checkpoint}/start"
    if not files.list_names(spark, marker_dir):
        since_epoch = (consumer.started_at or datetime.now(UTC)) - EPOCH
        marker = (
            "earliest" if consumer.start == "earliest" else str(to_micros(since_epoch))
        )
        files.touch(spark, f"{marker_dir}/{marker}")
    [position] = files.list_names(spark, marker_dir)
    if position == "earliest":
        return source
    is_new = F.col("appended_at") >= from_micros(int(position))
    return source.transform(lambda df: df.filter(is_new))


def _with_arrival_order(rows: DataFrame) -> DataFrame:
    return rows.withColumn("arrival", F.array("seq"))


class _ExpiringFolder:
    """A directory of messages with retention. Reads skip messages older than a cutoff marker."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, batch_bytes: int | None
    ):
        self._table = VersionedTable(spark, path, schema)
        self._batch_bytes = batch_bytes

    def expired_folders(self) -> list[str]:
        """Return the directories that contain only expired messages and can be deleted."""
        versions = (
            self._table.read()
            .groupBy(VERSION)
            .agg(F.bool_or(self._is_kept()).alias("is_kept"))
        )
        expired = versions.filter("NOT is_kept").orderBy(VERSION).toLocalIterator()
        return [self._table.folder(row[VERSION]) for row in expired]

    def _keep_from(self, cutoff: datetime, topic: str | None = None) -> None:
        marker = str(to_micros(cutoff - EPOCH)) + (
            "" if topic is None else f"_{quote(topic, safe='')}"
        )
        files.touch(self._table.spark, f"{self._table.path}/_kept_from/{marker}")

    def _is_kept(self) -> Column:
        """Build the retention filter from each topic's latest cutoff, or the latest default one."""
        names = files.list_names(self._table.spark, f"{self._table.path}/_kept_from")
        markers = sorted(
            (int(micros), *rest) for micros, *rest in (n.partition("_") for n in names)
        )
        cutoffs = {
            unquote(topic) if sep else None: from_micros(t) for t, sep, topic in markers
        }
        default = F.lit(cutoffs.pop(None, None)).cast("timestamp")
        cutoff = translate(F.col("topic"), cutoffs, default) if cutoffs else default
        return cutoff.isNull() | (F.col("appended_at") >= cutoff)

    def _arrivals(self) -> Arrivals:
        spark = self._table.spark
        path = self._table.path
        is_retained = self._is_kept()
        files.make_folder(spark, path)
        source = Arrivals(
            spark, path, self._table.file_schema.toDDL(), self._batch_bytes
        )
        return source.transform(lambda df: df.filter(is_retained))


class FolderTopic(_ExpiringFolder):
    """A topic backed by a directory of Parquet files, for deployments without a message queue."""

    def __init__(self, spark: SparkSession, path: str, batch_bytes: int | None = None):
        schema = "origin array<bigint>, appended_at timestamp, message string"
        super().__init__(spark, path, schema, batch_bytes)

    def publish(self, messages: DataFrame, version: int | None = None) -> None:
        timestamped = messages.withColumn("appended_at", F.current_timestamp())
        self._table.append(
            timestamped, version or self._table.next_version(), key=["origin"]
        )

    def expire(self, before: datetime) -> None:
        self._keep_from(before)

    def read(self) -> DataFrame:
        return self._with_arrival(self._table.read().filter(self._is_kept()))

    def stream(self, consumer: Consumer) -> Arrivals:
        return _apply_start_position(
            self._arrivals().transform(self._with_arrival), consumer
        )

    @staticmethod
    def _with_arrival(rows: DataFrame) -> DataFrame:
        # The version comes last, so the sort order does not depend on how the input was batched.
        arrival = F.concat("origin", F.array(VERSION))
        return rows.select(arrival.alias("arrival"), "appended_at", "message")


class LiveLog(_ExpiringFolder):
    """Partitioned topics in one directory, with the `TopicLog` schema and per-topic retention."""

    def __init__(self, spark: SparkSession, path: str, batch_bytes: int | None = None):
        super().__init__(spark, path, SCHEMAS["topic_messages"], batch_bytes)

    def append(self, messages: DataFrame) -> None:
        """Append the messages whose `seq` is not already in the log."""
        table = self._table
        table.append(
            table.missing_from(messages, ["seq"]), table.next_version(), ["seq"]
        )

    def expire(
        self, as_of: datetime, by_topic: Mapping[str, timedelta], default: timedelta
    ) -> None:
        """Hide messages older than their topic's retention period from subsequent reads."""
        for topic, retention in [*by_topic.items(), (None, default)]:
            self._keep_from(as_of - retention, topic)

    def sizes(self) -> DataFrame:
        """Return the `n_kept` and `n_expired` message counts per `topic` and `partition_no`."""
        is_retained = self._is_kept()
        grouped = self._table.read().groupBy("topic", "partition_no")
        return grouped.agg(
            F.count_if(is_retained).alias("n_kept"),
            F.count_if(~is_retained).alias("n_expired"),
        )

    def stream(self, consumer: Consumer) -> Arrivals:
        source = self._arrivals().transform(
            lambda df: _with_arrival_order(df).drop(VERSION)
        )
        return _apply_start_position(source, consumer)


@dataclass(frozen=True)
class TopicLog:
    """An exported message queue log. Rows also have `topic`, `partition_no` and `offset_no`."""

    spark: SparkSession
    path: str
    #: The topic to read. Defaults to all topics.
    name: str | None = None
    batch_bytes: int | None = None

    def stream(self, consumer: Consumer) -> Arrivals:
        source = Arrivals(
            self.spark, self.path, SCHEMAS["topic_messages"], self.batch_bytes
        )
        if self.name is not None:
            _, size_bytes = files.file_count_and_bytes(self.spark, self.path)
            in_topic = F.col("topic") == self.name
            source = source.transform(
                lambda df: repartition_if_small(df.filter(in_topic), "seq", size_bytes)
            )
        return _apply_start_position(source.transform(_with_arrival_order), consumer)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the `spark-sql-kafka` package on the classpath.

    Delivery is at-least-once; the processors deduplicate messages resent by a retry.
    """

    spark: SparkSession
    servers: str
    name: str
    batch_messages: int | None = None

    def publish(self, messages: DataFrame, version: int | None = None) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.compression.type": "lz4",
        }
        values = messages.select(F.col("message").alias("value"))
        values.write.format("kafka").options(topic=self.name, **options).save()

    def stream(self, consumer: Consumer) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self.reader_options(consumer)
        )
        return from_kafka_rows(reader.load())

    def reader_options(self, consumer: Consumer) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": consumer.start,
            # Without this, decoding parallelism is capped at the topic's partition count.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }
        if self.batch_messages:
            options["maxOffsetsPerTrigger"] = str(self.batch_messages)
        return options


def from_kafka_rows(rows: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to those of a `TopicLog`."""
    return rows.select(
        "topic",
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("offset_no"),
        F.col("timestamp").alias("appended_at"),
        F.col("value").cast("string").alias("message"),
        F.array(F.unix_micros("timestamp"), "partition", "offset").alias("arrival"),
    )
