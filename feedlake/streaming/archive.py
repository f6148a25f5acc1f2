"""Archive raw topic messages beyond the topics' retention period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlake.functions.times import utc_day
from feedlake.sources.arrivals import Source
from feedlake.sources.tables import SCHEMAS
from feedlake.storage.tables import (
    VERSION,
    VersionedTable,
    partition_by_day,
    sanitize_partition_value,
)
from feedlake.streaming.pacing import paced
from feedlake.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    VERSION_STRIDE,
    StreamOptions,
    run_batches,
)


class TopicArchive:
    """Stores every raw message exactly once, valid or not, partitioned by topic and day."""

    def __init__(self, spark: SparkSession, path: str):
        partitions = {
            "topic": sanitize_partition_value(F.col("topic"))
        } | partition_by_day("appended_at")
        self._table = VersionedTable(spark, path, SCHEMAS["topic_messages"], partitions)

    def start(
        self,
        source: Source,
        checkpoint: str,
        options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    ) -> StreamingQuery:
        """Start archiving. With `batch_messages` set, each partition is ingested in offset order."""
        rate_limited_source = paced(
            source, checkpoint, options, order=("offset_no", "arrival")
        )
        return run_batches(
            rate_limited_source, self.store, checkpoint, self._table, options
        )

    def store(self, batch_df: DataFrame, version: int) -> None:
        self._table.append(batch_df.to(self._table.schema), version)

    def read(self) -> DataFrame:
        """Return the archived messages with their `day` and ingestion batch number."""
        batch_no = F.expr(f"int({VERSION} div {VERSION_STRIDE})")
        derived_columns = {"day": utc_day("appended_at"), "batch_no": batch_no}
        return self._table.read().withColumns(derived_columns).drop(VERSION)
