"""Incremental processing that keeps results exact with arbitrarily late data.

A watermark bounds state by dropping late rows, so these jobs store their state in tables instead.
Each micro-batch reads only the hours around its own rows and recomputes only the affected results,
using the same operators as the batch jobs.
"""

from collections.abc import Collection, Sequence
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.times import EPOCH, HOUR, shift_timestamp, slot
from feedlake.operators.joins import join_null_safe
from feedlake.storage.tables import (
    VERSION,
    VersionedTable,
    partition_by_day,
    to_struct_type,
)
from feedlake.streaming.runner import FIRST_VERSION


def get_periods_to_scan(df: DataFrame, period: Column, version: int) -> set:
    """Return the distinct hours or days in a batch, or an empty set for the first batch."""
    if version == FIRST_VERSION:
        return set()
    return {row[0] for row in df.select(period).distinct().collect()}


def get_hours_to_scan(
    df: DataFrame, start: Column, end: Column, version: int
) -> set[int]:
    """Apply `get_periods_to_scan` to the hours overlapping each row's `start` to `end` range."""
    hours = F.sequence(slot(start, HOUR), slot(end, HOUR))
    return get_periods_to_scan(df, F.explode(hours), version)


def epoch_hours_to_dates(hours: Collection[int]) -> set[date]:
    """Convert hours since the epoch to distinct UTC dates."""
    return {(EPOCH + hour * HOUR).date() for hour in hours}


class StreamHistory:
    """Stores a stream's processed rows for later batches to read.

    The table is partitioned by day. A batch's files usually cover a single hour, so file statistics
    on the `hour` column let reads skip the rest of the partition.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, time_column: str = "ts"
    ):
        schema_with_hour = to_struct_type(schema, "hour bigint")
        self.table = VersionedTable(
            spark, path, schema_with_hour, partition_by_day(time_column)
        )
        self._hour = slot(time_column, HOUR)

    def append(self, df: DataFrame, version: int) -> None:
        self.table.append(df.withColumn("hour", self._hour), version)

    def read(self, hours: Collection[int], before: int) -> DataFrame:
        """Read the rows in `hours` that were written before version `before`.

        Also includes any intervening hours in the same day partitions.
        """
        df = self.table.read(F.col(VERSION) < before, epoch_hours_to_dates(hours))
        in_hour_range = F.col("hour").between(
            min(hours, default=0), max(hours, default=0)
        )
        return df.filter(in_hour_range).drop("hour", VERSION)


class KeyedTimeRanges:
    """Per-key time ranges from `ts - before` to `ts + after` for each row in a batch.

    Time is split into fixed-size buckets so that the range lookup is an equi-join on distinct
    buckets. This may include rows just outside a range, but never misses a row inside one.
    """

    CELL = timedelta(minutes=5)

    def __init__(
        self,
        df: DataFrame,
        version: int,
        key: Sequence[str],
        before: timedelta,
        after: timedelta,
    ):
        self._rows = df
        self._version = version
        self._key = key
        self._span = shift_timestamp("ts", -before), shift_timestamp("ts", after)

    @cached_property
    def hours(self) -> set[int]:
        """The hours that may contain rows from earlier batches within these ranges."""
        return get_hours_to_scan(self._rows, *self._span, self._version)

    def keep(self, df: DataFrame, time_column: str = "ts") -> DataFrame:
        """Filter `df` to these ranges. The first batch affects all rows, so it is not filtered."""
        if self._version == FIRST_VERSION:
            return df
        bucket_ids = F.sequence(*(slot(bound, self.CELL) for bound in self._span))
        buckets_df = self._rows.select(
            *self._key, F.explode(bucket_ids).alias("cell")
        ).distinct()
        bucketed_df = df.withColumn("cell", slot(time_column, self.CELL))
        return join_null_safe(
            bucketed_df, buckets_df, buckets_df.columns, "left_semi"
        ).drop("cell")

    def recall(self, history: StreamHistory) -> DataFrame:
        """Read the rows within these ranges that earlier batches wrote to `history`."""
        return self.keep(history.read(self.hours, before=self._version))
