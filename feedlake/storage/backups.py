"""Incremental snapshots of a table with a rolling retention window."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlake.functions.times import to_utc_date, from_micros
from feedlake.operators.joins import join_null_safe
from feedlake.storage.hot import HotTable
from feedlake.storage.tables import (
    EVENT_DAY,
    VERSION,
    ParquetTable,
    VersionedTable,
    partition_by_day,
)


class CorruptBackup(Exception):
    """The restored row count or checksum does not match the snapshot's manifest."""


class Backup:
    """An incremental backup that stores each row once, under the first snapshot to include it.

    A snapshot consists of the rows stored under its own or an earlier ID, from its `since`
    timestamp onward. Its manifest is written last and records the row count and checksum.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, time_column: str
    ):
        manifest_schema = "n_rows bigint, checksum decimal(38, 0), since timestamp"
        self._rows = VersionedTable(
            spark, f"{path}/rows", schema, partition_by_day(time_column)
        )
        self._manifests = VersionedTable(spark, f"{path}/manifests", manifest_schema)
        self._time_column = time_column

    @classmethod
    def of(cls, table: HotTable, path: str) -> "Backup":
        return cls(table.spark, path, table.files.schema, table.time_column)

    def next_snapshot(self) -> int:
        return self._rows.next_version()

    def take(
        self, snapshot_id: int, df: DataFrame, since: datetime, key: Sequence[str]
    ) -> None:
        """Snapshot `df`, which must hold all of the table's rows from `since` on. Idempotent."""
        if self._manifests.has_version(snapshot_id):
            return
        if snapshot_id < self.next_snapshot() - 1:
            raise ValueError(
                f"snapshot {snapshot_id} would come before one that was taken already"
            )
        existing_keys = self._covered(snapshot_id - 1, since).select(*key)
        self._rows.append(
            join_null_safe(df, existing_keys, key, "left_anti"), snapshot_id, key
        )
        totals = self._totals(self._covered(snapshot_id, since))
        self._manifests.append(totals.withColumn("since", F.lit(since)), snapshot_id)

    def restore(self, snapshot_id: int, target_path: str) -> ParquetTable:
        """Restore a snapshot to a new table. `copied_by` is the snapshot that stored each row."""
        if not self._manifests.has_version(snapshot_id):
            raise ValueError(f"there is no finished snapshot {snapshot_id}")
        manifest = self._manifests.read(under=[snapshot_id])
        *expected, since = manifest.select(
            "n_rows", "checksum", F.unix_micros("since")
        ).first()
        df = self._covered(snapshot_id, from_micros(since)).withColumnRenamed(
            VERSION, "copied_by"
        )
        table = ParquetTable(
            df.sparkSession, target_path, df.schema, partition_by_day(self._time_column)
        )
        table.create(df)
        if (actual := list(self._totals(table.read()).first())) != expected:
            raise CorruptBackup(
                f"the {actual[0]} rows restored are not the {expected[0]} saved"
            )
        return table

    def _covered(self, snapshot_id: int, since: datetime) -> DataFrame:
        partition_filter = (F.col(VERSION) <= snapshot_id) & (
            F.col(EVENT_DAY) >= to_utc_date(since)
        )
        return self._rows.read(partition_filter).filter(
            F.col(self._time_column) >= since
        )

    def _totals(self, df: DataFrame) -> DataFrame:
        checksum = F.sum(F.xxhash64(*self._rows.schema.names).cast("decimal(38, 0)"))
        return df.agg(F.count("*").alias("n_rows"), checksum.alias("checksum"))
