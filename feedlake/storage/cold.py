"""The cold tier: the full history of a feed."""

import json
import re
import uuid
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlake.feeds import DATE_PARTS, Feed
from feedlake.functions.times import date_parts, day_range, in_time_range
from feedlake.operators.dedupe import dedupe_keep_first
from feedlake.runtime import files
from feedlake.storage import layout
from feedlake.storage.tables import VERSION, VersionedTable, sanitize_partition_value

#: How long replaced files are retained for in-flight readers.
REPLACED_FILE_RETENTION = timedelta(hours=168)
#: Maximum rows per compacted file. On average, files hold at least a third of this.
COMPACTED_FILE_ROWS = 3_000_000

_Z_ORDER_BITS = 10


class _Compaction(NamedTuple):
    """A compaction of `day` up to version `through` into directory `run`, at Unix time `second`."""

    day: date
    through: int
    second: int
    run: str

    @classmethod
    def of_name(cls, name: str) -> "_Compaction":
        day, max_version, epoch_seconds, run_id = name.split("_")
        return cls(
            date.fromisoformat(day), int(max_version), int(epoch_seconds), run_id
        )

    @property
    def name(self) -> str:
        return "_".join(map(str, self))


def _date_partition_values(day: date) -> tuple[int, int, int]:
    return day.year, day.month, day.day


def cold_partitions(feed: Feed, time_column: str) -> dict[str, Column]:
    """Return the partition expressions for a feed's cold table.

    Date partitions are derived from the time column rather than the message's own date fields,
    so time-range reads can prune partitions without missing rows.
    """
    extra_columns = (name for name in feed.cold_partitions if name not in DATE_PARTS)
    return date_parts(time_column) | {
        name: sanitize_partition_value(F.col(name)) for name in extra_columns
    }


class ColdTable(VersionedTable):
    """A table partitioned by event date, including for late-arriving records.

    `compact` rewrites closed days under `_compacted`, then commits each with an empty marker file.
    Reads of a compacted day combine its compacted files with any rows appended since.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        feed: Feed,
        schema: StructType | str | None = None,
        time_column: str = "timestamp",
    ):
        super().__init__(
            spark, path, schema or feed.schema, cold_partitions(feed, time_column)
        )
        self.feed = feed
        self.time_column = time_column

    def between(self, start: datetime, end: datetime | None) -> DataFrame:
        """Return rows in `[start, end)`, listing only those days' partitions. `end` may be None."""
        first, last = day_range(start, end)
        days = [
            _date_partition_values(day) for day in self.days() if first <= day <= last
        ]
        return self.read(under=days).filter(in_time_range(self.time_column, start, end))

    def days(self) -> list[date]:
        paths = files.glob(self.spark, f"{self.path}/year=*/month=*/day=*")
        date_values = (re.findall(r"=(\d+)", path)[-3:] for path in paths)
        return sorted(
            {*(date(*map(int, parts)) for parts in date_values), *self._compactions()}
        )

    def stored(
        self, partition_filter: Column | None = None, under: Iterable | None = None
    ) -> DataFrame:
        """Read appended and compacted files. `under` lists whole days as (year, month, day)."""
        under = None if under is None else set(under)
        compactions = self._compactions().values()
        compactions = [
            c
            for c in compactions
            if under is None or _date_partition_values(c.day) in under
        ]
        appended = super().stored(partition_filter, under)
        if not compactions:
            return appended
        reader = self.spark.read.schema(self.file_schema).option(
            "basePath", self._compacted
        )
        compacted = reader.parquet(*map(self._folder_of, compactions))
        columns = [f"`{name}`" for name in [*self.file_schema.names, "_metadata"]]
        combined = (
            appended.filter(~_is_compacted(compactions))
            .select(columns)
            .union(compacted.select(columns))
        )
        return (
            combined if partition_filter is None else combined.filter(partition_filter)
        )

    def insert_missing(
        self, df: DataFrame, version: int, order_by: str = "seq"
    ) -> None:
        """Append the first record for each key that is not already in any partition.

        Reads only the table's key columns and does not modify existing files.
        """
        deduplicated = dedupe_keep_first(df, self.feed.key, order_by).select(
            *self.schema.names
        )
        self.append(
            self.missing_from(deduplicated, self.feed.key), version, self.feed.key
        )

    def compact(
        self,
        before: date,
        now: datetime,
        cluster_by: Sequence[str] | None = None,
        zorder_by: tuple[str, str] | None = None,
    ) -> list[date]:
        """Compact the days earlier than `before` that have uncompacted rows, and return them.

        Partitions and versions are preserved. Files are sorted by `cluster_by` (by default the
        feed's) or Z-ordered by `zorder_by`. An interrupted run leaves an orphaned directory that
        readers ignore.
        """
        compactions = self._compactions().values()
        max_version = self.next_version() - 1
        max_version = min([max_version + 1, *self._unfinished()]) - 1
        is_committed = F.col(VERSION) <= max_version
        pending = super().stored(
            is_committed & ~_is_compacted(compactions) & (_partition_date() < before)
        )
        days = sorted(
            day for (day,) in pending.select(_partition_date()).distinct().collect()
        )
        if not days:
            return []
        self._require_all_columns(days)
        df = self.read(is_committed, map(_date_partition_values, days))
        run_id = uuid.uuid4().hex
        sort_keys = (
            [layout.z_value(df, zorder_by, _Z_ORDER_BITS)] if zorder_by else cluster_by
        )
        target_path = f"{self._compacted}/run={run_id}"
        layout.compact(
            df,
            target_path,
            self.partitions,
            sort_keys or self.feed.cluster_by,
            COMPACTED_FILE_ROWS,
        )
        for day in days:
            marker = _Compaction(day, max_version, int(now.timestamp()), run_id).name
            files.touch(self.spark, f"{self._compacted}/days/{marker}")
        return days

    def replaced_folders(
        self, now: datetime, retention: timedelta = REPLACED_FILE_RETENTION
    ) -> list[str]:
        """Return deletable directories: those replaced by a compaction at least `retention` ago."""
        compactions = self._compactions(until=now - retention)
        appended = super().stored(
            _is_compacted(compactions.values()),
            map(_date_partition_values, compactions),
        )
        parent_dir = F.regexp_replace("_metadata.file_path", "/[^/]*$", "")
        appended_dirs = [
            path for (path,) in appended.select(parent_dir).distinct().toLocalIterator()
        ]
        superseded = (
            c
            for c in self._all_compactions()
            if c.day in compactions and c < compactions[c.day]
        )
        superseded_dirs = (
            files.qualify_path(self.spark, self._folder_of(c)) for c in superseded
        )
        return sorted(
            [
                *appended_dirs,
                *(path for path in superseded_dirs if files.exists(self.spark, path)),
            ]
        )

    def is_compacted(self, file_path: Column) -> Column:
        """Check whether a `_metadata` file path points to a compacted file."""
        return file_path.rlike(r"/_compacted/run=\w+/year=")

    @property
    def _compacted(self) -> str:
        return f"{self.path}/_compacted"

    def _all_compactions(self) -> list[_Compaction]:
        markers = files.list_names(self.spark, f"{self._compacted}/days")
        return sorted(map(_Compaction.of_name, markers))

    def _compactions(self, until: datetime | None = None) -> dict[date, _Compaction]:
        """Return the latest compaction for each day, as of `until` if given."""
        compactions = self._all_compactions()
        return {
            c.day: c
            for c in compactions
            if until is None or c.second <= until.timestamp()
        }

    def _folder_of(self, compaction: _Compaction) -> str:
        partition_path = self.folder(
            _date_partition_values(compaction.day)
        ).removeprefix(self.path)
        return f"{self._compacted}/run={compaction.run}{partition_path}"

    def _require_all_columns(self, days: Sequence[date]) -> None:
        """Raise if a rewrite would drop columns not in the schema, such as enrichment columns."""
        paths = (self.folder(_date_partition_values(day)) for day in days)
        reader = self.spark.read.option("mergeSchema", True).option(
            "basePath", self.path
        )
        if unknown := set(reader.parquet(*paths).columns) - set(self.file_schema.names):
            raise ValueError(
                f"compacting {self.path} would lose the columns {sorted(unknown)}"
            )


def _partition_date() -> Column:
    return F.make_date(*DATE_PARTS)


def _is_compacted(compactions: Iterable[_Compaction]) -> Column:
    """Check whether an appended partition is covered by one of `compactions`."""
    versions_json = F.lit(json.dumps({str(c.day): c.through for c in compactions}))
    max_version = F.from_json(versions_json, "map<string, bigint>")[
        _partition_date().cast("string")
    ]
    return F.coalesce(F.col(VERSION) <= max_version, F.lit(False))
