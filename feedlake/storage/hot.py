"""The hot tier: the most recent days of a feed."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlake.feeds import HOT_RETENTION
from feedlake.functions.times import DAY, to_utc_date, day_range, in_time_range
from feedlake.runtime import files
from feedlake.storage.tables import EVENT_DAY, VERSION, VersionedTable, partition_by_day

_PARTITIONS_PER_STATEMENT = 1000


def _partition_clause(day: date, version: int) -> str:
    return f"PARTITION ({EVENT_DAY} = '{day}', {VERSION} = {version})"


class HotTable:
    """The recent rows of a feed, stored as an external catalog table partitioned by day.

    Reads enforce retention at row level, while `drop_expired` permanently drops whole days from
    the catalog. Their files are left for a storage lifecycle rule or an operator to delete.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        path: str,
        schema: StructType | str,
        time_column: str = "timestamp",
        retention: timedelta = HOT_RETENTION,
    ):
        self.spark = spark
        self.name = name
        self.files = VersionedTable(spark, path, schema, partition_by_day(time_column))
        self.time_column = time_column
        self.retention = retention
        if spark.catalog.tableExists(name):
            self._add_new_columns()
        else:
            self._register()

    def append(
        self, df: DataFrame, version: int, key: Sequence[str] | None = None
    ) -> None:
        """Write `df` with `VersionedTable.append`, then register its partitions in the catalog."""
        self.files.append(df, version, key)
        cutoff_day = self._first_kept()
        if days := [
            day for day in self.files.days_written(version) if day >= cutoff_day
        ]:
            clauses = " ".join(_partition_clause(day, version) for day in days)
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {clauses}")

    def cutoff(self, as_of: datetime) -> datetime:
        """Return the earliest timestamp within the retention window."""
        return as_of - self.retention

    def read(self, as_of: datetime) -> DataFrame:
        """Return unexpired rows, including any with future timestamps."""
        return self.between(self.cutoff(as_of), None)

    def between(self, start: datetime, end: datetime | None) -> DataFrame:
        """Return stored rows in `[start, end)`, including expired ones. `end` may be None."""
        df = self.spark.table(self.name).filter(
            F.col(EVENT_DAY).between(*day_range(start, end))
        )
        return df.filter(in_time_range(self.time_column, start, end)).drop(EVENT_DAY)

    def expired(self, as_of: datetime) -> DataFrame:
        """Return expired rows whose partitions have not been dropped yet."""
        cutoff = self.cutoff(as_of)
        df = self.spark.table(self.name).filter(F.col(EVENT_DAY) <= to_utc_date(cutoff))
        return df.filter(F.col(self.time_column) < cutoff).drop(EVENT_DAY)

    def days(self) -> list[date]:
        """Return the partition dates registered in the catalog."""
        return sorted(
            day for (day,) in self._partitions().select(EVENT_DAY).distinct().collect()
        )

    def drop_expired(self, as_of: datetime) -> list[date]:
        """Drop the fully expired days and return them. Scans at most one day of data."""
        cutoff = self.cutoff(as_of)
        cutoff_day = to_utc_date(cutoff)
        is_retained = (F.col(EVENT_DAY) == cutoff_day) & (
            F.col(self.time_column) >= cutoff
        )
        if self.spark.table(self.name).filter(is_retained).isEmpty():
            cutoff_day += DAY
        files.touch(self.spark, f"{self.files.path}/_kept_from/{to_utc_date(cutoff)}")
        return self._drop_before(cutoff_day)

    def dropped_folders(self) -> list[str]:
        """Return the partition directories of permanently dropped days."""
        cutoff_day = self._first_kept()
        days = (day for day in self.files.days() if day < cutoff_day)
        return [f"{self.files.path}/{EVENT_DAY}={day}" for day in days]

    def _first_kept(self) -> date:
        """Return the earliest retained day according to the marker files.

        Markers are stored with the data, so a replay or a new catalog cannot restore dropped days.
        """
        markers = files.list_names(self.spark, f"{self.files.path}/_kept_from")
        return max(map(date.fromisoformat, markers), default=date.min)

    def _drop_before(self, cutoff_day: date) -> list[date]:
        expired = self._partitions().filter(F.col(EVENT_DAY) < cutoff_day)
        dropped_days = set()
        partitions = expired.toLocalIterator()
        while batch := list(islice(partitions, _PARTITIONS_PER_STATEMENT)):
            clauses = ", ".join(
                _partition_clause(day, version) for day, version in batch
            )
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {clauses}")
            dropped_days |= {day for day, _ in batch}
        return sorted(dropped_days)

    def _partitions(self) -> DataFrame:
        spec = F.str_to_map("partition", F.lit("/"), F.lit("="))
        return self.spark.sql(f"SHOW PARTITIONS {self.name}").select(
            spec[EVENT_DAY].cast("date").alias(EVENT_DAY), spec[VERSION].cast("bigint")
        )

    def _add_new_columns(self) -> None:
        """Evolve the catalog schema to include new enrichment columns. Existing rows get nulls."""
        existing_columns = self.spark.table(self.name).columns
        if new_fields := [
            field for field in self.files.schema if field.name not in existing_columns
        ]:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({StructType(new_fields).toDDL()})"
            )

    def _register(self) -> None:
        path_existed = files.exists(self.spark, self.files.path)
        # Qualify the path, since the catalog resolves relative paths against its own directory.
        location = files.qualify_path(self.spark, self.files.path).replace("'", r"\'")
        self.spark.sql(
            f"CREATE TABLE {self.name} ({self.files.file_schema.toDDL()}) USING parquet "
            f"PARTITIONED BY ({EVENT_DAY}, {VERSION}) LOCATION '{location}'"
        )
        if path_existed:
            self.spark.catalog.recoverPartitions(self.name)
            self._drop_before(self._first_kept())
