"""Partitioned Parquet tables with idempotent writes.

Each table is a plain directory that any Parquet reader can open, and has one writer at a time.
Writes are append-only: this module never overwrites or deletes a data file.
"""

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlake.functions.times import utc_day
from feedlake.operators.dedupe import dedupe_keep_last
from feedlake.operators.joins import join_null_safe, union_all
from feedlake.runtime import files
from feedlake.runtime.sizes import repartition_for_write

VERSION = "version"
EVENT_DAY = "event_day"
#: Partition column that flags whether the parent partition values exactly match the row's values.
VERBATIM = "verbatim"

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_METADATA_PLACEHOLDER_DDL = (
    "_metadata struct<file_path: string, file_name: string, row_index: bigint>"
)


def to_struct_type(schema: StructType | str, extra_ddl: str = "") -> StructType:
    """Convert a schema or DDL string to a StructType, appending the fields in `extra_ddl`."""
    fields = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    return StructType(
        fields + (StructType.fromDDL(extra_ddl).fields if extra_ddl else [])
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can eliminate from unions and joins."""
    array_ddl = f"array<struct<{schema.toNullable().toDDL()}>>"
    return spark.sql("SELECT inline(from_json('[]', ?)) LIMIT 0", [array_ddl])


def partition_by_day(time_column: str) -> dict[str, Column]:
    """Return a partition spec for the UTC day of `time_column`."""
    return {EVENT_DAY: utc_day(time_column)}


def sanitize_partition_value(text: Column) -> Column:
    """Convert text to a short, printable ASCII partition value that is safe on any file system."""
    sanitized = F.regexp_replace(F.substring(text, 1, 60), "[^ -~]", "_")
    return F.when(sanitized == text, text).otherwise(
        F.concat(sanitized, F.lit("~"), F.substring(F.md5(text), 1, 8))
    )


class ParquetTable:
    """A Snappy-compressed Parquet table with a declared schema.

    `partitions` maps each partition column to its expression. A schema column with the same name
    as a partition column is read from the directory names, which enables partition pruning. Rows
    whose value does not round-trip through the path, such as empty or very long text, go under
    `verbatim=false` and store it in the data files as `row_<name>`. Files are sorted by `sort_by`
    so that filters on those columns skip most Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partitions: Mapping[str, Column] | None = None,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = to_struct_type(schema).toNullable()
        self.partitions = dict(partitions or {})
        self.sort_by = sort_by

    def create(self, df: DataFrame) -> None:
        """Write the table. Fails if the path already exists."""
        self.writer(self._arranged(self.to_files(df))).save(self.path)

    def read(
        self,
        partition_filter: Column | None = None,
        under: Iterable | None = None,
        **extra_columns: Column,
    ) -> DataFrame:
        """Read the table, optionally limited to partitions matching `partition_filter`.

        `under` lists values of the first partition column, or tuples for the first few, and limits
        file listing to those directories. `extra_columns` can be computed from the file `_metadata`.
        """
        return self.from_files(self.stored(partition_filter, under), **extra_columns)

    def stored(
        self, partition_filter: Column | None = None, under: Iterable | None = None
    ) -> DataFrame:
        """Like `read`, but return rows in the physical schema (data and partition columns)."""
        candidate_paths = [self.path] if under is None else map(self.folder, set(under))
        if not (
            paths := [
                path for path in candidate_paths if files.exists(self.spark, path)
            ]
        ):
            return empty_dataframe(
                self.spark, to_struct_type(self.file_schema, _METADATA_PLACEHOLDER_DDL)
            )
        reader = self.spark.read.schema(self.file_schema).option("basePath", self.path)
        return (
            reader.parquet(*paths)
            if partition_filter is None
            else reader.parquet(*paths).filter(partition_filter)
        )

    def days(self) -> list[date]:
        """List the day partitions of a table partitioned with `partition_by_day`."""
        split_names = (
            name.partition("=") for name in files.list_names(self.spark, self.path)
        )
        return sorted(
            date.fromisoformat(day)
            for column, _, day in split_names
            if column == EVENT_DAY
        )

    @property
    def levels(self) -> list[str]:
        return [*self.partitions, *([VERBATIM] if self._in_folders else [])]

    @cached_property
    def file_schema(self) -> StructType:
        return self.to_files(
            empty_dataframe(self.spark, self.schema)
        ).schema.toNullable()

    def to_files(self, df: DataFrame) -> DataFrame:
        """Convert `df` to the physical schema (data and partition columns)."""
        if sorted(df.columns) != sorted(self.schema.names):
            raise ValueError(
                f"{self.path} has columns {self.schema.names}, not {df.columns}"
            )
        data_cols = {f.name: F.col(f"`{f.name}`").cast(f.dataType) for f in self.schema}
        partition_cols = dict(self.partitions)
        if self._in_folders:
            partition_cols[VERBATIM] = reduce(
                and_, (self._holds(name, data_cols) for name in self._in_folders)
            )
            for name in self._in_folders:
                data_cols[f"row_{name}"] = F.when(
                    ~partition_cols[VERBATIM], data_cols.pop(name)
                )
        return df.select(
            *(value.alias(name) for name, value in (data_cols | partition_cols).items())
        )

    def from_files(self, physical_df: DataFrame, **extra_columns: Column) -> DataFrame:
        """Convert `physical_df` back to the declared schema. The inverse of `to_files`."""

        def restore_columns(
            df: DataFrame, fallback_columns: Sequence[str]
        ) -> DataFrame:
            overrides = {
                name: F.col(f"`row_{name}`") for name in fallback_columns
            } | extra_columns
            names = (f"`{name}`" for name in [*self.schema.names, *extra_columns])
            return df.withColumns(overrides).selectExpr(*names)

        if not self._in_folders:
            return restore_columns(physical_df, [])
        non_verbatim_df = restore_columns(
            physical_df.filter(~F.col(VERBATIM)), self._in_folders
        )
        return union_all(
            [restore_columns(physical_df.filter(VERBATIM), []), non_verbatim_df]
        )

    def writer(self, physical_df: DataFrame) -> DataFrameWriter:
        """Return a writer for the output of `to_files`. The caller repartitions and sorts."""
        writer = physical_df.write.format("parquet").option("compression", "snappy")
        return writer.options(**files.NO_CHECKSUM_OPTIONS).partitionBy(self.levels)

    def folder(self, values: object) -> str:
        """Return the path for a value of the first partition column, or a tuple for the first few."""
        partition_spec = zip(
            self.levels, values if isinstance(values, tuple) else [values]
        )
        return "/".join(
            [self.path, *(f"{column}={value}" for column, value in partition_spec)]
        )

    @property
    def _in_folders(self) -> list[str]:
        return [name for name in self.schema.names if name in self.partitions]

    def _holds(self, name: str, data_cols: Mapping[str, Column]) -> Column:
        """Check whether a column's value round-trips through its partition directory name."""
        reads_as_null = (
            self.partitions[name].cast("string").isin("", _NULL_PARTITION_VALUE)
        )
        return F.when(~reads_as_null, self.partitions[name]).eqNullSafe(data_cols[name])

    def _arranged(self, df: DataFrame) -> DataFrame:
        if self.partitions:
            df = repartition_for_write(df, *self.partitions)
        return (
            df.sortWithinPartitions(*self.levels, *self.sort_by) if self.sort_by else df
        )


class VersionedTable(ParquetTable):
    """An append-only table in which every write has a `version` number.

    The version is the last partition column. This makes writes idempotent, since a retry can see
    what the previous attempt wrote, and reduces time travel to a partition filter. Readers only
    see committed versions.
    """

    def append(
        self, df: DataFrame, version: int, key: Sequence[str] | None = None
    ) -> None:
        """Append `df` as `version`, skipping rows that an interrupted attempt already wrote.

        Pass `key` if the rows have a unique key; non-key columns may then differ between
        attempts. This is a no-op if the version is already committed.
        """
        if self.has_version(version):
            return
        had_versions = files.exists(self.spark, self._markers)
        with files.flag(
            self.spark, f"{self._markers}/open/{version}"
        ) as was_interrupted:
            if was_interrupted:
                df = self._still_missing(df, version, key)
            elif had_versions:
                files.touch(self.spark, f"{self._markers}/several")
            physical_df = self.to_files(df).withColumn(VERSION, F.lit(version))
            writer = self.writer(self._arranged(physical_df))
            # Use a unique attempt ID so this job does not commit files left by a killed job.
            writer.option(
                "mapreduce.job.application.attempt.id", random.randrange(2**31)
            )
            writer.mode("append").save(self.path)
            files.touch(self.spark, self._marker(version, "done"))

    def missing_from(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows of `df` whose `key` is not in the table. Scans only the key columns."""
        return join_null_safe(df, self.read().select(*key).distinct(), key, "left_anti")

    def stored(
        self, partition_filter: Column | None = None, under: Iterable | None = None
    ) -> DataFrame:
        # Check before and after file listing, since a write may start or commit in between.
        uncommitted = self._unfinished()
        physical_df = super().stored(partition_filter, under)
        uncommitted |= self._unfinished()
        return (
            physical_df.filter(~F.col(VERSION).isin(*uncommitted))
            if uncommitted
            else physical_df
        )

    def from_files(self, physical_df: DataFrame, **extra_columns: Column) -> DataFrame:
        return super().from_files(
            physical_df, **{VERSION: F.col(VERSION)}, **extra_columns
        )

    def has_version(self, version: int) -> bool:
        return files.exists(self.spark, self._marker(version, "done"))

    def has_several_versions(self) -> bool:
        """Check whether more than one version may have rows, without listing any files."""
        return files.exists(self.spark, f"{self._markers}/several")

    def next_version(self) -> int:
        """Return the latest committed version number plus one."""
        markers = files.list_names(self.spark, self._markers)
        committed = (
            int(name.removesuffix(".done"))
            for name in markers
            if name.endswith(".done")
        )
        return max(committed, default=0) + 1

    def as_of(self, version: int) -> DataFrame:
        """Return a snapshot of the table as of `version`."""
        if not self.has_version(version):
            raise ValueError(f"{self.path} has no complete version {version}")
        return self.read(F.col(VERSION) <= version)

    def changes(self, start_version: int, end_version: int) -> DataFrame:
        """Return the change feed from `start_version` (exclusive) to `end_version` (inclusive)."""
        inserted_df = self.as_of(end_version).filter(F.col(VERSION) > start_version)
        return inserted_df.withColumn("change_type", F.lit("insert"))

    def days_written(self, version: int) -> list[date]:
        """List the days that `version` wrote to, in a table partitioned with `partition_by_day`."""
        paths = files.glob(self.spark, f"{self.path}/{EVENT_DAY}=*/{VERSION}={version}")
        days = (path.split("/")[-2].removeprefix(f"{EVENT_DAY}=") for path in paths)
        return sorted(map(date.fromisoformat, days))

    @property
    def levels(self) -> list[str]:
        return [*super().levels, VERSION]

    @cached_property
    def file_schema(self) -> StructType:
        return to_struct_type(ParquetTable.file_schema.func(self), f"{VERSION} bigint")

    def _still_missing(
        self, df: DataFrame, version: int, key: Sequence[str] | None
    ) -> DataFrame:
        written_df = self.from_files(super().stored(F.col(VERSION) == version)).drop(
            VERSION
        )
        if key is None:
            return df.to(self.schema).exceptAll(written_df)
        return join_null_safe(df, written_df.select(*key), key, "left_anti")

    def _unfinished(self) -> set[int]:
        """Return the uncommitted versions: those in progress, or failed and not yet retried."""
        open_versions = map(int, files.list_names(self.spark, f"{self._markers}/open"))
        return {version for version in open_versions if not self.has_version(version)}

    @property
    def _markers(self) -> str:
        return f"{self.path}/_versions"

    def _marker(self, version: int, state: str) -> str:
        return f"{self._markers}/{version}.{state}"


class KeyedTable:
    """A merge-on-read table with one current row per key.

    Upserts only append the changed rows, so their cost is proportional to the change and a
    failure cannot corrupt existing data. Reads return the latest row per key. All rows with the
    same key must fall in the same partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        partitions: Mapping[str, Column] | None = None,
    ):
        self.key = list(key)
        self.columns = to_struct_type(schema).names
        self.log = VersionedTable(
            spark, path, to_struct_type(schema, "withdrawn boolean"), partitions
        )

    def upsert(
        self, df: DataFrame, version: int, withdrawn: DataFrame | None = None
    ) -> None:
        """Upsert `df` and write tombstones for `withdrawn`. Keys must be unique across both."""
        changes_df = df.withColumn("withdrawn", F.lit(False))
        if withdrawn is not None:
            changes_df = changes_df.unionByName(
                withdrawn.withColumn("withdrawn", F.lit(True))
            )
        self.log.append(changes_df, version, self.key)

    def upsert_newer(self, df: DataFrame, version: int, order: str = "seq") -> None:
        """Upsert the latest row per key by `order`, unless the existing row is at least as new."""
        existing_df = self.read(before=version, columns=[order]).withColumnRenamed(
            order, "stored_order"
        )
        candidates_df = join_null_safe(
            dedupe_keep_last(df, self.key, order), existing_df, self.key, "left"
        )
        is_newer = F.col("stored_order").isNull() | (
            F.col(order) > F.col("stored_order")
        )
        self.upsert(candidates_df.filter(is_newer).drop("stored_order"), version)

    def read(
        self,
        days: Iterable[date] | None = None,
        before: int | None = None,
        columns: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read the current rows, or the snapshot `before` a version. `columns` defaults to all."""
        df = self.log.read(None if before is None else F.col(VERSION) < before, days)
        if columns is not None:
            df = df.select(*self.key, *columns, "withdrawn", VERSION)
        if self.log.has_several_versions():
            df = dedupe_keep_last(df, self.key, VERSION)
        return df.filter("NOT withdrawn").drop("withdrawn", VERSION)
