"""Streaming Parquet sources whose unprocessed backlog can also be read as a batch DataFrame."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.runtime import files


@dataclass(frozen=True)
class Arrivals:
    """A source that reads the Parquet files at `path` in modification time order.

    Each micro-batch reads all new files, unless limited by `batch_files` or (approximately) by
    `batch_bytes`.
    """

    spark: SparkSession
    path: str
    schema: str
    batch_bytes: int | None = None
    batch_files: int | None = None
    #: Row-level transformations applied to both the stream and its backlog.
    steps: tuple[Callable[[DataFrame], DataFrame], ...] = ()

    def transform(self, step: Callable[[DataFrame], DataFrame]) -> "Arrivals":
        return replace(self, steps=(*self.steps, step))

    def select(self, *columns: Column | str) -> "Arrivals":
        return self.transform(lambda df: df.select(*columns))

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(self.schema)
        path = self.path
        if self.batch_files:
            reader = reader.option("maxFilesPerTrigger", self.batch_files)
        elif self.batch_bytes:
            reader = reader.option("maxBytesPerTrigger", self.batch_bytes)
        if files.is_file(self.spark, path):
            # The file source requires a directory or a glob, so express a single file as a glob.
            parent, separator, file_name = path.rpartition("/")
            path = f"{parent}{separator}{{{file_name}}}"
        return self._transformed(reader.parquet(path))

    def backlog(self, checkpoint_dir: str) -> DataFrame | None:
        """Return the rows the checkpointed stream has yet to process, as a batch DataFrame.

        Returns None if they fit in a single micro-batch, since that batch will see them all.
        """
        if not self._needs_several_batches(
            *files.file_count_and_bytes(self.spark, self.path)
        ):
            return None
        file_reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        pending_files = file_reader.load(self.path).select(
            "path", "length", _normalize_uri("_metadata.file_path")
        )
        if files.list_names(
            self.spark, source_log_dir := f"{checkpoint_dir}/sources/0"
        ):
            planned_files = self.spark.read.schema("path string, batchId bigint").json(
                source_log_dir
            )
            # The latest planned batch may not have been committed.
            processed_files = planned_files.filter(
                F.col("batchId") < planned_files.agg(F.max("batchId")).scalar()
            )
            pending_files = pending_files.join(
                processed_files.select(_normalize_uri("path")), "uri", "left_anti"
            )
        size_by_path = dict(pending_files.select("path", "length").collect())
        if not self._needs_several_batches(
            len(size_by_path), sum(size_by_path.values())
        ):
            return None
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return self._transformed(reader.parquet(*size_by_path))

    def _needs_several_batches(self, n_files: int, n_bytes: int) -> bool:
        if self.batch_files:
            return n_files > self.batch_files
        return bool(self.batch_bytes) and n_files > 1 and n_bytes > self.batch_bytes

    def _transformed(self, df: DataFrame) -> DataFrame:
        for step in self.steps:
            df = step(df)
        return df


def _normalize_uri(column: str) -> Column:
    """Normalize a URI with an empty host, so that `file:///a` and `file:/a` compare equal."""
    return F.regexp_replace(column, "^([^/]*:)///", "$1/").alias("uri")


#: The input of a streaming job. A plain streaming DataFrame, e.g. from Kafka, exposes no backlog.
Source = Arrivals | DataFrame


def as_stream(source: Source) -> DataFrame:
    return source.stream() if isinstance(source, Arrivals) else source
