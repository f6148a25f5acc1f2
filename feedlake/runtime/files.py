"""File system utilities for any storage Spark supports (local, HDFS, object stores)."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

#: Parquet checksums its own pages, so files on a local or mounted disk need no checksum files.
#: Other storage is not affected by these writer options.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def file_count_and_bytes(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the recursive file count and total size in bytes of `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent directories if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


@contextmanager
def flag(spark: SparkSession, path: str) -> Iterator[bool]:
    """Hold a marker file for the duration of a block. A failure leaves it in place permanently.

    Yields True if the marker already exists from a previous failed attempt.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    created = fs.createNewFile(hadoop_path)
    yield not created
    if created:
        fs.delete(hadoop_path, False)


def set_modification_time(spark: SparkSession, path: str, epoch_millis: int) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.setTimes(hadoop_path, epoch_millis, -1)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write `content` to a new file. Fails if the file already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def new_scratch_folder(spark: SparkSession, parent: str) -> str:
    """Create a unique subdirectory that is deleted on application exit. `parent` is kept."""
    path = f"{parent}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the direct children of `folder`, or [] if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the fully qualified paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]
