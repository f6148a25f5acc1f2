"""Working directories and intermediate tables on storage shared by all executors."""

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from feedlake.runtime import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a session that runs its own tasks may leave the setting out: it gets a temporary folder,
    which the executors of a cluster could not see.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _process_temp_folder()


@cache
def _process_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="feedlake-")


def _application_folder(spark: SparkSession) -> str:
    return f"{shared_folder(spark)}/feedlake/{spark.conf.get('spark.app.id')}"


def unique_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory for persistent output."""
    return f"{_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty scratch directory on shared storage, deleted on application exit."""
    return files.new_scratch_folder(spark, _application_folder(spark))


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch Parquet table, deleted on application exit, and read it back.

    Unlike a cache, the table survives executor loss, truncates the lineage of iterative jobs and
    gives the optimizer accurate size statistics for choosing join strategies.
    """
    spark = df.sparkSession
    path = scratch_folder(spark)
    df.write.options(**files.NO_CHECKSUM_OPTIONS).mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
