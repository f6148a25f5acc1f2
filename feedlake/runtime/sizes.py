"""Broadcast and partitioning heuristics based on estimated input size."""

from pyspark.sql import Column, DataFrame

#: Target input size per task. Matches Spark's default input split size.
TASK_BYTES = 128 * 2**20

BROADCAST_SETTING = "spark.feedlake.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 10 * 2**20
_REPARTITION_THRESHOLD_BYTES = 2 * TASK_BYTES


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the files and cached data `df` reads, without running a job.

    Spark treats an input of unknown size as very large, so the estimate is conservative.
    """
    leaves = df._jdf.queryExecution().withCachedData().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def num_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is small enough to broadcast. Its plan must not fan out its input."""
    threshold = df.sparkSession.conf.get(
        BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES)
    )
    return estimate_input_bytes(df) <= int(threshold)


def repartition_if_small(
    df: DataFrame, key: Column | str, size_bytes: int | None = None
) -> DataFrame:
    """Hash-partition a small input, possibly a single split, so expensive work uses all cores.

    A larger input already has multiple splits and is returned without a shuffle, which avoids
    skew on `key`. A stream is returned unchanged unless `size_bytes` is provided.
    """
    if size_bytes is None and not df.isStreaming:
        size_bytes = estimate_input_bytes(df)
    return (
        df
        if size_bytes is None or size_bytes > _REPARTITION_THRESHOLD_BYTES
        else df.repartition(default_parallelism(df), key)
    )


def repartition_for_write(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
    """Repartition by `partition_cols` so each output partition gets a few well-sized files.

    Rebalancing splits a partition that is too large for one task. It would also coalesce a small
    input into one task that writes all files serially, so small inputs are hash-partitioned.
    """
    if estimate_input_bytes(df) <= TASK_BYTES:
        return df.repartition(default_parallelism(df), *partition_cols)
    return df.hint("rebalance", *partition_cols)
