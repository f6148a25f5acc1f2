"""File layout optimizations for cheaper reads: compaction, Z-ordering and size-limited segments.

Every job writes to a new path without modifying its input, so readers keep using the old table
until the new one is complete.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.times import utc_day
from feedlake.operators.joins import join_null_safe
from feedlake.operators.ranking import range_buckets
from feedlake.runtime.sizes import TASK_BYTES, default_parallelism, estimate_input_bytes
from feedlake.runtime.workspace import materialize
from feedlake.storage.tables import ParquetTable

# The target file size for compaction, and the size at which a segment rolls over.
ROWS_PER_FILE = 1_000_000
SEGMENT_BYTES = 50 * 2**30

_MAX_BLOCKS = 2**16


def _tie_breaker(df: DataFrame) -> Column:
    """Return a row hash that lets range partitioning split a skewed key across tasks."""
    hashable = (
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    return F.xxhash64(*hashable)


def _task_count(df: DataFrame) -> int:
    return max(
        default_parallelism(df),
        min(estimate_input_bytes(df) // TASK_BYTES, _MAX_BLOCKS),
    )


def compact(
    df: DataFrame,
    target_path: str,
    partitions: Mapping[str, Column],
    cluster_by: Sequence[Column | str],
    rows_per_file: int = ROWS_PER_FILE,
) -> ParquetTable:
    """Compact `df` into a few files per partition, sorted by the `cluster_by` expressions.

    A partition that fits in one file is written as one. Larger ones are range-partitioned so that
    no task holds a whole day, and produce at most twice the minimum number of files.
    """
    table = ParquetTable(df.sparkSession, target_path, df.schema, partitions)
    output_df = table.to_files(df)
    sort_keys = [
        *table.levels,
        *(F.expr(key) if isinstance(key, str) else key for key in cluster_by),
    ]
    row_counts = output_df.groupBy(*table.levels).count()
    large_partitions = materialize(row_counts.filter(F.col("count") > rows_per_file))
    large_row_count = large_partitions.agg(F.sum("count")).first()[0]

    def join_large_partitions(how: str) -> DataFrame:
        return join_null_safe(output_df, large_partitions, table.levels, how)

    # Use extra tasks so that few table partitions hash to the same task.
    repartitioned = join_large_partitions("left_anti").repartition(
        4 * _task_count(df), *table.levels
    )
    if large_row_count:
        # Target just under two files per range to allow for sampling error in the boundaries.
        n_ranges = math.ceil(large_row_count / (1.8 * rows_per_file))
        large_df = join_large_partitions("left_semi").repartitionByRange(
            n_ranges, *sort_keys, _tie_breaker(output_df)
        )
        repartitioned = repartitioned.unionByName(large_df)
    writer = table.writer(repartitioned.sortWithinPartitions(*sort_keys))
    writer.option("maxRecordsPerFile", rows_per_file).save(target_path)
    return table


def z_value(df: DataFrame, columns: tuple[str, str], bits: int) -> Column:
    """Compute the Z-order value of two columns, each split into `2**bits` range buckets.

    Interleaves ranks rather than raw values, so strings work as well as timestamps and a skewed
    column still uses all its bits.
    """

    def interleave_bits(ranks: Column) -> Column:
        positions = map(F.lit, range(bits))
        bit_pairs = (
            2 * F.getbit(ranks[0], pos) + F.getbit(ranks[1], pos) for pos in positions
        )
        return sum(pair.cast("bigint") * 4**i for i, pair in enumerate(bit_pairs))

    return F.transform(
        F.array(F.array(*range_buckets(df, columns, 2**bits))), interleave_bits
    )[0]


def zorder(
    df: DataFrame, target_path: str, columns: tuple[str, str], n_files: int
) -> ParquetTable:
    """Z-order `df` into at most `n_files` files, each covering a narrow range of both columns."""
    bits = math.ceil(math.log2(n_files) / 2) + 3
    with_z_value = df.withColumn("z_value", z_value(df, columns, bits))
    repartitioned = with_z_value.repartitionByRange(
        n_files, "z_value", _tie_breaker(df)
    )
    table = ParquetTable(df.sparkSession, target_path, df.schema)
    table.writer(repartitioned.sortWithinPartitions("z_value").drop("z_value")).save(
        target_path
    )
    return table


def assign_segments(
    df: DataFrame,
    row_size: Column,
    limit: int = SEGMENT_BYTES,
    time_column: str = "stored_at",
    order_by: str = "seq",
) -> DataFrame:
    """Add `day`, `n_bytes` and `segment` (total bytes of the day's preceding rows // `limit`).

    A running sum per day would put each day in a single task. Instead, rows are range-bucketed
    into blocks by `order_by`; a row's byte offset is the total size of the preceding blocks plus
    a running sum within its own block.
    """
    n_tasks = _task_count(df)
    [block] = range_buckets(df, [order_by], min(4 * n_tasks, _MAX_BLOCKS))
    bucketed = df.withColumns(
        {"day": utc_day(time_column), "n_bytes": row_size, "block": block}
    )
    n_bytes = F.col("n_bytes")
    block_offsets = (
        bucketed.groupBy("day", "block")
        .agg(F.sum(n_bytes).alias("n_bytes"))
        .withColumn(
            "start",
            F.sum(n_bytes).over(Window.partitionBy("day").orderBy("block")) - n_bytes,
        )
        .drop("n_bytes")
    )
    offset_in_block = (
        F.sum(n_bytes).over(Window.partitionBy("day", "block").orderBy(order_by))
        - n_bytes
    )
    return (
        bucketed.repartition(n_tasks, "day", "block")
        .join(block_offsets, ["day", "block"])
        .withColumn(
            "segment",
            F.call_function("div", F.col("start") + offset_in_block, F.lit(limit)),
        )
        .drop("block", "start")
    )


def write_segments(segmented: DataFrame, target_path: str) -> ParquetTable:
    """Write the result of `assign_segments`, partitioned by day and segment."""
    partitions = {"day": F.col("day"), "segment": F.col("segment")}
    table = ParquetTable(
        segmented.sparkSession, target_path, segmented.schema, partitions
    )
    table.writer(table.to_files(segmented)).save(target_path)
    return table
