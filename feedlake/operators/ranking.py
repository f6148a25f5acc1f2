"""Compute top-k rows, ranks and exact percentiles without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from feedlake.functions.columns import prefix_with_hash
from feedlake.operators.joins import join_null_safe
from feedlake.runtime.workspace import materialize

_SAMPLES_PER_BUCKET = 30
_HISTOGRAM_BITS = 20


def score_desc(score_column: str = "score") -> Column:
    """Sort by descending score, rounded to six decimals so summation order does not break ties."""
    return F.floor(F.col(score_column) * 1e6 + 0.5).desc()


def top_rows(
    df: DataFrame, order: Sequence[Column | str], k: int, offset: int = 0
) -> DataFrame:
    """Return the `k` rows after the first `offset` in `order`, with a 1-based `rank`.

    Each task keeps its local top rows, and ranks are assigned only after the limit.
    """
    limited = df.orderBy(*order).limit(offset + k)
    ranked = limited.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.filter(F.col("rank") > offset)


def with_global_rank(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add a global 1-based `rank` by `order`, which must have no ties.

    Range partitions are sorted and numbered in parallel; only their sizes go to a single task.
    """
    position_columns = {
        "block": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    numbered = materialize(df.orderBy(*order).withColumns(position_columns))
    partition_stats = numbered.groupBy("block").agg(
        F.count("*").alias("size"), F.max("place").alias("last")
    )
    rank_offset = F.sum("size").over(Window.orderBy("block")) - F.col("last")
    # Safe to broadcast: one row per partition.
    rank_offsets = F.broadcast(
        partition_stats.select("block", rank_offset.alias("shift"))
    )
    return numbered.join(rank_offsets, "block").select(
        *df.columns, F.expr("place + shift AS rank")
    )


def top_per_group(
    df: DataFrame, group_columns: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based `rank`.

    Spark applies the limit in every map task before the shuffle (a partial `WindowGroupLimit`),
    for `k` up to `spark.sql.optimizer.windowGroupLimitThreshold`, so large groups cause no skew.
    """
    rank = F.row_number().over(
        Window.partitionBy(*prefix_with_hash(*group_columns)).orderBy(*order)
    )
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def range_buckets(
    df: DataFrame, columns: Sequence[str], n_buckets: int
) -> list[Column]:
    """Return an expression per column mapping its values to ordered bucket IDs below `n_buckets`.

    Buckets are roughly equal in size. Boundaries come from a sample whose size depends only on
    `n_buckets`; a poor sample affects balance but not ordering. Nulls go in bucket 0.
    """
    sample_size = n_buckets * _SAMPLES_PER_BUCKET
    sample = df.sample(min(1.0, sample_size / max(df.count(), 1)), seed=0).limit(
        2 * sample_size
    )
    sorted_sample = sample.agg(
        *(F.sort_array(F.collect_list(name)).alias(name) for name in columns)
    )

    def compute_boundaries(name: str) -> Column:
        def get_boundary(bucket_id: Column) -> Column:
            return F.get(name, (F.array_size(name) / n_buckets * bucket_id).cast("int"))

        bucket_ids = F.sequence(F.lit(1), F.lit(max(n_buckets - 1, 1)))
        return F.to_json(F.transform(bucket_ids, get_boundary))

    def assign_bucket(name: str, boundaries_json: str) -> Column:
        boundaries = F.from_json(
            F.lit(boundaries_json), ArrayType(df.schema[name].dataType)
        )

        def binary_search_step(index: Column, step: Column) -> Column:
            boundary_reached = F.get(boundaries, index + step - 1) <= F.col(name)
            return F.when(boundary_reached, index + step).otherwise(index)

        step_sizes = [2**bit for bit in reversed(range(n_buckets.bit_length()))]
        return F.least(
            F.aggregate(F.lit(step_sizes), F.lit(0), binary_search_step),
            F.lit(n_buckets - 1),
        )

    return list(
        map(
            assign_bucket,
            columns,
            sorted_sample.select(*map(compute_boundaries, columns)).first(),
        )
    )


def exact_percentiles(
    df: DataFrame,
    group_columns: Sequence[str],
    value_column: str,
    percentiles: Sequence[int],
) -> DataFrame:
    """Compute exact nearest-rank percentiles per group, as `p<percentile>` columns.

    `value_column` must hold non-null integers. A histogram over the high bits locates the bin
    containing each target rank, and a second pass sorts only the distinct values in those bins.
    The sort size per task is therefore bounded by the value range rather than the group size.
    """
    binned = df.select(
        *group_columns,
        value_column,
        F.shiftright(value_column, _HISTOGRAM_BITS).alias("bin"),
    )
    group_window = Window.partitionBy(*group_columns)
    running_count = F.col("through")
    count = F.col("count")
    rank = F.col("rank")
    contains_rank = (running_count - count < rank) & (rank <= running_count)
    target_bins = (
        binned.groupBy(*group_columns, "bin")
        .count()
        .withColumn("through", F.sum(count).over(group_window.orderBy("bin")))
        .withColumn("total", F.sum(count).over(group_window))
        .withColumn("percent", F.explode(F.lit(list(percentiles))))
        .withColumn("rank", F.expr("greatest((total * percent + 99) div 100, 1)"))
        .filter(contains_rank)
        .select(
            *group_columns,
            "bin",
            "percent",
            (rank - running_count + count).alias("rank"),
        )
    )
    bin_window = Window.partitionBy(*group_columns, "percent").orderBy(value_column)
    return (
        join_null_safe(
            binned, materialize(target_bins), [*group_columns, "bin"], "inner"
        )
        .groupBy(*group_columns, "percent", "rank", value_column)
        .count()
        .withColumn("through", F.sum(count).over(bin_window))
        .filter(contains_rank)
        .groupBy(*group_columns)
        .agg(
            *(
                F.max(F.when(F.col("percent") == p, F.col(value_column))).alias(f"p{p}")
                for p in percentiles
            )
        )
    )
