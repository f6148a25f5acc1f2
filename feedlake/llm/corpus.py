"""DataFrame helpers and column expressions shared by the corpus operators."""

import math
from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.operators.joins import join_lookup
from feedlake.runtime.sizes import default_parallelism, estimate_input_bytes
from feedlake.sources.tables import table_path

_DIGEST_BYTES = 16
_MIN_TASK_BYTES = 2**18
_MIN_SPLIT_BYTES = 2**22


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of the `documents`, `labels`, `benchmark` or `pages` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def sanitize_text(column: str = "text") -> Column:
    """Cast `column` to string, replacing invalid UTF-8 and converting null to an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def content_digest(content: Column) -> Column:
    """Hash text or binary content to 128 bits, enough to avoid collisions in trillions of rows."""
    return F.substring(F.unhex(F.sha2(content, 256)), 1, _DIGEST_BYTES)


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether `doc_id` hashes to `fold` out of `n_folds`. Null IDs belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition `df` only if it is too small to provide an input split for each core."""
    input_bytes = estimate_input_bytes(df)
    if not _MIN_TASK_BYTES < input_bytes <= default_parallelism(df) * _MIN_SPLIT_BYTES:
        return df
    return df.repartition(
        min(default_parallelism(df), math.ceil(input_bytes / _MIN_TASK_BYTES))
    )


def get_unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    return next(name for i in count() if (name := f"_spare{i}") not in existing_names)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a column, replacing any existing column of the same name."""
    temp_col = get_unused_column_name(df)
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def with_lookup_column(
    df: DataFrame, name: str, key: Column, lookup_df: DataFrame
) -> DataFrame:
    """Add column `name` by looking up `key` in the two-column `lookup_df`; null if unmatched."""
    join_key_col = get_unused_column_name(df.withColumn(name, F.lit(None)))
    keyed_df = df.withColumn(join_key_col, key).drop(name)
    return join_lookup(
        keyed_df, lookup_df.toDF(join_key_col, name), [join_key_col], "left"
    ).drop(join_key_col)


def filter_documents(
    docs_df: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the original rows that pass `filter_fn`, which receives `text` and may add columns."""
    original_row = F.struct("*").alias("whole_row")
    return filter_fn(docs_df.select(original_row, "text")).select("whole_row.*")


def merge_spans(spans_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent half-open intervals [`start`, `end`) within each group."""
    window = Window.partitionBy(*group_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans_df.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("island", F.count_if("after_gap").over(window))
        .groupBy(*group_cols, "island")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("island")
    )


def split_around_spans(content: Column, spans: Column, unit: int = 1) -> Column:
    """Return the segments of binary `content` before, between and after `spans`.

    Spans must be sorted and disjoint, with offsets measured in units of `unit` bytes.
    """

    def extract_segments(data: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), spans["end"])
        ends = F.concat(spans["start"], F.array((F.length(data) / unit).cast("int")))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: data.substr(start * unit + 1, (end - start) * unit),
        )

    # Bind `content` to a lambda argument so it is evaluated once rather than once per segment.
    return F.transform(F.array(content), extract_segments)[0]
