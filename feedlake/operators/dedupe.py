"""Record deduplication by key.

These functions use aggregations rather than windows. Partial aggregation removes duplicates before
the shuffle, so even a heavily duplicated record shuffles only one row per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COPY_COUNT_COLUMN = "n_copies"


def _deduplicate(
    df: DataFrame,
    key: Sequence[str],
    agg_func: Callable[..., Column],
    order: Column | str,
    **extra_aggs: Column,
) -> DataFrame:
    columns = [name for name in df.columns if name not in extra_aggs]
    record = agg_func(
        F.struct(*(name for name in columns if name not in key)), order
    ).alias("copy")
    deduped = df.groupBy(*key).agg(
        record, *(expr.alias(name) for name, expr in extra_aggs.items())
    )
    return deduped.select(
        *(name if name in key else f"copy.{name}" for name in columns), *extra_aggs
    )


def dedupe_keep_first(
    df: DataFrame, key: Sequence[str], order: Column | str = "seq"
) -> DataFrame:
    """Keep the row with the lowest `order` per key.

    All columns are shuffled, so select only the required columns first.
    """
    return _deduplicate(df, key, F.min_by, order)


def dedupe_keep_last(
    df: DataFrame, key: Sequence[str], order: str = "seq"
) -> DataFrame:
    """Keep the row with the highest `order` per key."""
    return _deduplicate(df, key, F.max_by, order)


def dedupe_with_counts(
    df: DataFrame, key: Sequence[str], order: str = "seq"
) -> DataFrame:
    """Deduplicate like `dedupe_keep_first` and add `n_copies`.

    Existing counts are summed, so the operation is idempotent.
    """
    weight = F.col(COPY_COUNT_COLUMN) if COPY_COUNT_COLUMN in df.columns else F.lit(1)
    return _deduplicate(df, key, F.min_by, order, **{COPY_COUNT_COLUMN: F.sum(weight)})


def dedupe_keep_first_where(
    df: DataFrame, key: Sequence[str], condition: Column, order: str = "seq"
) -> DataFrame:
    """Compute `dedupe_keep_first(...).where(condition)`, optimized for a selective condition.

    All keys must be scanned so that a later duplicate cannot replace a first row that fails the
    condition. Only keys are shuffled for the full table; other columns are shuffled for matching
    rows only. `order` must be unique and keys must not be null.
    """
    min_order_per_key = df.groupBy(*key).agg(F.min(order).alias("first_order"))
    matches = dedupe_keep_first(df.filter(condition), key, order)
    # Both sides are partitioned by key. Using == would add a join key and force another shuffle.
    is_first = F.col(order) <= F.col("first_order")
    return (
        matches.join(min_order_per_key, list(key)).filter(is_first).drop("first_order")
    )
